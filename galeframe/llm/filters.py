"""Filters that apply operator results to documents. Each filter preserves the input columns.

Results are matched to rows with a null-safe join on ``doc_id``. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.llm.quality import QualityModel, score_quality
from galeframe.llm.text import row_as_struct
from galeframe.operators.skew import Lookup


def filter_by_quality_score(
    documents_df: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep documents that score at least ``min_score``. Keep all if the model was not trained on both classes."""
    if not model.informed:
        return documents_df
    scored_df = score_quality(
        documents_df.select("text", row_as_struct(documents_df)), model
    )
    return scored_df.filter(F.col("score") >= min_score).select("row.*")


def drop_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``excluded_df``, including all rows that share that id."""
    excluded_lookup = Lookup(
        excluded_df.select(_null_safe_id_key()), ["key"], unique_facts=True
    )
    return excluded_lookup.join(_with_id_key(documents_df), "left_anti").select("row.*")


def keep_representatives(
    documents_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Keep one row for each id that equals its ``component_id``, breaking ties by the minimum row hash."""
    id_stats_df = components_df.groupBy(_null_safe_id_key()).agg(
        F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays"),
        F.count("*").alias("rows"),
    )
    duplicates_lookup = Lookup(
        id_stats_df.filter(~F.col("stays") | (F.col("rows") > 1)),
        ["key"],
        unique_facts=True,
    )
    deduped_df = duplicates_lookup.join(_with_id_key(documents_df), "left_anti")
    tied_ids_lookup = Lookup(duplicates_lookup.rows.filter("stays"), ["key"])
    if tied_ids_lookup.size:
        tied_rows_df = tied_ids_lookup.join(_with_id_key(documents_df), "left_semi")
        deduped_df = deduped_df.union(
            tied_rows_df.groupBy("key").agg(
                F.min_by("row", F.xxhash64(F.to_json("row")))
            )
        )
    return deduped_df.select("row.*")


def _with_id_key(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(_null_safe_id_key(), row_as_struct(documents_df))


def _null_safe_id_key() -> Column:
    """Wrap ``doc_id`` in a struct to form a join key under which null ids compare equal."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")
