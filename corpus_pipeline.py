"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's full output.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``. Empty input produces
empty output, and null text is treated as an empty string. See ``galeframe.llm.queries`` for the input directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.llm import queries
from galeframe.llm.decontamination import scan_for_contamination
from galeframe.llm.filters import (
    drop_documents,
    filter_by_quality_score,
    keep_representatives,
)
from galeframe.llm.line_dedup import dedup_lines
from galeframe.llm.packing import pack_documents
from galeframe.llm.simhash import find_simhash_components
from galeframe.llm.text import row_as_struct
from galeframe.runtime.files import escape_glob_path
from galeframe.runtime.workspace import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Keep all rows if the training labels lack either class."""
    return filter_by_quality_score(
        docs, queries.quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents and update ``n_chars``. Rows are kept even if left empty."""
    input_df = docs.select("doc_id", "text", row_as_struct(docs))
    deduped_df = dedup_lines(
        input_df, queries.MIN_LINE_CHARS, queries.MIN_LINE_DOCUMENTS
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return deduped_df.select(
        [
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the minimum id in each SimHash component, and only one row per id."""
    return keep_representatives(
        docs,
        find_simhash_components(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE),
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, along with any rows that share their ids."""
    contamination_df = scan_for_contamination(
        docs, queries.load(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW
    )
    return drop_documents(docs, contamination_df.filter(F.col("n_hit") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence."""
    chunks_df = pack_documents(docs, queries.SEQUENCE_TOKENS, queries.SEQUENCE_END_ID)
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage and reading it back."""
    docs = queries.load(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(escape_glob_path(f"{scratch_dir}/{name}"))
    return docs
