"""Corpus operators configured with production settings, each applied to a full table in an input directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.llm.decontamination import scan_for_contamination
from galeframe.llm.embedding_dedup import find_embedding_components
from galeframe.llm.html_text import extract_main_text
from galeframe.llm.licenses import scan_licenses
from galeframe.llm.line_dedup import dedup_lines
from galeframe.llm.packing import (
    chunk_documents,
    compute_num_groups,
    assign_pieces_to_sequences,
)
from galeframe.llm.quality import QualityModel, fit_quality, score_quality
from galeframe.llm.simhash import find_simhash_components
from galeframe.llm.text_cnn import fit_network
from galeframe.llm.token_files import read_token_files, write_token_files
from galeframe.llm.toxicity import calibrate_thresholds, flag_toxic, score_toxicity
from galeframe.llm.training import sample_labelled_documents
from galeframe.runtime.workspace import materialize, new_scratch_path
from galeframe.sources.tables import table_path

FILE_END_ID = 0
SEQUENCE_END_ID = 1
SEQUENCE_TOKENS = 2048
MIN_QUALITY = 0.7
TOXICITY_THRESHOLD = 0.3
BENCHMARK_WINDOW = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.9
MIN_LINE_CHARS = 20
MIN_LINE_DOCUMENTS = 3


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of IDs held out from classifier training. Null IDs are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").filter(~is_held_out())


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    documents_df = load(spark, data_dir, "documents")
    return fit_quality(
        sample_labelled_documents(
            documents_df, load_training_labels(spark, data_dir), "quality"
        )
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(load(spark, data_dir, "documents"), output_dir, FILE_END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(
        load(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages_df.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, strictest terms, maximum coverage and notice locations."""
    scanned_df = scan_licenses(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    max_coverage = F.coalesce(F.array_max("notices.coverage"), F.lit(0.0))
    return scanned_df.select(
        "doc_id", "licenses", "terms", max_coverage.alias("coverage"), "notices"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    documents_df = load(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(documents_df, quality_model(spark, data_dir)).select(
        _prediction_columns(MIN_QUALITY)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matched items."""
    documents_df = load(spark, data_dir, "documents")
    benchmark_df = load(spark, data_dir, "benchmark")
    return scan_for_contamination(documents_df, benchmark_df, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token IDs."""
    documents_df = load(spark, data_dir, "documents")
    chunks_df = chunk_documents(documents_df, SEQUENCE_TOKENS, SEQUENCE_END_ID)
    checksummed_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_pieces_to_sequences(
        checksummed_df, SEQUENCE_TOKENS, compute_num_groups(documents_df)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    components_df = find_simhash_components(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and apply both the fixed and the per-language threshold."""
    documents_df = load(spark, data_dir, "documents")
    labels_df = load_training_labels(spark, data_dir)
    model = fit_network(sample_labelled_documents(documents_df, labels_df, "toxic"))
    scores_df = materialize(
        score_toxicity(documents_df.select("doc_id", "lang", "text"), model).drop(
            "text"
        )
    )
    flagged_df = flag_toxic(
        scores_df,
        calibrate_thresholds(scores_df, labels_df, TOXICITY_THRESHOLD),
        TOXICITY_THRESHOLD,
    )
    return flagged_df.select(
        *_prediction_columns(TOXICITY_THRESHOLD), "lang", "threshold", "flagged"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster and whether deduplication retains it."""
    components_df = find_embedding_components(
        load(spark, data_dir, "embeddings"), MIN_COSINE
    )
    return components_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning per-document line counts and a hash of the remaining text."""
    documents_df = load(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = dedup_lines(documents_df, MIN_LINE_CHARS, MIN_LINE_DOCUMENTS)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_held_out().alias("held_out"), F.col("score"), predicted]
