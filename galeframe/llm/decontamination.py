"""Detect benchmark contamination in a corpus using its positional index (see ``phrase_index``)."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeframe.llm.phrase_index import IndexSegment, build_phrase_index
from galeframe.llm.sharing import broadcast_with_code
from galeframe.llm.text import as_utf8, split_words
from galeframe.operators.projection import union_all
from galeframe.operators.skew import Lookup
from galeframe.runtime.files import FileSystem
from galeframe.runtime.workspace import materialize, get_checkpoint_dir

BLOCK_BYTES = 4 * 2**20
# ``segment`` and ``ordinal`` uniquely identify an indexed row even if its id is null or duplicated.
ROW_KEY_COLS = ["segment", "ordinal"]
MATCH_SCHEMA = (
    "segment long, ordinal long, doc_id long, item_id string, start long, stop long"
)


class BenchmarkWindows(NamedTuple):
    """Word n-grams of a benchmark block. ``by_length`` holds a term id matrix and its rows' item indices per length."""

    item_ids: pa.StringArray
    vocabulary: pa.LargeBinaryArray
    by_length: list[tuple[np.ndarray, np.ndarray]]


def scan_for_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Run ``find_matches`` and ``summarize_contamination`` against a temporary index, then delete the index.

    The index is about as large as the corpus. To reuse one across benchmarks, call ``build_phrase_index`` directly.
    """
    checkpoint_dir = get_checkpoint_dir(documents_df.sparkSession)
    with FileSystem(documents_df.sparkSession, checkpoint_dir).staging_folder(
        checkpoint_dir
    ) as staging_dir:
        index_df = build_phrase_index(documents_df, f"{staging_dir}/phrase-index")
        return materialize(
            summarize_contamination(
                index_df, find_matches(index_df, benchmark_df, window, slop)
            )
        )


def find_matches(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the document word spans ``[start, stop)`` that match benchmark windows (see ``MATCH_SCHEMA``).

    A window is ``window`` consecutive words of an item's ``text``. A shorter item forms a single window, and an
    item that is null or has no words matches nothing. A match may contain up to ``slop`` intervening words.
    Spans may overlap. ``item_id`` is returned as a string, and items with the same id are treated as one item.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one scan of the index per block.
    """
    match_dfs = []
    for items in _iter_benchmark_blocks(benchmark_df, block_bytes):
        windows = broadcast_with_code(index_df.sparkSession, _windows(items, window))
        match_dfs.append(
            materialize(
                index_df.mapInArrow(
                    partial(_search_segments, windows=windows, slop=slop), MATCH_SCHEMA
                )
            )
        )
        windows.unpersist()
    return union_all(*match_dfs)


def summarize_contamination(index_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched word count ``n_hit`` and the sorted ``item_ids`` per indexed row.

    Items with a null id count towards ``n_hit`` and appear as a single null at the start of the list. Rows with null
    or duplicate ids are evaluated independently. An empty corpus yields no rows; an empty benchmark yields no hits.
    """
    preceding_spans = (
        Window.partitionBy(*ROW_KEY_COLS)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("stop") - F.greatest("start", F.max("stop").over(preceding_spans)),
        F.lit(0),
    )
    hits_df = (
        matches_df.withColumn("words", newly_covered)
        .groupBy(*ROW_KEY_COLS)
        .agg(
            F.sum("words").alias("n_hit"),
            F.sort_array(F.collect_set(F.struct("item_id")))["item_id"].alias(
                "item_ids"
            ),
        )
    )
    documents_df = index_df.select(
        "segment",
        F.posexplode(F.arrays_zip("doc_ids", "word_counts")).alias("ordinal", "row"),
    )
    return (
        Lookup(hits_df, ROW_KEY_COLS, unique_facts=True)
        .join(documents_df)
        .select(
            F.col("row.doc_ids").alias("doc_id"),
            F.col("row.word_counts").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items, hash-partitioned into at least one block."""
    items_df = materialize(
        benchmark_df.select(
            [F.col(name).cast("string") for name in ("item_id", "text")]
        ).distinct()
    )
    (total_bytes,) = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(num_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        ).toArrow()


def _windows(items: pa.Table, window: int) -> BenchmarkWindows:
    words = split_words(as_utf8(items["text"].combine_chunks()))
    encoded = words.values.dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    by_length = defaultdict(list)
    for item_idx, (start, stop) in enumerate(pairwise(words.bounds)):
        if length := min(window, stop - start):
            ngrams = np.unique(
                np.lib.stride_tricks.sliding_window_view(term_ids[start:stop], length),
                axis=0,
            )
            by_length[length].append((ngrams, np.full(len(ngrams), item_idx)))
    stacked = [tuple(map(np.concatenate, zip(*parts))) for parts in by_length.values()]
    return BenchmarkWindows(
        items["item_id"].combine_chunks(), encoded.dictionary, stacked
    )


def _search_segments(
    segments: Iterator[pa.RecordBatch], *, windows: Broadcast, slop: int
) -> Iterator[pa.RecordBatch]:
    item_ids, vocabulary, by_length = windows.value
    for (row,) in (
        batch.slice(i, 1).to_pylist() for batch in segments for i in range(len(batch))
    ):
        segment = IndexSegment(row, vocabulary)
        doc_ids = pa.array(row["doc_ids"], pa.int64())
        for phrases, phrase_items in by_length:
            for matches in segment.find(phrases, slop):
                item_idx, doc_idx, start, stop = _merge_overlapping_spans(
                    phrase_items[matches.phrase],
                    matches.document,
                    matches.start,
                    matches.stop,
                )
                yield pa.record_batch(
                    {
                        "segment": np.full(len(item_idx), row["segment"]),
                        "ordinal": doc_idx,
                        "doc_id": doc_ids.take(doc_idx),
                        "item_id": item_ids.take(item_idx),
                        "start": start - segment.document_bounds[doc_idx],
                        "stop": stop - segment.document_bounds[doc_idx],
                    }
                )


def _merge_overlapping_spans(
    item_idx: np.ndarray, doc_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping matches of the same item into one span, so that a copied passage produces one row."""
    order = np.argsort(item_idx << 32 | start)
    start_keys = (item_idx << 32 | start)[order]
    max_stop_keys = np.maximum.accumulate((item_idx << 32 | stop)[order])
    is_first = np.ones(len(order), bool)
    is_first[1:] = start_keys[1:] >= max_stop_keys[:-1]
    first_idx = order[is_first]
    return (
        item_idx[first_idx],
        doc_idx[first_idx],
        start[first_idx],
        max_stop_keys[np.roll(is_first, -1)] % 2**32,
    )
