"""Cross-document line deduplication using a sharded minimal perfect hash of the distinct lines.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased. Keys are identified
by their 128-bit hash. The index does not store these hashes, only arrays ordered by slot (``ENTRY_DTYPES``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.llm.perfect_hash import NO_SLOT, WORD_DTYPE, PerfectHash
from galeframe.llm.sharing import broadcast_with_code
from galeframe.llm.storage import resolve_filesystem
from galeframe.llm.text import id_and_text_columns, iter_text_slices, row_as_struct
from galeframe.operators.skew import lookup_join, salt_hot_keys, get_partition_count
from galeframe.runtime.files import FileSystem, escape_glob_path
from galeframe.runtime.workspace import materialize, new_scratch_path

# Per-key arrays in each shard: a fingerprint to reject keys that were never indexed, the number of documents
# containing the key, and the largest id among those documents.
ENTRY_DTYPES = {
    "fingerprints": np.dtype("<u4"),
    "counts": np.dtype("<u2"),
    "keepers": np.dtype("<i8"),
}
MAX_DOCUMENT_COUNT = np.iinfo(ENTRY_DTYPES["counts"]).max
NULL_DOC_ID = np.iinfo(np.int64).min
KEYS_PER_SHARD = 2**18
MAX_IN_MEMORY_INDEX_BYTES = 64 * 2**20


class HashedLines(NamedTuple):
    """Row index, line number and key hash of each line whose key meets the minimum length."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray


class IndexShard:
    """A shard deserialized from one row of the index table."""

    def __init__(self, row: dict):
        self._hash = PerfectHash(
            np.frombuffer(row["words"], WORD_DTYPE), row["level_bounds"]
        )
        self._fingerprints, self._counts, self._keepers = (
            np.frombuffer(row[name], ENTRY_DTYPES[name]) for name in ENTRY_DTYPES
        )

    def is_surplus(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag keys that occur in at least ``min_documents`` documents and are retained in a different document."""
        slots = self._hash.slots(keys)
        is_indexed = (slots != NO_SLOT) & (
            self._fingerprints[slots] == _fingerprints(keys)
        )
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != doc_ids)
        )


@dataclass(frozen=True)
class LineIndex:
    """A sharded line index, stored in ``folder`` as a Parquet table with one row per non-empty shard."""

    folder: str
    shards: int
    min_chars: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str,
        min_chars: int = 20,
        keys_per_shard: int = KEYS_PER_SHARD,
    ) -> Self:
        """Index all keys of at least ``min_chars`` code points in a new folder accessible to all executors.

        Map-side aggregation limits skew: even a very frequent line shuffles only one row per task.
        """
        lines_by_key = (
            _explode_lines(documents, min_chars)
            .filter("is_first")
            .groupBy("low", "high")
        )
        key_stats = materialize(
            lines_by_key.agg(
                F.count("*").alias("documents"), F.max("owner").alias("keeper")
            )
        )
        index = cls(
            folder, max(math.ceil(key_stats.count() / keys_per_shard), 1), min_chars
        )
        sharded = key_stats.withColumn("shard", index.shard_column())
        partitioned = sharded.repartitionById(index.shards, "shard")
        schema = f"shard int, level_bounds array<long>, words binary, {', '.join(f'{name} binary' for name in ENTRY_DTYPES)}"
        # Rows are large, so use small row groups to limit writer and reader memory.
        options = {"parquet.block.row.count.limit": "1", "compression": "none"}
        partitioned.groupBy("shard").applyInArrow(_build_shard, schema).write.options(
            **options
        ).parquet(folder)
        return index

    def shard_column(self) -> Column:
        return F.pmod("low", F.lit(self.shards)).cast("int")

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(escape_glob_path(self.folder))


@dataclass
class _InMemoryIndex:
    """All shards of a small index, loaded lazily by each Python worker that probes it."""

    folder: str

    @cached_property
    def shards(self) -> dict[int, IndexShard]:
        filesystem, path = resolve_filesystem(self.folder)
        table = pq.read_table(path, filesystem=filesystem, use_threads=False)
        return {row["shard"]: IndexShard(row) for row in table.to_pylist()}


def dedup_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build a line index in the shared scratch folder and apply ``drop_duplicate_lines`` to the documents."""
    index = LineIndex.build(
        documents, new_scratch_path(documents.sparkSession, "line-index"), min_chars
    )
    return drop_duplicate_lines(documents, index, min_documents)


def drop_duplicate_lines(
    documents: DataFrame,
    index: LineIndex,
    min_documents: int = 3,
    max_in_memory_bytes: int = MAX_IN_MEMORY_INDEX_BYTES,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add or replace the ``n_lines`` and ``n_dropped`` columns.

    Lines whose key was indexed in at least ``min_documents`` documents are dropped from all but the document
    with the largest id. Unindexed lines are kept. Null or empty text counts as one empty line, and text with
    all its lines dropped becomes an empty string. Each row counts as a document; rows tied for the largest id
    all keep the line, and null ids sort lowest. Empty input produces empty output.

    An index of at most ``max_in_memory_bytes`` is probed map-side, without a shuffle. Otherwise the probes are
    shuffled to their shards and only the dropped line numbers are joined back. Both paths give the same result.
    """
    if not 1 <= min_documents <= MAX_DOCUMENT_COUNT:
        raise ValueError(f"min_documents must be between 1 and {MAX_DOCUMENT_COUNT}")
    documents = documents.drop("n_lines", "n_dropped")
    rows = documents.select(*id_and_text_columns(), row_as_struct(documents))
    fits_in_memory = (
        FileSystem(documents.sparkSession, index.folder).size(index.folder)
        <= max_in_memory_bytes
    )
    probed = (_probe_in_memory if fits_in_memory else _probe_with_shuffle)(
        rows, index, min_documents
    )

    text = F.coalesce("text", F.lit(""))
    dropped = F.coalesce("dropped", F.array())
    result_columns = {
        "text": F.when(
            F.size(dropped) > 0, _remove_lines(F.col("lines"), dropped)
        ).otherwise(text),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.size(dropped).cast("long"),
    }
    columns = {name: F.col("row")[name] for name in documents.columns} | result_columns
    return probed.withColumn("lines", F.split(text, "\n")).select(
        [columns[name].alias(name) for name in columns]
    )


def _remove_lines(lines: Column, dropped: Column) -> Column:
    """Join ``lines`` with newlines, skipping the line numbers in ``dropped``, which must be sorted ascending."""
    lower_bounds = F.array_prepend(dropped, -1)
    upper_bounds = F.array_append(dropped, F.size(lines))
    retained_slices = F.zip_with(
        lower_bounds,
        upper_bounds,
        lambda low, high: F.slice(lines, low + 2, high - low - 1),
    )
    return F.array_join(F.flatten(retained_slices), "\n")


def _probe_in_memory(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    spark = rows.sparkSession
    num_shards = index.shards
    min_chars = index.min_chars
    broadcast_index = broadcast_with_code(
        spark, _InMemoryIndex(FileSystem(spark, index.folder).qualified(index.folder))
    )

    def find_duplicate_lines(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        lines = _hash_long_lines(texts, min_chars)
        line_doc_ids = doc_ids.fill_null(NULL_DOC_ID).to_numpy()[lines.rows]
        shard_ids = lines.keys[:, 0].view(np.int64) % num_shards
        is_duplicate = np.zeros(len(shard_ids), bool)
        for shard_id, shard in broadcast_index.value.shards.items():
            in_shard = shard_ids == shard_id
            is_duplicate[in_shard] = shard.is_surplus(
                lines.keys[in_shard], line_doc_ids[in_shard], min_documents
            )
        offsets = lines.rows[is_duplicate].searchsorted(np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, lines.numbers[is_duplicate])

    return rows.withColumn(
        "dropped", F.arrow_udf(find_duplicate_lines, "array<int>")("doc_id", "text")
    )


def _probe_with_shuffle(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    spark = rows.sparkSession
    join_keys = ["owner", "digest"]
    probes = materialize(
        _explode_lines(rows, index.min_chars)
        .drop("is_first")
        .withColumn("shard", index.shard_column())
    )
    *salted_dfs, group_keys = salt_hot_keys(probes, index.table(spark), ["shard"])
    left, right = (
        df.repartition(get_partition_count(spark), *group_keys).groupBy(*group_keys)
        for df in salted_dfs
    )
    probe_fn = partial(_probe_shard, min_documents=min_documents)
    duplicates = left.cogroup(right).applyInArrow(
        probe_fn, "owner long, digest long, number int"
    )
    dropped = duplicates.groupBy(*join_keys).agg(
        F.sort_array(F.collect_set("number")).alias("dropped")
    )
    return lookup_join(rows.withColumns(_document_key_columns()), dropped, join_keys)


def _probe_shard(probes: pa.Table, shards: pa.Table, *, min_documents: int) -> pa.Table:
    is_duplicate = np.zeros(probes.num_rows, bool)
    if probes.num_rows and shards.num_rows:
        is_duplicate = IndexShard(shards.to_pylist()[0]).is_surplus(
            _extract_keys(probes), probes["owner"].to_numpy(), min_documents
        )
    return probes.select(["owner", "digest", "number"]).filter(is_duplicate)


def _document_key_columns() -> dict[str, Column]:
    """Return the document join key columns. Rows with equal keys have the same lines dropped."""
    return {
        "owner": F.coalesce("doc_id", F.lit(NULL_DOC_ID)),
        "digest": F.xxhash64("text"),
    }


def _explode_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per long line: document key, line number, key hash and a per-document first-occurrence flag."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _hash_long_lines(batch["text"], min_chars)
            low, high = lines.keys.view(np.int64).T
            is_first = np.zeros(len(low), bool)
            is_first[
                np.unique(
                    np.column_stack([lines.rows, low, high]).view("V24"),
                    return_index=True,
                )[1]
            ] = True
            document_keys = {
                name: batch[name].take(lines.rows) for name in ("owner", "digest")
            }
            yield pa.record_batch(
                document_keys
                | {
                    "number": lines.numbers,
                    "low": low,
                    "high": high,
                    "is_first": is_first,
                }
            )

    texts = (
        documents.select(id_and_text_columns())
        .withColumns(_document_key_columns())
        .drop("doc_id")
    )
    return texts.mapInArrow(
        hash_lines,
        "owner long, digest long, number int, low long, high long, is_first boolean",
    )


def _hash_long_lines(texts: pa.Array, min_chars: int) -> HashedLines:
    row_indices = []
    line_numbers = []
    digests = bytearray()
    for row_slice, text_slice in iter_text_slices(texts):
        for row_idx, text in enumerate(text_slice.to_pylist(), row_slice.start):
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                # A UTF-8 code point is at most four bytes, so most keys pass the length check without decoding.
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    row_indices.append(row_idx)
                    line_numbers.append(line_number)
                    digests += xxhash.xxh3_128_digest(key)
    return HashedLines(
        np.array(row_indices, np.int64),
        np.array(line_numbers, np.int32),
        np.frombuffer(digests, WORD_DTYPE).reshape(-1, 2),
    )


def _build_shard(tallies: pa.Table) -> pa.Table:
    keys = _extract_keys(tallies)
    perfect_hash = PerfectHash.build(keys)
    slot_order = perfect_hash.slots(keys).argsort()
    entries = {
        "fingerprints": _fingerprints(keys),
        "counts": np.minimum(tallies["documents"].to_numpy(), MAX_DOCUMENT_COUNT),
        "keepers": tallies["keeper"].to_numpy(),
    }
    arrays = {
        name: values[slot_order].astype(ENTRY_DTYPES[name]).tobytes()
        for name, values in entries.items()
    }
    metadata = {"shard": tallies["shard"][0], "level_bounds": perfect_hash.level_bounds}
    return pa.Table.from_pylist(
        [metadata | {"words": perfect_hash.words.tobytes()} | arrays]
    )


def _extract_keys(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["low"].to_numpy(), rows["high"].to_numpy()]).view(
        np.uint64
    )


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys[:, 1].astype(ENTRY_DTYPES["fingerprints"])
