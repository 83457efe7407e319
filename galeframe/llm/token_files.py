"""Read and write a tokenised corpus as binary shards of patched frame-of-reference (PFOR) blocks.

``FOLDER/shards/*.pfor``, sorted by name, hold the token ids of all documents in ascending ``doc_id`` order. A shard
consists of ``SHARD_HEADER``, one ``DOCUMENT`` entry per document, the block index, and the blocks (see ``pfor``).
The index stores each block's byte offset and the end of the last block, allowing random access to any token range.

``FOLDER/manifest`` is a Parquet table with each shard's file name, token count and global token offset. It is
written last, so a folder without a manifest is incomplete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.llm.arrays import iter_bounded_slices, sizes_to_offsets, to_binary_array
from galeframe.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from galeframe.llm.storage import open_file, publish_file
from galeframe.llm.text import id_and_text_columns, iter_text_slices
from galeframe.llm.tokenizing import (
    TOKEN_ID_BYTES,
    TOKEN_ID_DTYPE,
    TokenEncoder,
    broadcast_encoder,
)
from galeframe.operators.skew import lookup_join, get_partition_count
from galeframe.runtime.files import FileSystem, escape_glob_path
from galeframe.runtime.workspace import materialize

MAGIC = b"GFPFOR01"
SHARD_HEADER = np.dtype([("magic", "S8"), ("documents", "<i8"), ("blocks", "<i8")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
BLOCK_START = np.dtype("<i8")
IDS_PER_STEP = 2048 * BLOCK_SIZE


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    percentile: float = 95,
    shard_tokens: int = 2**22,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the ids to a new folder accessible to all executors.

    Documents are range-partitioned and sorted, and each task writes shards of about ``shard_tokens`` tokens.
    Task retries are idempotent. A document is never split across shards, regardless of its length.

    A null or empty text is encoded as just ``end_id``. Null ``doc_id`` values sort last. Rows with duplicate ids
    are all written, ordered by text hash. An empty input produces an empty manifest and no shards.
    """
    spark = documents.sparkSession
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    fs = FileSystem(spark, folder)
    folder = fs.qualified(folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_df = (
        documents.select(id_and_text_columns())
        .repartitionByRange(get_partition_count(spark), *sort_keys)
        .sortWithinPartitions(sort_keys)
    )
    encoder = broadcast_encoder(spark, end_id, tokenizer_path)
    write_fn = partial(
        _write_shards,
        folder=folder,
        encoder=encoder,
        percentile=percentile,
        shard_tokens=shard_tokens,
    )
    shards_df = materialize(
        sorted_df.mapInArrow(
            write_fn, "file string, part long, start long, n_tokens long"
        )
    )
    _with_global_offsets(shards_df).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and binary ``ids``."""
    manifest_df = spark.read.parquet(
        escape_glob_path(f"{folder}/manifest")
    ).repartition(get_partition_count(spark))
    read_fn = partial(_read_shards, folder=FileSystem(spark, folder).qualified(folder))
    return manifest_df.mapInArrow(
        read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random-access reader for an open shard file. Training jobs can use it without Spark."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        (header,) = self._next(SHARD_HEADER, 1)
        if header["magic"] != MAGIC:
            raise ValueError("This is not a token shard")
        self.documents = self._next(DOCUMENT, header["documents"])
        self._block_starts = self._next(BLOCK_START, header["blocks"] + 1) + file.tell()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard positions ``[start, stop)``, reading only the blocks that contain them."""
        if stop <= start:
            return np.empty(0, TOKEN_ID_DTYPE)
        offsets = self._block_starts[start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2]
        values = decode_blocks(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]),
            offsets[:-1] - offsets[0],
        )
        return values[start % BLOCK_SIZE :][: stop - start].astype(
            TOKEN_ID_DTYPE, copy=False
        )

    def _next(self, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read(int(count) * dtype.itemsize), dtype, count)


def _with_global_offsets(shards_df: DataFrame) -> DataFrame:
    """Convert partition-local shard offsets to global token offsets. Collects one row per partition to the driver."""
    totals = sorted(shards_df.groupBy("part").sum("n_tokens").collect())
    offsets = sizes_to_offsets([total for _, total in totals])[:-1]
    offset_table = pa.table(
        {"part": pa.array([part for part, _ in totals], pa.int64()), "before": offsets}
    )
    joined_df = lookup_join(
        shards_df, shards_df.sparkSession.createDataFrame(offset_table), ["part"]
    )
    return joined_df.select(
        "file", (F.col("before") + F.col("start")).alias("start"), "n_tokens"
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    *,
    folder: str,
    encoder: Broadcast,
    percentile: float,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    start = 0
    for shard_index, (entries, ids) in enumerate(
        _iter_shard_contents(batches, encoder.value, shard_tokens)
    ):
        file_name = f"{partition_id:07d}-{shard_index:05d}.pfor"
        publish_file(
            f"{folder}/shards/{file_name}", _serialize_shard(entries, ids, percentile)
        )
        yield pa.record_batch(
            {
                "file": [file_name],
                "part": [partition_id],
                "start": [start],
                "n_tokens": [len(ids)],
            }
        )
        start += len(ids)


def _iter_shard_contents(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, shard_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document entries and token ids of each shard."""
    entries, ids = [], []
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            encoded, offsets = encoder.encode(texts)
            doc_ids = batch["doc_id"][row_slice]
            fields = [
                np.asarray(doc_ids.fill_null(0)),
                np.asarray(doc_ids.is_valid()),
                np.diff(offsets),
            ]
            entries.append(np.rec.fromarrays(fields, dtype=DOCUMENT))
            ids.append(encoded)
            if sum(map(len, ids)) >= shard_tokens:
                yield np.concatenate(entries), np.concatenate(ids)
                entries, ids = [], []
    if entries:
        yield np.concatenate(entries), np.concatenate(ids)


def _serialize_shard(
    entries: np.ndarray, ids: np.ndarray, percentile: float
) -> list[bytes]:
    chunks = np.split(ids, range(IDS_PER_STEP, len(ids), IDS_PER_STEP))
    blocks, sizes = zip(*(encode_blocks(chunk, percentile) for chunk in chunks))
    block_offsets = sizes_to_offsets(np.concatenate(sizes)).astype(BLOCK_START)
    header = np.array((MAGIC, len(entries), len(block_offsets) - 1), SHARD_HEADER)
    return [header.tobytes(), entries.tobytes(), block_offsets.tobytes(), *blocks]


def _read_shards(
    manifest: Iterator[pa.RecordBatch], *, folder: str
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in manifest for row in batch.to_pylist()):
        with open_file(f"{folder}/shards/{shard['file']}") as file:
            reader = ShardReader(file)
            doc_offsets = sizes_to_offsets(reader.documents["n_tokens"])
            for row_slice in iter_bounded_slices(
                reader.documents["n_tokens"], IDS_PER_STEP
            ):
                entries, offsets = (
                    reader.documents[row_slice],
                    doc_offsets[row_slice.start : row_slice.stop + 1],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            reader.ids(offsets[0], offsets[-1]),
                            (offsets - offsets[0]) * TOKEN_ID_BYTES,
                        ).cast(pa.binary()),
                    }
                )
