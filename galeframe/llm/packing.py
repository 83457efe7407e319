"""Pack tokenized documents into training sequences using first-fit decreasing within random groups.

``chunk_documents`` splits documents into pieces that fit a sequence, ``assign_pieces_to_sequences`` gives each a
sequence and offset, and ``assemble_sequences`` concatenates them. Assignment needs lengths but not token ids, so
callers that only need the layout can drop ``ids`` before its single shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    offsets_to_parent_indices,
    concat_ranges,
)
from galeframe.llm.text import id_and_text_columns, iter_text_slices
from galeframe.llm.tokenizing import TOKEN_ID_BYTES, broadcast_encoder
from galeframe.operators.skew import get_partition_count

DOCUMENTS_PER_GROUP = 4096
# Maximum full-length pieces kept in a document's group, and the number of groups the overflow is spread across.
GROUPED_PIECES, SURPLUS_GROUPS = 16, 2**16
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class TournamentTree:
    """Tracks the free space in a growing list of bins. Each internal node stores the maximum of its two children."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._bins = 1
        self._room = [capacity] * 2

    def put(self, size: int) -> tuple[int, int]:
        """Insert an item into the first bin that fits it, and return the bin index and the item's offset."""
        if size > self._capacity:
            raise ValueError(
                f"A piece of {size} tokens does not fit a sequence of {self._capacity}"
            )
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._bins:
            node = 2 * node + (free_space[2 * node] < size)
        assignment = node - self._bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return assignment

    def _double(self) -> None:
        leaves = self._room[self._bins :] + [self._capacity] * self._bins
        self._bins, self._room = len(leaves), [0] * len(leaves) + leaves
        for node in reversed(range(1, self._bins)):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def pack_documents(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the pieces of all documents with their token ids and sequence assignments."""
    return assign_pieces_to_sequences(
        chunk_documents(documents, capacity, end_id, tokenizer_path),
        capacity,
        compute_num_groups(documents),
    )


def compute_num_groups(
    documents: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of groups for the target group size. Larger groups need slightly less padding."""
    return max(1, math.ceil(documents.count() / documents_per_group))


def chunk_documents(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    The output has ``PIECE_SCHEMA``. A document that fits in one sequence is not split. Null or empty text yields
    one piece containing only ``end_id``. Rows with a null or duplicate ``doc_id`` are chunked like any other.
    Empty input produces empty output.
    """
    chunk_fn = partial(
        _chunk_batches,
        encoder=broadcast_encoder(documents.sparkSession, end_id, tokenizer_path),
        capacity=capacity,
    )
    return documents.select(id_and_text_columns()).mapInArrow(chunk_fn, PIECE_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, groups: int, seed: int = 0
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``. Pieces are contiguous within a sequence.

    A seeded hash buckets the documents into ``groups`` groups, each packed independently, longest piece first.
    Ties are broken by ``doc_id`` and ``start``, so the layout does not depend on the partitioning. Sequence ids
    are unique but not consecutive: the upper 32 bits hold the group id.

    Spark sorts the pieces and tasks stream them, keeping only the tree in memory. A very large document would
    still skew its group, so its later full-length pieces, which each fill a sequence, are spread over more groups.
    """
    pieces, num_partitions = pieces.drop("sequence_id", "offset"), get_partition_count(
        pieces.sparkSession
    )
    is_overflow = (F.col("length") == capacity) & (
        F.col("start") >= GROUPED_PIECES * capacity
    )
    overflow_group_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "start"), F.lit(max(groups, SURPLUS_GROUPS))
    )
    group_id = F.when(is_overflow, overflow_group_id).otherwise(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(groups))
    )
    bucketed = pieces.withColumns(
        {"sequence_id": F.shiftleft(group_id, 32), "offset": F.lit(0).cast("long")}
    )
    partitioned = bucketed.repartitionById(
        num_partitions, F.shiftright("sequence_id", 32).cast("int")
    )
    sorted_pieces = partitioned.sortWithinPartitions(
        "sequence_id", F.desc("length"), "doc_id", "start"
    )
    return sorted_pieces.mapInArrow(
        partial(_pack_first_fit, capacity=capacity), bucketed.schema.toNullable()
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``n_padding``, ``doc_ids``, ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched without padding.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    pad_bytes = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little").hex()),
            pad_length.cast("int"),
        )
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        pad_length.alias("n_padding"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
            pad_bytes,
        ).alias("ids"),
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], *, encoder: Broadcast, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            token_ids, offsets = encoder.value.encode(texts)
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            doc_indices = offsets_to_parent_indices(sizes_to_offsets(piece_counts))
            starts = concat_ranges(0, piece_counts) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary_array(
                        token_ids, sizes_to_offsets(lengths) * TOKEN_ID_BYTES
                    ).cast(pa.binary()),
                }
            )


def _pack_first_fit(
    batches: Iterator[pa.RecordBatch], *, capacity: int
) -> Iterator[pa.RecordBatch]:
    current_base_id = bins = None
    for batch in batches:
        assignments = []
        for base_id, size in zip(
            batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
        ):
            if base_id != current_base_id:
                current_base_id = base_id
                bins = TournamentTree(capacity)
            bin_idx, offset = bins.put(size)
            assignments.append((base_id + bin_idx, offset))
        yield pa.record_batch(
            [*batch.columns[:-2], *np.array(assignments, np.int64).T],
            batch.schema.names,
        )
