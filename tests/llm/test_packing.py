import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galeframe.llm import queries
from galeframe.llm.packing import (
    TournamentTree,
    assemble_sequences,
    chunk_documents,
    pack_documents,
    assign_pieces_to_sequences,
)
from tests.llm.support import documents, prose, encode_text, unpack_token_ids
from tests.support.frames import create_df, collect_sorted_rows


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    return list(end_offsets.values())


@settings(max_examples=100)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_tournament_tree_selects_first_fit_bin(sizes):
    tree = TournamentTree(20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 20
        )
        assert tree.put(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="does not fit"):
        TournamentTree(10).put(11)


def test_packing_preserves_all_tokens_of_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(1, 20_000)),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
        (5, " a" * 63),
    ]
    pieces = (
        pack_documents(documents(spark, rows), capacity=64, end_id=1)
        .toArrow()
        .to_pylist()
    )
    expected = [
        (doc_id, start, token_ids[start : start + 64], len(token_ids))
        for doc_id, token_ids in (
            (doc_id, encode_text(text, 1)) for doc_id, text in rows
        )
        for start in range(0, len(token_ids), 64)
    ]
    actual = [
        (
            piece["doc_id"],
            piece["start"],
            unpack_token_ids(piece["ids"]),
            piece["doc_tokens"],
        )
        for piece in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert max(sequence_lengths(pieces)) == 64
    assert (
        len({piece["sequence_id"] >> 32 for piece in pieces if piece["doc_id"] == 3})
        > 100
    )
    assert pack_documents(documents(spark, []), capacity=64, end_id=1).count() == 0


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = chunk_documents(
        documents(
            spark, [(doc_id, prose(doc_id, doc_id % 9)) for doc_id in range(200)]
        ),
        32,
        1,
    )
    layouts = [
        collect_sorted_rows(
            assign_pieces_to_sequences(
                pieces_df.repartition(num_partitions), 32, groups=4
            ),
            "doc_id",
        )
        for num_partitions in (1, 5)
    ]
    assert layouts[0] == layouts[1]
    assert {sequence_id >> 32 for *_, sequence_id, _ in layouts[0]} == {0, 1, 2, 3}


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (doc_id, 0, size, np.full(size, doc_id, "<u4").tobytes())
        for doc_id, size in ((1, 2), (2, 7), (3, 4))
    ]
    assigned_df = assign_pieces_to_sequences(
        create_df(spark, "doc_id long, start long, length long, ids binary", rows),
        10,
        groups=1,
    )
    sequences = collect_sorted_rows(
        assemble_sequences(assigned_df, 10, pad_id=300), "sequence_id"
    )
    assert [(*row[1:-1], unpack_token_ids(row[-1])) for row in sequences] == [
        (9, 1, [2, 1], [0, 7], [2] * 7 + [1, 1, 300]),
        (4, 0, [3], [0], [3] * 4),
    ]


def test_sample_documents_pack_with_low_padding_overhead(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array(encode_text(row["text"], 1), "<u4") for row in rows
    }
    pieces = queries.packed_pieces(spark, small_dir).toArrow().to_pylist()
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            tokens_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, tokens_by_doc.values()))
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)
