import zlib
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from galeframe.llm import queries, token_files
from galeframe.llm.arrays import sizes_to_offsets
from galeframe.llm.pfor import (
    BLOCK_SIZE,
    HEADER_DTYPE,
    PLANE_BYTES,
    decode_blocks,
    encode_blocks,
)
from galeframe.llm.storage import open_file, publish_file
from galeframe.llm.text import as_utf8
from galeframe.llm.token_files import ShardReader, read_token_files, write_token_files
from galeframe.llm.tokenizing import TokenEncoder
from tests.llm.support import documents, prose, encode_text, tokenizer, unpack_token_ids
from tests.support.frames import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000'.|<a1é漢😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> TokenEncoder:
    return TokenEncoder(tokenizer(name), end_id=7)


def test_replaces_invalid_utf8_bytes():
    # The input is intentionally malformed UTF-8.
    token_ids, _ = encoder("byte_bpe_50k.json").encode(
        pa.array([b"a \xff\xc3 b"], pa.large_binary())
    )
    assert token_ids.tolist() == encode_text("a \ufffd\ufffd b", 7)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    token_ids, offsets = encoder(name).encode(as_utf8(pa.array(texts)))
    expected = [
        [*tokenizer(name).encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), min_size=1, max_size=40),
    st.integers(1, 20),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_blocks_round_trip(values, repeats, percentile):
    values = np.array(values * repeats, np.uint32)
    data, sizes = encode_blocks(values, percentile)
    assert sizes.sum() == len(data)
    assert (
        decode_blocks(data, sizes_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = (1000 + np.arange(BLOCK_SIZE) % 8).astype(np.uint32)
    values[[5, 77]] = 60_000
    data, _ = encode_blocks(values, 90)
    assert np.frombuffer(data, HEADER_DTYPE, 1).tolist() == [(1000, 3, 2, 2)]
    assert len(data) == HEADER_DTYPE.itemsize + 3 * PLANE_BYTES + 2 * 3


def test_edge_case_documents_round_trip_in_id_order_after_task_retry(
    spark, tmp_path, monkeypatch
):
    def publish_then_fail_first_attempt(location, parts):
        publish_file(location, parts)
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("a failure made up for the test")

    monkeypatch.setattr(token_files, "publish_file", publish_then_fail_first_attempt)
    rows = [
        (-4, ""),
        (1, None),
        (2, "twice"),
        (2, "twice"),
        (3, prose(1) * 5000),
        (2**62, "é 漢"),
        (None, "no id"),
    ]
    output_dir = str(tmp_path / "odd [name] %20")
    write_token_files(
        documents(spark, rows[::-1]), output_dir, end_id=0, shard_tokens=100
    )

    expected = [encode_text(text, 0) for _, text in rows]
    actual = collect_sorted_rows(read_token_files(spark, output_dir), "start")
    assert [doc_id for doc_id, *_ in actual] == [doc_id for doc_id, _ in rows]
    offsets = [0, *accumulate(map(len, expected))]
    assert [(start, start + size) for _, start, size, _ in actual] == list(
        pairwise(offsets)
    )
    assert [unpack_token_ids(packed_ids) for *_, packed_ids in actual] == expected

    largest_shard = max(
        (tmp_path / "odd [name] %20" / "shards").iterdir(),
        key=lambda path: path.stat().st_size,
    )
    with open_file(f"file:{largest_shard}") as file:
        reader = ShardReader(file)
        start = sizes_to_offsets(reader.documents["n_tokens"])[
            reader.documents["doc_id"].tolist().index(3)
        ]
        assert reader.ids(start + 1000, start + 1300).tolist() == expected[4][1000:1300]


def test_writes_empty_table_and_rejects_existing_output(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), end_id=0)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), end_id=0)


def test_sample_documents_round_trip(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    token_ids = [
        np.array(encode_text(text, 0), "<u4") for text in table["text"].to_pylist()
    ]
    expected = zip(
        table["doc_id"].to_pylist(),
        [0, *accumulate(map(len, token_ids))],
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted_rows(queries.token_file_round_trip(spark, small_dir)) == list(
        expected
    )
