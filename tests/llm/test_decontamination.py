import random
import re

import pytest

from galeframe.llm.decontamination import (
    summarize_contamination,
    find_matches,
    scan_for_contamination,
)
from galeframe.llm.phrase_index import build_phrase_index
from tests.llm.support import documents, prose, add_conflicting_columns
from tests.support.frames import create_df, collect_sorted_rows


def create_benchmark_df(spark, rows):
    return add_conflicting_columns(create_df(spark, "item_id long, text string", rows))


def split_words(text: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def find_matched_positions(
    words: list[bytes], phrase: list[bytes], slop: int
) -> set[int]:
    matched_positions = set()
    for start in (start for start, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for position, word in enumerate(
            words[start : start + len(phrase) + slop], start
        ):
            if word == remaining[0] and not (remaining := remaining[1:]):
                matched_positions.update(range(start, position + 1))
                break
    return matched_positions


@pytest.mark.parametrize("slop", [0, 2])
def test_index_search_matches_brute_force_across_segments_and_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(slop)

    def make_random_text(size: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice(" _\n,")
            for _ in range(size)
        )

    corpus = [(doc_id, make_random_text(rng.randrange(40))) for doc_id in range(120)]
    items = [
        (item_id, make_random_text(size))
        for item_id, size in enumerate([0, 3, 4, 5, 5, 6, 9, 12, 4, 5, 8, 7])
    ]
    expected = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in corpus):
        hits = {
            str(item_id): set().union(
                *(
                    find_matched_positions(words, item_words[start : start + 5], slop)
                    for start in range(max(len(item_words) - 4, 1))
                )
            )
            for item_id, item_words in (
                (item_id, split_words(text)) for item_id, text in items[1:]
            )
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(set().union(*hits.values())),
                sorted(filter(hits.get, hits)),
            )
        )

    index = build_phrase_index(
        documents(spark, corpus), str(tmp_path / "index"), segment_bytes=300
    )
    matches = find_matches(
        index, create_benchmark_df(spark, items), window=5, slop=slop, block_bytes=100
    )
    assert 10 < sum(row[2] > 0 for row in expected) < 120
    assert (
        collect_sorted_rows(summarize_contamination(index, matches), "doc_id")
        == expected
    )


def test_scan_handles_edge_case_documents(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    head, tail = passage.split(" w6 ")
    rows = [
        (1, None),
        (2, ""),
        (3, head + " w6"),
        (4, tail),
        (5, passage),
        (5, passage),
    ]
    rows += [(6, "a " * 1_200_000 + passage), (None, "Only, this!")]
    items = [
        (7, passage),
        (7, passage),
        (10, passage.upper()),
        (8, None),
        (9, "..."),
        (None, "only this"),
    ]
    result_df = scan_for_contamination(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df, "doc_id") == [
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 7, 0, []),
        (4, 5, 0, []),
        *[(5, 12, 12, ["10", "7"])] * 2,
        (6, 1_200_012, 12, ["10", "7"]),
        (None, 2, 2, [None]),
    ]


def test_scan_handles_empty_tables(spark):
    assert (
        scan_for_contamination(
            documents(spark, []), create_benchmark_df(spark, [(1, prose(1))])
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        scan_for_contamination(
            documents(spark, [(1, None)]), create_benchmark_df(spark, [])
        ),
        "doc_id",
    ) == [(1, 0, 0, [])]
