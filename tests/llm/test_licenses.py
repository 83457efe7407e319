from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galeframe.llm import queries
from galeframe.llm.license_templates import LICENSE_TEMPLATES
from galeframe.llm.licenses import LicenseNotice, LicenseScanner, scan_licenses
from galeframe.llm.patience import align_sequences, longest_increasing_subsequence
from galeframe.llm.text import as_utf8
from tests.llm.support import documents, prose
from tests.support.frames import collect_sorted_rows

SCANNER = LicenseScanner(LICENSE_TEMPLATES, 0.8)
MIT = LICENSE_TEMPLATES[0].text


def notices(text: str) -> list[LicenseNotice]:
    return SCANNER.scan(as_utf8(pa.array([text])))[0]


@settings(max_examples=100)
@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(positions):
    subsequence = [
        position
        for _, position in longest_increasing_subsequence(list(enumerate(positions)))
    ]
    all_increasing = [
        candidate
        for size in range(8)
        for candidate in combinations(positions, size)
        if list(candidate) == sorted(candidate)
    ]
    assert tuple(subsequence) in all_increasing and len(subsequence) == len(
        all_increasing[-1]
    )


@settings(max_examples=200)
@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align_sequences(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(align_sequences(text, text)) == len(text)


def test_aligns_repeated_words_between_unique_matches():
    assert align_sequences("the a x the b".split(), "the a the b".split()) == [
        (0, 0),
        (1, 1),
        (3, 2),
        (4, 3),
    ]


@pytest.mark.parametrize(
    "template", LICENSE_TEMPLATES, ids=lambda template: template.license
)
def test_distinguishes_each_template_from_similar_licenses(template):
    (notice,) = notices(f"{prose(1, 50)}\n# {template.text.upper()}\n{prose(2)}")
    assert (notice.license, notice.coverage, notice.start) == (
        template.license,
        1.0,
        50,
    )


def test_detects_edited_notice_but_ignores_fragments_and_reordered_words():
    words = MIT.split()
    (notice,) = notices(
        " ".join([*words[:20], "and", "also", "foo", *words[20:50], *words[58:]])
    )
    assert notice.license == "MIT" and 0.85 < notice.coverage < 0.95
    assert notices(" ".join(words[:40])) == notices(" ".join(sorted(words))) == []
    assert notices("Released under the XYZ License. " + prose(1, 5000)) == []


def test_notice_does_not_cross_document_boundaries():
    assert SCANNER.scan(as_utf8(pa.array(["All rights", "reserved"]))) == [[], []]


def test_scan_handles_edge_case_documents(spark):
    long_text = f"{prose(1) * 6000} {MIT} {MIT} " + "All rights reserved. " * 500
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "CC BY-SA 4.0"),
        (4, "CC BY-SA 4.0"),
        (None, MIT),
    ]
    scanned_df = scan_licenses(documents(spark, rows).selectExpr("*", "1 as terms"))
    assert collect_sorted_rows(
        scanned_df.selectExpr("doc_id", "licenses", "terms", "size(notices)"), "doc_id"
    ) == [
        (1, [], None, 0),
        (2, [], None, 0),
        (3, ["All-Rights-Reserved", "MIT"], "restricted", 502),
        *[(4, ["CC-BY-SA-4.0"], "copyleft", 1)] * 2,
        (None, ["MIT"], "permissive", 1),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_detects_licenses_in_sample_documents(spark, medium_dir):
    license_phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "MIT": "under the mit license",
    }
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        [name for name, phrase in license_phrases.items() if phrase in text.lower()]
        for text in texts
    ]
    assert any(expected)
    assert [
        licenses
        for _, licenses, *_ in collect_sorted_rows(
            queries.license_notices(spark, medium_dir), "doc_id"
        )
    ] == expected
