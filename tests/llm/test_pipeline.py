"""The junk documents in these tests are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    tokenizer,
    unpack_token_ids,
)
from tests.support.frames import create_df, collect_sorted_rows

SHARED_LINE = prose(901, 55)
LEAKED = prose(902, 20)


def make_noisy_uppercase_text(seed: int) -> str:
    return "!! ".join(prose(seed).upper().split())


def write_tables(spark, folder, document_rows, label_rows) -> str:
    corpus_df = documents(spark, document_rows).selectExpr(
        "*", "string(null) as lang", "bigint(length(text)) as n_chars"
    )
    corpus_df.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id long, quality int", label_rows).write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, LEAKED)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rows = [
        (doc_id, prose(doc_id) if doc_id < 40 else make_noisy_uppercase_text(doc_id))
        for doc_id in range(60)
    ]
    rows += [(doc_id, f"{prose(doc_id)}\n{SHARED_LINE}") for doc_id in (100, 101, 102)]
    rows += [
        (110, prose(110, 3000)),
        (111, prose(110, 3000) + " more"),
        (112, prose(0)),
        (113, make_noisy_uppercase_text(113)),
    ]
    rows += [(120, f"{prose(120)} {LEAKED}")]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        [(doc_id, int(doc_id < 40)) for doc_id in range(60)],
    )


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, corpus_dir):
    tokens_by_doc = {}
    for doc_id, _, packed_ids in collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "start", "ids")
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(unpack_token_ids(packed_ids))
    expected = {doc_id: prose(doc_id) for doc_id in [*range(40), 100, 101]}
    expected |= {102: f"{prose(102)}\n{SHARED_LINE}", 110: prose(110, 3000)}
    assert {
        doc_id: tokenizer().decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.remove_shared_lines, [1, 2, 3, 3, 4, 5, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 3, 4, 5, None]),
        (corpus_pipeline.remove_contaminated, [1, 2, 3, 3, 4, None]),
        (corpus_pipeline.filter_by_quality, [3, 3, 4, 5, None]),
    ],
)
def test_stage_handles_edge_case_documents_and_preserves_extra_columns(
    spark, corpus_dir, stage, kept
):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3)),
        (3, prose(3)),
        (4, prose(4, 50_000)),
        (5, LEAKED),
        (None, prose(6)),
    ]
    result_df = stage(
        spark,
        documents(spark, rows).selectExpr("*", "1 as score", "2 as n_lines"),
        corpus_dir,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "score",
        "n_lines",
    ]
    actual = collect_sorted_rows(result_df, "doc_id")
    assert [doc_id for doc_id, *_ in actual] == kept
    assert {row[2:] for row in actual} == {
        (*["extra"] * len(CONFLICTING_COLUMNS), 1, 2)
    }


def test_pipeline_handles_empty_corpus_and_labels(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, data_dir).count() == 0
    assert (
        corpus_pipeline.filter_by_quality(
            spark, documents(spark, [(1, make_noisy_uppercase_text(1))]), data_dir
        ).count()
        == 1
    )
