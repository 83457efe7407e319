"""The junk and the stand-in insults here are made up for the tests."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from galeframe.llm import queries, text_cnn
from galeframe.llm.quality import (
    QualitySettings,
    fit_quality,
    extract_ngram_features,
    score_quality,
)
from galeframe.llm.text import as_utf8
from galeframe.llm.text_cnn import TextCNNSettings, fit_network
from galeframe.llm.toxicity import calibrate_thresholds, flag_toxic, score_toxicity
from galeframe.llm.training import TrainingSample, sample_labelled_documents, sigmoid
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support.frames import create_df, to_pandas, collect_sorted_rows

TOXIC_WORDS = ["zorgle", "blixwad", "vexnub"]


def junk(seed: int) -> str:
    words = prose(seed).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{max(words, key=len)} " * 50,
    ][seed % 3]


def rude(seed: int) -> str:
    return f"{prose(seed, seed % 40)} {TOXIC_WORDS[seed % 3]} {prose(-seed, 20)}"


def texts(values) -> pa.LargeBinaryArray:
    return as_utf8(pa.array(values, pa.string()))


def sample(make_positive, make_negative, count: int = 150) -> TrainingSample:
    examples = [
        *map(make_positive, range(count)),
        *map(make_negative, range(count, 2 * count)),
    ]
    return TrainingSample(texts(examples), np.repeat([1, 0], count), 0.0)


@pytest.fixture(scope="module")
def quality_model():
    return fit_quality(sample(prose, junk))


@pytest.fixture(scope="module")
def network():
    return fit_network(sample(rude, prose))


def test_quality_model_separates_unseen_junk_from_prose(quality_model):
    unseen_seeds = range(1000, 1100)
    assert quality_model.score(texts(map(prose, unseen_seeds))).min() > 0.7
    assert quality_model.score(texts(map(junk, unseen_seeds))).max() < 0.3


def test_ngram_features_are_unit_vectors_per_document():
    features = extract_ngram_features(texts(["a b a", None, "b"]), QualitySettings())
    assert features.bounds.tolist() == [0, 4, 4, 5]
    assert sorted(features.values**2) == pytest.approx([0.2, 0.2, 0.2, 0.4, 1])


def test_stronger_l1_penalty_gives_sparser_weights(quality_model):
    sparse_model = fit_quality(sample(prose, junk), QualitySettings(l1=0.5))
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(quality_model.weights) / 3
    )


def test_detects_single_toxic_word_anywhere_in_unseen_text(network):
    unseen_seeds = range(1000, 1100)
    assert (
        network.score(
            texts([*map(rude, unseen_seeds), "BLIXWADS", prose(1) * 500 + " vexnub"])
        ).min()
        > 0.5
    )
    assert (
        network.score(texts([*map(prose, unseen_seeds), prose(7, 30_000)])).max() < 0.3
    )


def test_wide_filters_learn_word_order():
    def text_factory(phrase: str):
        return lambda seed: f"{prose(seed, 4)} {phrase} {prose(-seed, 4)}"

    settings = TextCNNSettings(min_steps=600, word_dropout=0.0)
    model = fit_network(
        sample(text_factory("zib zab"), text_factory("zab zib")), settings
    )
    assert (
        model.score(texts(map(text_factory("zib zab"), range(1000, 1020)))).min() > 0.7
    )
    assert (
        model.score(texts(map(text_factory("zab zib"), range(1000, 1020)))).max() < 0.3
    )


def test_distinguishes_one_ambiguous_word_from_several():
    def with_two_keywords(seed: int) -> str:
        return f"{rude(seed)} {rude(seed + 5000)}"

    def with_at_most_one_keyword(seed: int) -> str:
        return prose(seed) if seed % 3 else f"{rude(seed // 3)} {prose(seed, 30)}"

    model = fit_network(sample(with_two_keywords, with_at_most_one_keyword))
    assert model.score(texts(map(with_two_keywords, range(1000, 1050)))).min() > 0.7
    assert (
        model.score(texts(map(with_at_most_one_keyword, range(1000, 1050)))).max() < 0.3
    )


def test_chunked_pooling_matches_reference_convolution(network, monkeypatch):
    def reference_score(text: str) -> float:
        rows, index, _ = network.embedding_rows(texts([text]))
        word_vectors = np.pad(
            network.embeddings[rows[index]].sum(axis=1), ((3, 4), (0, 0))
        )
        responses = [
            network.filters @ word_vectors[start : start + 3].ravel()
            for start in range(len(word_vectors) - 2)
        ]
        hidden = np.maximum(
            np.sort(responses, axis=0)[[-1, -2]] + network.biases, 0
        ).astype(float)
        return sigmoid((hidden * network.output).sum() + network.intercept[0])

    monkeypatch.setattr(text_cnn, "WINDOWS_PER_STEP", 7)
    inputs = [rude(1), "", prose(2), "zorgle", prose(3, 2)]
    assert network.score(texts(inputs)) == pytest.approx(
        list(map(reference_score, inputs)), rel=1e-4
    )


@pytest.mark.parametrize(
    ("score", "model"), [(score_quality, "quality_model"), (score_toxicity, "network")]
)
def test_scoring_handles_edge_case_documents(spark, request, score, model):
    model = request.getfixturevalue(model)
    rows = [
        (1, None),
        (2, ""),
        (3, rude(1)),
        (3, rude(1)),
        (4, f"{prose(1)} " * 6000 + "zorgle"),
        (None, rude(1)),
    ]
    scored_df = score(documents(spark, rows).selectExpr("*", "'old' as score"), model)
    assert scored_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "score"]
    (
        null_score,
        empty_score,
        original_score,
        duplicate_score,
        long_score,
        null_id_score,
    ) = (row[-1] for row in collect_sorted_rows(scored_df, "doc_id"))
    assert (
        0 <= null_score == empty_score <= 1
        and original_score == pytest.approx(duplicate_score) == null_id_score
        and long_score > 0.7
    )
    assert score(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("fit", [fit_quality, fit_network])
def test_uninformative_samples_fall_back_to_class_prior(fit):
    assert fit(TrainingSample(texts([]), np.array([], int), 0.0)).score(
        texts(["a"])
    ) == pytest.approx([0.5])
    assert fit(TrainingSample(texts(["a", "b"]), np.array([1, 1]), 0.0)).score(
        texts(["", "a"])
    ) == pytest.approx([0.75] * 2)
    assert fit(TrainingSample(texts(["", None]), np.array([0, 1]), 0.0)).score(
        texts(["a"])
    ) == pytest.approx([0.5], abs=0.05)


def test_sampling_respects_size_limits_and_ignores_invalid_labels(spark):
    corpus_df = documents(
        spark,
        [(doc_id, f"text {doc_id:03}") for doc_id in range(100)]
        + [(0, None), (None, "x")],
    )
    label_rows = [(doc_id, int(doc_id < 4)) for doc_id in range(90)] + [
        (0, 0),
        (95, None),
        (96, 7),
        (None, 1),
        (500, 1),
    ]
    labels_df = create_df(spark, "doc_id long, toxic int", label_rows)
    row_limited = sample_labelled_documents(corpus_df, labels_df, "toxic", max_rows=20)
    assert np.bincount(row_limited.labels).tolist() == [10, 4]
    assert row_limited.prior_shift == pytest.approx(np.log(11 / 87))
    byte_limited = sample_labelled_documents(
        corpus_df.repartition(3), labels_df, "toxic", max_rows=20, max_bytes=44
    )
    assert len(byte_limited.texts) == 5 and set(byte_limited.texts) < set(
        row_limited.texts
    )
    assert (
        len(sample_labelled_documents(documents(spark, []), labels_df, "toxic").texts)
        == 0
    )


def test_calibrates_thresholds_per_language(spark):
    cases = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.02, 0),
        ("de", 0.2, 1),
        ("fr", 0.5, 0),
        ("fr", 0.8, 1),
    ] * 10
    cases += [("es", 0.1, 1), (None, 0.4, 0)]
    labels_df = create_df(
        spark,
        "doc_id long, lang string, score double, toxic int",
        [(doc_id, *row) for doc_id, row in enumerate(cases)],
    )
    scores_df = add_conflicting_columns(labels_df.drop("toxic"))
    flagged_df = flag_toxic(
        scores_df, calibrate_thresholds(scores_df, labels_df, 0.3), 0.3
    )
    assert collect_sorted_rows(
        flagged_df.select("lang", "score", "threshold", "flagged").distinct()
    ) == [
        ("de", 0.02, 0.2, False),
        ("de", 0.2, 0.2, True),
        ("en", 0.1, 0.3, False),
        ("en", 0.9, 0.3, True),
        ("es", 0.1, 0.3, False),
        ("fr", 0.5, 0.505, False),
        ("fr", 0.8, 0.505, True),
        (None, 0.4, 0.3, True),
    ]


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.7),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label, least_f1
):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    scores = to_pandas(query(spark, medium_dir)).sort_values(
        "doc_id", ignore_index=True
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels)
    assert (
        2
        * (held_out.predicted & held_out[label]).sum()
        / (held_out.predicted + held_out[label]).sum()
        >= least_f1
    )

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert (
        to_pandas(query(spark, str(tmp_path)))
        .sort_values("doc_id", ignore_index=True)
        .equals(scores)
    )
