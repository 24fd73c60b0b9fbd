import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    junk,
    create_documents_from_texts,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, collect_tuples
from topicmill.llm import quality_classifier, queries
from topicmill.llm.chain_crf import ChainCrf, forward_backward
from topicmill.llm.quality_classifier import Lines, QualityModel

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def training(spark):
    """Return high- and low-quality documents and their labels. Each document has one short, ambiguous line."""
    texts = [
        (junk(n) if n % 4 == 0 else prose(n)).replace("\n", f"\n{prose(-n, 2)}\n", 1)
        for n in range(120)
    ]
    return create_documents_from_texts(spark, texts), create_df(
        spark, [(n, int(n % 4 > 0)) for n in range(120)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return QualityModel.fit(*training)


def test_forward_backward_matches_brute_force_enumeration():
    evidence = np.random.default_rng(0).normal(0, 2, 9)
    coupling = 1.3
    offsets = np.array([0, 3, 4, 9])
    labellings = np.array(list(product((0, 1), repeat=9)))
    agreements = np.delete(
        labellings[:, 1:] == labellings[:, :-1], offsets[1:-1] - 1, axis=1
    ).sum(axis=1)
    weights = np.exp(labellings @ evidence + coupling * agreements)
    marginals, n_agreements, log_partition = forward_backward(
        evidence, coupling, offsets
    )
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert (n_agreements, log_partition) == pytest.approx(
        (weights @ agreements / weights.sum(), np.log(weights.sum()))
    )


def test_crf_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    offsets = np.arange(0, 16_001, 4)
    true_crf = ChainCrf(np.zeros(1), np.array([[1.5, -0.8, 0.4]]), 0.3, 0.9)
    features = rng.normal(size=(16_000, 1))
    labellings = np.array(list(product((0, 1), repeat=4)))
    scores = true_crf.evidence(features, offsets).reshape(-1, 4) @ labellings.T
    scores += true_crf.coupling * (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
    labels = labellings[
        np.argmax(scores + rng.gumbel(size=scores.shape), axis=1)
    ].ravel()
    fitted = ChainCrf.fit(features, labels, offsets, penalty=0.01)
    assert [*fitted.weights[0], fitted.bias, fitted.coupling] == pytest.approx(
        [1.5, -0.8, 0.4, 0.3, 0.9], abs=0.1
    )


def test_held_out_accuracy(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in sample.rows("labels")}
    rows = collect_dicts(queries.quality_scores(spark, sample.path))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in sample.rows("documents")
    )
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, training, tmp_path):
    docs_df, labels_df = training
    for name, label_expr in {
        "true": "label",
        "flipped": "IF(crc32(string(doc_id)) % 4 = 2, 1 - label, label)",
    }.items():
        labels_df.selectExpr("doc_id", f"{label_expr} AS quality").write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
    baseline_crf, flipped_crf = (
        queries.fit_quality_model(docs_df, str(tmp_path / name)).crf
        for name in ("true", "flipped")
    )
    assert np.array_equal(baseline_crf.weights, flipped_crf.weights)


def test_score_is_fraction_of_text_in_high_quality_lines(model):
    good_text = prose(500, 900)
    bad_text = junk(501, 300)
    mixed_text = f"{good_text}\n{bad_text}".encode()
    assert (model.line_scores(Lines.of([mixed_text])) > 0.5).tolist() == [True] * 30 + [
        False
    ] * 10
    assert model.text_scores([mixed_text])[0] == pytest.approx(
        len(good_text) / len(mixed_text), abs=0.03
    )


def test_short_line_inherits_label_from_neighbours(model):
    texts = [
        f"{make_text(600, 30)}\nKalo mi.\n{make_text(603, 30)}".encode()
        for make_text in (prose, junk)
    ]
    score_in_prose, score_in_junk = model.line_scores(Lines.of(texts))[[1, 4]]
    assert score_in_prose > 0.5 > score_in_junk


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_classifies_and_filters_edge_case_inputs(spark, model, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    scores = [float(model.text_scores([(row[1] or "").encode()])[0]) for row in rows]
    assert not any(scores[:3])
    assert_rows_equal(
        model.classify(docs_df, 0.7),
        [(row[0], score, int(score >= 0.7)) for row, score in zip(rows, scores)],
    )
    assert_rows_equal(
        model.keep_good(docs_df, 0.7),
        [row for row, score in zip(collect_tuples(docs_df), scores) if score >= 0.7],
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(None, 0), (7, None), (1, 0), (99, 0), (4, 5)], [(7, 1), (7, 1), (10, 1)]],
)
def test_defaults_to_high_quality_without_negative_examples(spark, labels):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    assert (
        QualityModel.fit(docs_df, create_df(spark, labels, LABEL_SCHEMA)).text_scores(
            [prose(1).encode()]
        )[0]
        > 0.7
    )


def test_sampling_respects_limits_and_ignores_partitioning_and_duplicates(
    training, model
):
    docs_df, labels_df = training
    assert (
        len(
            quality_classifier._sample_labelled_documents(
                docs_df, labels_df, max_documents=10, max_lines=1000
            )
        )
        == 10
    )
    assert (
        len(
            quality_classifier._sample_labelled_documents(
                docs_df, labels_df, max_documents=10, max_lines=16
            )
        )
        == 3
    )
    assert np.array_equal(
        QualityModel.fit(docs_df.union(docs_df).repartition(5), labels_df).crf.weights,
        model.crf.weights,
    )
