from dataclasses import replace
from itertools import permutations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import array, col, rand, udf, when

from tests.support import assert_rows_equal, create_df, grouped, collect_tuples
from tests.topic_checks import assert_related
from topicmill.functions.expressions import with_pushdown_barrier
from topicmill.operators.corpus import Corpus
from topicmill.sources import storage
from topicmill.topics import (
    em,
    evaluation,
    expectation,
    label_blocks,
    matrix,
    neighbours,
    per_group,
)
from topicmill.topics.carry_over import solve_linear_assignment, carry_over
from topicmill.topics.incremental import IncrementalModel
from topicmill.topics.labelled import predict_labels, fit_labelled_topics
from topicmill.topics.many_labels import StoredTopics
from topicmill.topics.model import TopicModel, partition_deterministically
from topicmill.topics.settings import FAST_LEARNING, TopicSettings

THEMES = [
    [f"{theme}{letter}" for letter in "abcdefghij"] for theme in ("sea", "sky", "soil")
]
SETTINGS = replace(FAST_LEARNING, n_topics=3)


def create_corpus(spark, documents, label=None):
    rows = [(doc_id, label, terms) for doc_id, terms in enumerate(documents)]
    return Corpus.of(
        create_df(spark, rows, "doc_id bigint, label string, terms array<string>"),
        ["doc_id"],
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic corpus, sampling each document from one of three topics with disjoint vocabularies."""
    rng = np.random.default_rng(0)
    return create_corpus(
        spark, [rng.choice(THEMES[n % 3], 60).tolist() for n in range(300)]
    )


def get_sorted_top_terms(topic_matrix):
    return sorted(map(sorted, topic_matrix.top_term_lists()))


@pytest.mark.parametrize(
    "settings",
    [SETTINGS, TopicSettings(3, 30, "em", document_prior=1.1)],
    ids=["cyclic", "em"],
)
def test_fit_recovers_ground_truth_topics(planted, settings):
    assert get_sorted_top_terms(TopicModel.fit(planted, settings).matrix) == THEMES


@pytest.mark.parametrize("optimizer", ["online", "cyclic"])
def test_seeded_fit_is_deterministic_regardless_of_partitioning(planted, optimizer):
    settings = TopicSettings(n_topics=3, iterations=3, optimizer=optimizer)
    baseline = TopicModel.fit(planted, settings).matrix.weights
    repartitioned = replace(planted, vectors=planted.vectors.repartition(7))
    assert np.array_equal(
        baseline, TopicModel.fit(repartitioned, settings).matrix.weights
    )
    assert not np.allclose(
        baseline, TopicModel.fit(planted, replace(settings, seed=2)).matrix.weights
    )


def test_heldout_perplexity_selects_true_topic_count(planted):
    rows = evaluation.compare_topic_counts(
        planted, col("doc_id") % 10 == 0, SETTINGS, candidates=(2, 3)
    ).collect()
    assert [row.is_best for row in rows] == [False, True]
    assert rows[1].log_perplexity == pytest.approx(np.log(10), abs=0.15)


def test_compare_topic_counts_scans_training_documents_once(spark, planted):
    rows_scanned = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def record_scan(is_training):
        rows_scanned.add(int(is_training))
        return True

    materialised_df = storage.materialise(planted.vectors.repartition(30))
    is_heldout = when(col("doc_id") >= 10, col("doc_id") % 10 == 0)
    tracked_df = materialised_df.withColumn(
        "seen", with_pushdown_barrier(record_scan(is_heldout.eqNullSafe(False)))
    )
    result_df = evaluation.compare_topic_counts(
        replace(planted, vectors=tracked_df), is_heldout, SETTINGS, candidates=(3,)
    )
    assert [row[:4] for row in collect_tuples(result_df)] == [(3, 261, 29, 29 * 60)]
    assert 261 <= rows_scanned.value < 300


@pytest.mark.parametrize(
    "optimizer, expected",
    [("cyclic", [16, 24]), ("em", [16, 24]), ("online", [21, 201])],
)
def test_training_partition_count_scales_with_corpus_size(planted, optimizer, expected):
    settings = TopicSettings(optimizer=optimizer)
    sizes = (60_000, 600_000)
    partitioned_dfs = (
        partition_deterministically(replace(planted, size=size), settings)
        for size in sizes
    )
    assert [df.rdd.getNumPartitions() for df in partitioned_dfs] == expected


def test_incremental_model_recovers_topics_and_round_trips(spark, planted, output):
    model = IncrementalModel.start(planted.vocabulary, SETTINGS)
    for _ in range(3):
        model = model.learn(planted.vectors, steps=4)
    assert get_sorted_top_terms(model.matrix) == THEMES
    model.save(output)
    loaded = IncrementalModel.load(spark, output)
    assert (loaded.settings, loaded.progress) == (SETTINGS, model.progress)
    assert np.array_equal(loaded.matrix.amounts, model.matrix.amounts)
    assert loaded.learn(planted.vectors.limit(0)).progress == model.progress


def test_shuffle_aggregation_matches_driver_aggregation(planted, monkeypatch):
    initial_model = IncrementalModel.start(planted.vocabulary, SETTINGS)
    expected = initial_model.learn(planted.vectors).matrix.amounts
    monkeypatch.setattr(expectation, "_DIRECT_FETCH_CELLS", 0)
    assert np.allclose(
        initial_model.learn(planted.vectors).matrix.amounts, expected, rtol=1e-12
    )


def test_em_checkpointing_matches_recomputation_and_retains_only_latest(
    spark, planted, monkeypatch
):
    settings = TopicSettings(n_topics=3, optimizer="em", iterations=4)
    shared_dir = storage.get_shared_temp_dir(spark)

    def list_checkpoints():
        return set(Path(urlparse(shared_dir).path).glob("document-weights-*"))

    baseline = TopicModel.fit(planted, settings)
    checkpoints_before = list_checkpoints()
    monkeypatch.setattr(em, "_ITERATIONS_PER_CHECKPOINT", 1)
    assert np.allclose(
        TopicModel.fit(planted, settings).matrix.amounts,
        baseline.matrix.amounts,
        rtol=1e-10,
    )
    assert len(list_checkpoints() - checkpoints_before) == 1


def test_digamma_at_known_points():
    expected = [
        -np.euler_gamma - 2 * np.log(2),
        -np.euler_gamma,
        -np.euler_gamma + sum(1 / n for n in range(1, 100)),
    ]
    assert expectation.digamma(np.array([0.5, 1.0, 100.0])) == pytest.approx(
        expected, rel=1e-13
    )


@pytest.mark.parametrize("optimizer", ["online", "cyclic", "em"])
def test_single_word_corpus(spark, optimizer):
    corpus = create_corpus(spark, [["only"]])
    model = TopicModel.fit(corpus, TopicSettings(optimizer=optimizer))
    assert collect_tuples(model.matrix.top_terms_table()) == [
        (topic, 1, 0, "only", 1.0) for topic in range(10)
    ]
    assert sorted(collect_tuples(evaluation.coherence(model.matrix, corpus))) == [
        (n, ["only"], 0.0, 0) for n in range(10)
    ]
    assert sum(model.score(corpus.vectors).first().mixture) == pytest.approx(1)


@pytest.mark.parametrize(
    "terms, label", [(["word"], None), ([], "subject")], ids=["no labels", "no terms"]
)
def test_labelled_topics_handle_missing_labels_or_terms(spark, terms, label):
    corpus = create_corpus(spark, [terms, terms], label)
    topics = fit_labelled_topics(corpus, "label")
    assert (
        collect_tuples(topics.refined(corpus).table())
        == collect_tuples(topics.infer_shares(corpus.vectors, "doc_id"))
        == []
    )
    predictions = predict_labels(corpus, "doc_id", "label", col("doc_id") == 0).select(
        "predicted", "confidence"
    )
    assert set(collect_tuples(predictions)) == {(label, label and 1.0)}


def test_multiple_label_blocks_match_single_block(spark, monkeypatch):
    rng = np.random.default_rng(2)
    labels = ["sea", "sea", "sky", "", None]
    rows = [
        (n, labels[n % 5], rng.choice(THEMES[0] + THEMES[n % 3], n % 7).tolist())
        for n in range(60)
    ]
    corpus = Corpus.of(
        create_df(spark, rows, "doc_id bigint, subject string, terms array<string>"),
        ["doc_id"],
    )

    def fit_and_predict():
        topics = fit_labelled_topics(corpus, "subject")
        predictions = predict_labels(corpus, "doc_id", "subject", col("doc_id") < 40)
        return type(topics), [
            topics.refined(corpus, iterations=3).table(),
            topics.infer_shares(corpus.vectors, "doc_id", iterations=3),
            predictions.select("doc_id", "subject", "predicted", "confidence"),
        ]

    broadcast_cls, broadcast_results = fit_and_predict()
    monkeypatch.setattr(matrix, "MAX_MATRIX_CELLS", 2 * len(corpus.vocabulary))
    blockwise_cls, blockwise_results = fit_and_predict()
    assert blockwise_cls is StoredTopics is not broadcast_cls
    for result_df, expected_df in zip(blockwise_results, broadcast_results):
        assert_rows_equal(result_df, collect_tuples(expected_df))


def test_thousand_labels_in_two_blocks_match_brute_force_over_all_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(label_blocks, "MAX_BLOCK_LABELS", 600)
    rng = np.random.default_rng(6)
    rows = [
        (n, f"{n:04d}" if n < 1000 else None, rng.choice(THEMES[n % 3], 20).tolist())
        for n in range(1050)
    ]
    corpus = Corpus.of(
        create_df(spark, rows, "doc_id bigint, subject string, terms array<string>"),
        ["doc_id"],
    )
    counts = np.array(
        [[row[2].count(term) for term in sum(THEMES, [])] for row in rows]
    )
    initial_phi = (0.1 + counts[:1000]) / (0.1 + counts[:1000]).sum(
        axis=1, keepdims=True
    )

    phi = initial_phi
    theta = np.ones((1050, 1000))
    gamma = np.ones((50, 1000))
    for _ in range(10):
        scaled_counts = counts / (theta @ phi)
        theta, phi = 5 + theta * (scaled_counts @ phi.T), 0.1 + phi * (
            theta.T @ scaled_counts
        )
        phi /= phi.sum(axis=1, keepdims=True)
    for _ in range(20):
        exp_digamma = np.exp(expectation.digamma(gamma))
        gamma = 0.1 + exp_digamma * (
            counts[1000:] / (exp_digamma @ initial_phi) @ initial_phi.T
        )

    def collect_values(df):
        return np.asarray(
            df.toArrow().sort_by([(name, "ascending") for name in df.columns[:2]])[2]
        )

    topics = fit_labelled_topics(corpus, "subject")
    assert len(topics.blocks) == 2
    assert np.allclose(
        collect_values(topics.refined(corpus).table()), phi.ravel(), rtol=1e-9, atol=0
    )
    shares = collect_values(
        topics.infer_shares(corpus.vectors.filter("subject IS NULL"), "doc_id")
    )
    assert np.allclose(
        shares, (gamma / gamma.sum(axis=1, keepdims=True)).ravel(), rtol=1e-7, atol=0
    )


def test_model_too_large_to_broadcast_is_rejected(planted, monkeypatch):
    monkeypatch.setattr(matrix, "MAX_MATRIX_CELLS", 60)
    with pytest.raises(ValueError, match="at most 2 topics"):
        TopicModel.fit(planted, SETTINGS)


def test_settings_cap_batch_fraction_and_reject_unknown_optimizer():
    assert [TopicSettings().batch_fraction(size) for size in (1, 100)] == [
        1.0,
        pytest.approx(0.06),
    ]
    with pytest.raises(ValueError):
        TopicSettings(optimizer="gibbs")


def collect_related_documents(spark, mixtures, **options):
    scored_df = create_df(
        spark, list(enumerate(mixtures)), "doc_id bigint, mixture array<double>"
    )
    rows = collect_tuples(
        neighbours.find_related_documents(scored_df, "doc_id", **options)
    )
    assert len(rows) == len(mixtures) - mixtures.count(None)
    return rows


@pytest.mark.parametrize(
    "max_cells", [neighbours.MAX_CELLS, 40], ids=["small cells", "crowded cells"]
)
def test_finds_neighbours_when_a_third_of_documents_are_duplicates(
    spark, max_cells, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_CELLS", max_cells)
    mixtures = np.random.default_rng(1).dirichlet(np.full(10, 0.3), 20_000).tolist()
    assert_related(
        collect_related_documents(spark, mixtures + mixtures[:1] * 10_000), step=50
    )


def test_cells_per_document_is_independent_of_corpus_size(spark):
    mixture_col = array(*(rand(topic) / 10 for topic in range(10))).alias("mixture")
    for size in (10_000, 120_000):
        assignments_df = neighbours.assign_to_cells(
            spark.range(size).select("id", mixture_col), size
        )
        assert assignments_df.count() == neighbours.CELLS_PER_DOCUMENT * size


@pytest.mark.parametrize("size", [0, 1, 4])
def test_neighbours_in_tiny_corpus(spark, size):
    assert_related(
        collect_related_documents(
            spark, [*np.eye(4)[:size].tolist(), None], window_size=1
        )
    )


def test_cyclic_optimizer_trains_on_every_document(spark):
    corpus = create_corpus(spark, [[f"term{n}"] * 50 for n in range(400)])
    assert TopicModel.fit(corpus, SETTINGS).matrix.amounts.sum(axis=1).min() > 10


def test_warm_start_preserves_topic_ids_and_learns_new_terms(spark, planted):
    old_model = TopicModel.fit(planted, SETTINGS)
    rng = np.random.default_rng(3)
    new_topics = [[*theme[1:], f"{theme[0]}new"] for theme in THEMES]
    new_model = carry_over(
        old_model,
        create_corpus(
            spark, [rng.choice(new_topics[n % 3], 60).tolist() for n in range(300)]
        ),
    )
    for old_terms, new_terms in zip(
        old_model.matrix.top_term_lists(), new_model.matrix.top_term_lists()
    ):
        assert (
            {term.removesuffix("new") for term in new_terms}
            == set(old_terms)
            != set(new_terms)
        )


def test_linear_assignment_matches_brute_force_optimum():
    for gains in np.random.default_rng(4).integers(0, 6, (200, 5, 5)) / 7:
        assignment = solve_linear_assignment(gains)
        max_gain = max(
            gains[range(5), permutation].sum() for permutation in permutations(range(5))
        )
        assert sorted(assignment) == list(range(5)) and gains[
            range(5), assignment
        ].sum() == pytest.approx(max_gain)


def test_group_model_is_independent_of_other_groups_and_sharding(spark, monkeypatch):
    def collect_top_terms(rows):
        documents_df = create_df(
            spark, rows, "field string, doc_id bigint, terms array<string>"
        )
        return sorted(
            collect_tuples(
                per_group.top_terms_per_group(documents_df, "field", "doc_id", SETTINGS)
            )
        )

    rng = np.random.default_rng(5)
    nature_rows = [
        ("nature", n, rng.choice(THEMES[n % 3], 60).tolist()) for n in range(300)
    ]
    single_group = collect_top_terms(nature_rows)
    assert (
        sorted(map(sorted, grouped((row[1], row[3]) for row in single_group).values()))
        == THEMES
    )
    monkeypatch.setattr(per_group, "DOCUMENTS_PER_SHARD", 20)
    multi_group = collect_top_terms(
        [*nature_rows, ("silent", 1, []), ("tiny", 1, ["seaa"]), ("tiny", 2, [])]
    )
    assert multi_group[:30] == [
        (*row[:4], pytest.approx(row[4], rel=1e-5), *row[5:]) for row in single_group
    ]
    assert multi_group[30:] == [
        ("tiny", topic, 1, "seaa", 1.0, 1, 2, 1) for topic in range(3)
    ]
