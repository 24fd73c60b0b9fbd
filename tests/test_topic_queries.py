import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import reverse

from tests.naive import terms as naive
from tests.support import assert_rows_equal, collect_dicts, grouped, collect_tuples
from tests.topic_checks import assert_mixtures, assert_related, assert_top_terms
from topicmill.queries import topics
from topicmill.sources.tables import read_table
from topicmill.topics.sampling import sample_minibatches


def get_in_vocabulary_terms(data):
    return {
        row["doc_id"]: [term for term in row["terms"] if term in data.term_ids]
        for row in data.articles
    }


@pytest.fixture(scope="session")
def scored(spark, data):
    return collect_dicts(topics.document_topic_mixtures(spark, data.path))


@pytest.fixture(scope="session")
def mixtures(scored):
    return {row["doc_id"]: row["mixture"] for row in scored if row["mixture"]}


def test_minibatches_have_expected_size_regardless_of_partitioning(spark, data):
    sampled = collect_tuples(topics.minibatch_sample(spark, data.path))
    n_docs = len(data.articles)
    expected = min(n_docs, 0.05 * n_docs + 1)
    assert len(set(sampled)) == len(sampled) and abs(
        len(sampled) - 10 * expected
    ) <= 5 * math.sqrt(10 * expected)
    for batch_no, size in Counter(row[0] for row in sampled).items():
        assert 1 <= batch_no <= 10 and abs(size - expected) <= 5 * math.sqrt(expected)
    assert all(fraction == pytest.approx(expected / n_docs) for *_, fraction in sampled)
    repartitioned_df = (
        read_table(spark, data.path, "articles")
        .filter("text IS NOT NULL")
        .repartition(5, reverse("text"))
    )
    assert_rows_equal(sample_minibatches(repartitioned_df, "doc_id"), sampled)


def test_topics_online(spark, data):
    rows = collect_tuples(topics.topics_online(spark, data.path))
    term_ids = data.term_ids
    weights = np.zeros((10, len(term_ids)))
    for topic, term_id, term, weight in rows:
        assert term_ids[term] == term_id
        weights[topic, term_id] = weight
    assert len(rows) == weights.size and (weights > 0).all()
    if len(term_ids) > 1000:
        assert (
            weights.sum(axis=1) == pytest.approx(1)
            and len(np.unique(weights, axis=0)) == 10
        )
        token_ids = [
            term_ids[term]
            for terms in get_in_vocabulary_terms(data).values()
            for term in terms
        ]
        assert np.log(weights.mean(axis=0)[token_ids]).mean() > -math.log(len(term_ids))


def test_topics_em(spark, data):
    rows = collect_dicts(topics.topics_em(spark, data.path))
    assert_top_terms(rows, [row["terms"] for row in data.articles])
    assert all(data.term_ids[row["term"]] == row["term_id"] for row in rows)


def test_topic_mixtures_correlate_with_subjects(data, scored):
    assert_mixtures(scored)
    assert sorted((row["doc_id"], row["n_known"]) for row in scored) == sorted(
        (doc_id, len(terms)) for doc_id, terms in get_in_vocabulary_terms(data).items()
    )
    subjects = {row["doc_id"]: row["subject"] for row in data.articles}
    pairs = [
        (subjects[row["doc_id"]], row["top_topic"]) for row in scored if row["n_known"]
    ]
    labelled = [pair for pair in pairs if pair[0]]
    if len(labelled) > 300:
        topic_agreement = grouped(
            (a[0] == b[0], a[1] == b[1]) for a, b in combinations(labelled, 2)
        )
        assert np.mean(topic_agreement[True]) > 1.5 * np.mean(topic_agreement[False])


@pytest.fixture(scope="session")
def topic_map(spark, data):
    return sorted(
        collect_dicts(topics.topic_map(spark, data.path)), key=lambda row: row["topic"]
    )


def test_topic_map(data, mixtures, topic_map):
    assert [row["topic"] for row in topic_map] == (
        list(range(10)) if data.term_ids else []
    )
    if topic_map:
        _, prevalence, weights, distances, x, y = (
            np.array([row[name] for row in topic_map]) for name in topic_map[0]
        )
        n_known = {
            doc_id: len(terms)
            for doc_id, terms in get_in_vocabulary_terms(data).items()
        }
        assert prevalence == pytest.approx(
            np.average([*mixtures.values()], 0, [*map(n_known.get, mixtures)])
        )
        assert weights.shape == (10, len(data.term_ids)) and weights.min() > 0
        assert weights.sum(axis=1) == pytest.approx(1)

        kl_divergence = (
            weights * np.log(2 * weights / (weights + weights[:, None]))
        ).sum(axis=2)
        assert distances == pytest.approx(
            (kl_divergence + kl_divergence.T) / 2, abs=1e-12
        )
        sq_dist = distances**2
        eigvals, eigvecs = np.linalg.eigh(
            (sq_dist.mean(0) + sq_dist.mean(1)[:, None] - sq_dist - sq_dist.mean()) / 2
        )
        assert np.outer(x, x) + np.outer(y, y) == pytest.approx(
            eigvecs[:, -2:] * eigvals[-2:] @ eigvecs[:, -2:].T, abs=1e-9
        )


def test_term_topic_assignments(spark, data, mixtures, topic_map):
    weights = np.array([row["weights"] for row in topic_map]).T
    expected = []
    for doc_id, terms in get_in_vocabulary_terms(data).items():
        for term, tf in Counter(terms).items():
            joint_probs = weights[term_id := data.term_ids[term]] * mixtures[doc_id]
            factors = (
                mixtures[doc_id][topic := int(joint_probs.argmax())],
                weights[term_id, topic],
            )
            expected.append(
                (
                    doc_id,
                    term_id,
                    term,
                    tf,
                    topic,
                    *factors,
                    joint_probs[topic] / joint_probs.sum(),
                )
            )
    assert_rows_equal(topics.term_topic_assignments(spark, data.path), expected)


def test_latent_semantic_space(spark, data):
    documents = get_in_vocabulary_terms(data)
    actual = dict(collect_tuples(topics.latent_semantic_space(spark, data.path)))
    assert sorted(actual) == sorted(documents)
    tfidf = np.zeros((len(documents), len(data.term_ids)))
    for row, terms in zip(tfidf, documents.values()):
        np.add.at(row, [data.term_ids[term] for term in terms], 1)
    tfidf *= np.log((len(tfidf) + 1) / ((tfidf > 0).sum(axis=0) + 1))
    tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-9)

    gram = tfidf @ tfidf.T
    components = np.array([actual[doc_id] for doc_id in documents]).reshape(-1, 10).T
    for component, eigval in zip(components, np.linalg.eigvalsh(gram)[::-1]):
        assert component @ component == pytest.approx(eigval, rel=0.01, abs=1e-12)
        assert (
            np.linalg.norm(gram @ component - eigval * component)
            <= 0.01 * abs(eigval) ** 1.5 + 1e-12
        )
    assert np.triu(components @ components.T, 1) == pytest.approx(0, abs=1e-9)


def test_topic_top_documents(spark, data, mixtures):
    titles = {row["doc_id"]: row["title"] for row in data.articles}
    expected = [
        (topic, rank, doc_id, titles[doc_id], -neg_share)
        for topic in range(10)
        for rank, (neg_share, doc_id) in enumerate(
            sorted((-mix[topic], key) for key, mix in mixtures.items())[:5], 1
        )
    ]
    result_df = topics.topic_top_documents(spark, data.path)
    assert_rows_equal(result_df.drop("top_terms"), expected)
    assert all(
        len(set(row["top_terms"]) & set(data.term_ids)) == 10
        for row in collect_dicts(result_df)
    )


def test_topic_readable_terms(spark, data):
    rows = collect_dicts(topics.topic_readable_terms(spark, data.path))
    assert_top_terms(rows, [row["terms"] for row in data.articles])
    word_counts = Counter(
        word for row in data.articles for word in naive.words(row["text"])
    )
    surface_forms = grouped(
        (naive.stem(word), (-count, word)) for word, count in word_counts.items()
    )
    assert all(
        row["display_word"] == min(surface_forms[row["term"]])[1] for row in rows
    )


def test_topic_subject_agreement(spark, data, mixtures):
    labelled = [
        row
        for row in data.articles
        if row["subject"] is not None and row["doc_id"] in mixtures
    ]
    pairs = [
        (int(np.argmax(mixtures[row["doc_id"]])), row["subject"]) for row in labelled
    ]
    per_topic, per_subject = (Counter(pair[i] for pair in pairs) for i in (0, 1))
    expected = [
        (*pair, n, n / per_topic[pair[0]], n / per_subject[pair[1]])
        for pair, n in Counter(pairs).items()
    ]
    assert_rows_equal(topics.topic_subject_agreement(spark, data.path), expected)


def test_topic_monthly_shares(spark, data, mixtures):
    dated_rows = [
        row for row in data.articles if row["created_at"] and row["doc_id"] in mixtures
    ]
    by_month = grouped(
        (row["created_at"].date().replace(day=1), mixtures[row["doc_id"]])
        for row in dated_rows
    )
    expected = [
        (
            month,
            topic,
            len(shares),
            float(np.mean(shares, 0)[topic]),
            int(sum(np.argmax(shares, 1) == topic)),
        )
        for month, shares in by_month.items()
        for topic in range(10)
    ]
    assert_rows_equal(topics.topic_monthly_shares(spark, data.path), expected)


def test_related_articles(spark, data, mixtures):
    rows = collect_tuples(topics.related_articles(spark, data.path))
    assert len(rows) == len(mixtures) and all(
        row[1] == pytest.approx(mixtures[row[0]]) for row in rows
    )
    assert_related(rows)


def test_topic_coherence(spark, data):
    postings = grouped(
        (term, doc_id)
        for doc_id, terms in get_in_vocabulary_terms(data).items()
        for term in set(terms)
    )
    rows = collect_tuples(topics.topic_coherence(spark, data.path))
    assert sorted(row[0] for row in rows) == (list(range(10)) if postings else [])
    topics_per_term = Counter(term for row in rows for term in row[1])
    for _, top_terms, coherence, n_exclusive in rows:
        pairs = [
            (set(postings[a]), set(postings[b])) for a, b in combinations(top_terms, 2)
        ]
        assert len(set(top_terms)) == 10
        assert coherence == pytest.approx(
            sum(math.log((len(a & b) + 1) / len(a)) for a, b in pairs)
        )
        assert n_exclusive == sum(topics_per_term[term] == 1 for term in top_terms)


def test_topic_seed_stability(spark, data):
    rows = sorted(collect_tuples(topics.topic_seed_stability(spark, data.path)))
    assert [row[:2] for row in rows] == [
        (run, topic) for run in (1, 2) for topic in range(10) if data.term_ids
    ]
    for run_no, _, top_terms, matched_topic, overlap in rows:
        overlaps = [
            len({*top_terms} & {*row[2]}) / len({*top_terms, *row[2]})
            for row in rows
            if row[0] != run_no
        ]
        assert (matched_topic, overlap) == (np.argmax(overlaps), max(overlaps))
    assert not rows or [row[2] for row in rows[:10]] != [row[2] for row in rows[10:]]


def test_topic_count_selection(spark, data):
    heldout = [
        terms
        for doc_id, terms in get_in_vocabulary_terms(data).items()
        if doc_id % 10 == 0
    ]
    sizes = (len(data.articles) - len(heldout), len(heldout), sum(map(len, heldout)))
    rows = sorted(collect_tuples(topics.topic_count_selection(spark, data.path)))
    assert [row[:4] for row in rows] == [(n_topics, *sizes) for n_topics in (5, 10, 20)]
    if sizes[2]:
        scores = [row[4] for row in rows]
        assert all(0 < score < math.inf for score in scores)
        assert [row[5] for row in rows] == [i == np.argmin(scores) for i in range(3)]
    else:
        assert {row[4:] for row in rows} == {(None, False)}


def test_subject_classifier(spark, data):
    subjects = {row["doc_id"]: row["subject"] for row in data.articles}
    training_ids = {
        doc_id
        for doc_id, subject in subjects.items()
        if subject is not None and doc_id % 5
    }
    rows = collect_tuples(topics.subject_classifier(spark, data.path))
    assert sorted(row[0] for row in rows) == sorted(set(subjects) - training_ids)
    for doc_id, role, predicted, confidence in rows:
        assert role == ("unlabelled" if subjects[doc_id] is None else "heldout")
        assert predicted in map(subjects.get, training_ids) and 0 < confidence <= 1
    if len(training_ids) >= 300:
        assert (
            np.mean([subjects[row[0]] == row[2] for row in rows if row[1] == "heldout"])
            >= 0.8
        )


def init_topics_from_labels(data):
    subjects = sorted({row["subject"] for row in data.articles} - {None})
    documents = {
        doc_id: [data.term_ids[term] for term in terms]
        for doc_id, terms in get_in_vocabulary_terms(data).items()
    }
    phi = np.full((len(data.term_ids), len(subjects)), 0.1)
    for row in data.articles:
        if row["subject"] is not None:
            np.add.at(
                phi[:, subjects.index(row["subject"])], documents[row["doc_id"]], 1
            )
    return subjects, documents, phi / phi.sum(axis=0)


def compute_topic_responsibilities(phi, token_ids, theta):
    weights = phi[token_ids] * theta
    return weights / weights.sum(axis=1, keepdims=True)


def test_subject_topics_refinement(spark, data):
    subjects, documents, phi = init_topics_from_labels(data)
    theta = dict.fromkeys(documents, 1.0)
    for _ in range(10):
        term_topic_counts = np.full(phi.shape, 0.1)
        for doc_id, token_ids in documents.items():
            responsibilities = compute_topic_responsibilities(
                phi, token_ids, theta[doc_id]
            )
            theta[doc_id] = 5 + responsibilities.sum(axis=0)
            np.add.at(term_topic_counts, token_ids, responsibilities)
        phi = term_topic_counts / term_topic_counts.sum(axis=0)
    expected = [
        (name, term, float(phi[i, k]))
        for k, name in enumerate(subjects)
        for term, i in data.term_ids.items()
    ]
    assert_rows_equal(topics.subject_topics_refinement(spark, data.path), expected)


def reference_digamma(x):
    shifted = x + 1000
    return (
        np.log(shifted)
        - 0.5 / shifted
        - 1 / (12 * shifted**2)
        - (1 / (x[:, None] + np.arange(1000))).sum(axis=1)
    )


def test_subject_mixture_inference(spark, data):
    subjects, documents, phi = init_topics_from_labels(data)
    expected = []
    for doc_id, token_ids in documents.items():
        gamma = np.ones(len(subjects))
        for _ in range(20):
            gamma = 0.1 + compute_topic_responsibilities(
                phi, token_ids, np.exp(reference_digamma(gamma))
            ).sum(axis=0)
        expected += [
            (doc_id, name, float(g / gamma.sum()))
            for name, g in zip(subjects, gamma)
            if token_ids
        ]
    assert_rows_equal(topics.subject_mixture_inference(spark, data.path), expected)
