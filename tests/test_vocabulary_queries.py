import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.naive import terms as naive
from tests.support import assert_rows_equal, create_df, grouped, collect_tuples
from topicmill.operators.corpus import summarise
from topicmill.operators.vocabulary import MAX_VOCABULARY_SIZE, Vocabulary
from topicmill.queries import vocabulary


def test_term_frequencies(spark, data):
    assert_rows_equal(
        vocabulary.term_frequencies(spark, data.path),
        naive.frequencies(row["terms"] for row in data.articles),
    )


def test_vocabulary_top_terms(spark, data):
    expected = naive.vocabulary(row["terms"] for row in data.articles)
    assert_rows_equal(vocabulary.vocabulary_top_terms(spark, data.path), expected)


def test_vocabulary_pruned(spark, data):
    documents = [
        [naive.stem(w) for w in naive.words(row["text"]) if w not in data.stop_words]
        for row in data.articles
    ]
    eligible_terms = [
        row for row in naive.frequencies(documents) if 2 <= row[2] <= len(documents) / 2
    ]
    expected = [(term_id, *row) for term_id, row in enumerate(eligible_terms[:20_000])]
    assert_rows_equal(vocabulary.vocabulary_pruned(spark, data.path), expected)


def test_document_term_counts(spark, data):
    expected = [
        (row["doc_id"], data.term_ids[term], term, tf)
        for row in data.articles
        for term, tf in Counter(row["terms"]).items()
        if term in data.term_ids
    ]
    assert_rows_equal(vocabulary.document_term_counts(spark, data.path), expected)


def test_saved_vocabulary_vectors(spark, data):
    articles_by_is_training = grouped(
        (bool(row["created_at"] and row["created_at"].year < 2024), row)
        for row in data.articles
    )
    term_ids = naive.term_ids(row["terms"] for row in articles_by_is_training[True])
    expected = [
        (
            row["doc_id"],
            *naive.vectorise_document(row["terms"], term_ids),
            sum(term not in term_ids for term in row["terms"]),
        )
        for row in articles_by_is_training[False]
    ]
    assert_rows_equal(vocabulary.saved_vocabulary_vectors(spark, data.path), expected)


def test_dense_document_ids(spark, data):
    sorted_articles = sorted(data.articles, key=lambda row: row["doc_id"])
    expected = [
        (row["doc_id"], doc_no, row["title"])
        for doc_no, row in enumerate(sorted_articles)
    ]
    assert_rows_equal(vocabulary.dense_document_ids(spark, data.path), expected)


def test_vocabulary_coverage(spark, data):
    documents = [row["terms"] for row in data.articles]
    ranked_terms = naive.frequencies(documents)
    expected = []
    for limit in (1000, 5000, 10_000, 20_000, 50_000, 100_000):
        top_terms = {term: occurrences for term, occurrences, _ in ranked_terms[:limit]}
        nonzero_counts = [
            len({term for term in document if term in top_terms})
            for document in documents
        ]
        coverage = (
            sum(top_terms.values()) / sum(map(len, documents)) if top_terms else None
        )
        expected.append(
            (
                limit,
                len(top_terms),
                min(top_terms.values(), default=None),
                sum(nonzero_counts),
                coverage,
                nonzero_counts.count(0),
            )
        )
    assert_rows_equal(vocabulary.vocabulary_coverage(spark, data.path), expected)


def test_corpus_summary_by_language(spark, data):
    rows, expected = data.with_text("documents"), []
    for lang, documents in grouped(
        (row["lang"], naive.terms(row["text"], data.stop_words)) for row in rows
    ).items():
        ranked_terms = naive.frequencies(documents)
        top_terms = ranked_terms[:20_000]
        totals = sum(row[2] for row in top_terms), sum(row[1] for row in top_terms)
        expected.append(
            (lang, len(documents), len(ranked_terms), len(top_terms), *totals)
        )
    assert_rows_equal(vocabulary.corpus_summary_by_language(spark, data.path), expected)


def test_document_keywords(spark, data):
    doc_freq = Counter(term for row in data.articles for term in set(row["terms"]))
    expected = []
    for row in data.articles:
        counts = Counter(term for term in row["terms"] if term in data.term_ids)
        tf_idf = {
            term: tf * math.log((len(data.articles) + 1) / (doc_freq[term] + 1))
            for term, tf in counts.items()
        }
        top_keywords = sorted(
            (-round(score, 9), term) for term, score in tf_idf.items()
        )[:5]
        expected += [
            (row["doc_id"], rank, term, counts[term], tf_idf[term])
            for rank, (_, term) in enumerate(top_keywords, 1)
        ]
    assert_rows_equal(vocabulary.document_keywords(spark, data.path), expected)


def test_approx_distinct_terms(spark, data):
    groups = grouped(
        (("subject", row["subject"]), row["terms"]) for row in data.articles
    )
    groups["all", None] = [row["terms"] for row in data.articles]
    estimates = collect_tuples(vocabulary.approx_distinct_terms(spark, data.path))
    for scope, subject, n_documents, n_occurrences, estimate in estimates:
        documents = groups.pop((scope, subject))
        n_distinct = len(set().union(*documents))
        assert (n_documents, n_occurrences) == (
            len(documents),
            sum(map(len, documents)),
        )
        assert abs(estimate - n_distinct) <= 0.05 * n_distinct
    assert not groups


def test_approx_frequent_terms(spark, data):
    counts = Counter(term for row in data.articles for term in row["terms"])
    total = counts.total()
    estimates = collect_tuples(vocabulary.approx_frequent_terms(spark, data.path))
    assert {term for term, *_ in estimates} >= {
        term for term, n in counts.items() if n >= 0.001 * total
    }
    for term, estimate, total_occurrences in estimates:
        assert total_occurrences == total
        assert counts[term] >= 0.0008 * total
        assert 0 <= estimate - counts[term] <= 0.0002 * total


def test_approx_length_quantiles(spark, data):
    groups = grouped((row["subject"], len(row["terms"])) for row in data.articles)
    estimates = collect_tuples(vocabulary.approx_length_quantiles(spark, data.path))
    assert Counter(row[:2] for row in estimates) == {
        (subject, pct): 1 for subject in groups for pct in (10, 50, 90, 99)
    }
    for subject, pct, n, estimate in estimates:
        lengths = sorted(groups[subject])
        tolerance = 0.005 * n + 1
        assert n == len(lengths) and estimate in lengths
        assert (
            bisect_left(lengths, estimate) + 1 - tolerance
            <= n * pct / 100
            <= bisect_right(lengths, estimate) + tolerance
        )


def test_total_tokens_counts_distinct_terms_per_document(spark):
    documents = create_df(
        spark, [(["x", "x", "y"],), (["y"],), ([],)], "terms array<string>"
    )
    assert collect_tuples(summarise(documents)) == [(3, 2, 2, 3, 4)]
    assert collect_tuples(summarise(documents, vocabulary_size=1)) == [(3, 2, 1, 1, 2)]


def test_vocabulary_breaks_ties_by_code_point_and_enforces_max_size(spark):
    documents = create_df(spark, [(["𝒶", "ｚ", "é", "z", "z"],)], "terms array<string>")
    assert Vocabulary.fit(documents, 3).terms == ["z", "é", "ｚ"]
    with pytest.raises(ValueError):
        Vocabulary.fit(documents, MAX_VOCABULARY_SIZE + 1)
