"""Assertions for topic model invariants that hold regardless of random initialisation."""

from statistics import mean

import numpy as np
import pytest

from tests.naive import terms
from tests.support import grouped


def assert_top_terms(rows, documents):
    """Assert that each of the ten topics ranks its top vocabulary terms by descending weight.

    For large vocabularies, also check that topics differ and their terms have above-average mean frequency.
    """
    term_counts = {term: n for _, term, n, _ in terms.vocabulary(documents)}
    topics = grouped(
        (row["topic"], row) for row in sorted(rows, key=lambda row: row["term_rank"])
    )
    assert sorted(topics) == (list(range(10)) if term_counts else [])
    for top_terms in topics.values():
        assert [row["term_rank"] for row in top_terms] == list(
            range(1, min(10, len(term_counts)) + 1)
        )
        assert top_terms == sorted(
            top_terms, key=lambda row: (-row["weight"], row["term"])
        )
        assert len({row["term"] for row in top_terms} & set(term_counts)) == len(
            top_terms
        )
        assert (
            top_terms[-1]["weight"] > 0
            and sum(row["weight"] for row in top_terms) <= 1 + 1e-9
        )
    if len(term_counts) > 1000:
        assert (
            len(
                {
                    tuple((row["term"], row["weight"]) for row in top_terms)
                    for top_terms in topics.values()
                }
            )
            == 10
        )
        assert mean(term_counts[row["term"]] for row in rows) > mean(
            term_counts.values()
        )


def assert_mixtures(rows, n_topics=10):
    for row in rows:
        mixture = row["mixture"]
        if row["n_known"] == 0:
            assert mixture is None and row["top_topic"] is None
        else:
            assert (
                len(mixture) == n_topics
                and min(mixture) >= 0
                and sum(mixture) == pytest.approx(1)
            )
            assert row["top_topic"] == mixture.index(max(mixture))


def assert_related(rows, step=1):
    """Compare every ``step``-th ``(id, mixture, related_ids, similarities)`` with an exact nearest-neighbour search.

    At least 90% of the returned neighbours must have a similarity no more than 0.01 below the exact fifth best.
    """
    index_by_id = {row[0]: index for index, row in enumerate(rows)}
    vectors = np.sqrt([row[1] for row in rows])
    within_tolerance = []
    for index, (doc_id, _, related_ids, similarities) in list(enumerate(rows))[::step]:
        exact_similarities = vectors @ vectors[index]
        exact_top_k = np.sort(np.delete(exact_similarities, index))[::-1][:5]
        assert len(set(related_ids) - {doc_id}) == len(related_ids) == len(exact_top_k)
        assert similarities == pytest.approx(
            [exact_similarities[index_by_id[related_id]] for related_id in related_ids]
        )
        sort_keys = [
            (-similarity, related_id)
            for similarity, related_id in zip(similarities, related_ids)
        ]
        assert sort_keys == sorted(sort_keys)
        within_tolerance += [
            similarity >= exact_top_k[-1] - 0.01 for similarity in similarities
        ]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)
