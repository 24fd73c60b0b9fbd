"""Tests of the count vectors used to fit per-group topic models, on synthetic documents."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.support import create_df, collect_tuples
from topicmill.sources.storage import store_table
from topicmill.topics import per_group
from topicmill.topics.settings import FAST_LEARNING


@pytest.fixture
def vectors_of(spark, monkeypatch):
    """Return a function that fits the models and returns the count vector DataFrame with its original query plan."""
    captured_dfs = {}

    def store_table_spy(df, label):
        captured_dfs[label] = df
        return store_table(df, label)

    def fit(rows, vocabulary_size):
        documents = create_df(
            spark, rows, "field string, doc_id bigint, terms array<string>"
        )
        settings = replace(FAST_LEARNING, iterations=1)
        per_group.top_terms_per_group(
            documents, "field", "doc_id", settings, vocabulary_size
        )
        return captured_dfs["group-vectors"]

    monkeypatch.setattr(per_group, "store_table", store_table_spy)
    return fit


def test_documents_are_vectorised_without_shuffle_by_term(vectors_of, capsys):
    vectors_of([("sea", 1, ["cod", "eel", "cod"])], 10).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert len(shuffles) == 2 and not any("term#" in line for line in shuffles)


def test_split_group_is_vectorised_with_its_own_vocabulary(vectors_of, monkeypatch):
    monkeypatch.setattr(per_group, "DOCUMENTS_PER_PART", 1)
    sea_docs = [("sea", n, ["eel", *["cod"] * n, f"rare{n}"]) for n in range(1, 20)]
    dropped_docs = [
        ("sea", 20, ["rare"]),
        ("sea", 21, []),
        ("sea", 22, None),
        ("silent", 1, []),
        (None, 1, ["cod"]),
    ]
    sky_docs = [
        ("sky", 1, ["owl", "cod"]),
        ("sky", 1, ["owl", "owl"]),
        ("sky", None, ["cod", None]),
    ]
    rows = collect_tuples(
        vectors_of(sea_docs + dropped_docs + sky_docs, 2).select(
            "group", "term_ids", "term_counts"
        )
    )
    expected = [
        *(("sea", (0, 1), (n, 1)) for n in range(1, 20)),
        ("sky", (0, 1), (3, 1)),
        ("sky", (1,), (1,)),
    ]
    assert Counter(
        (group, tuple(ids), tuple(counts)) for group, ids, counts in rows
    ) == Counter(expected)
