import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm import naive
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, grouped, collect_tuples
from topicmill.llm import mixing, queries


def assert_mix(usage_df, rows):
    """Assert that usage for (doc_id, text, lang, source) rows matches the production weights, budget and epoch cap."""
    counts_by_source = grouped((row[3], len(naive.words(row[1]))) for row in rows)
    sizes = {
        source: sum(word_counts) for source, word_counts in counts_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = naive.targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    expected = [
        (
            row[0],
            len(naive.words(row[1])),
            sizes[row[3]],
            float(targets[row[3]]),
            row[3],
        )
        for row in rows
    ]
    assert_rows_equal(usage_df.drop("taken"), expected)
    for source, source_rows in grouped(
        (row["source"], row) for row in collect_dicts(usage_df)
    ).items():
        assert abs(sum(row["taken"] for row in source_rows) - targets[source]) <= 0.5
        assert all(0 <= row["taken"] <= 2 * row["size"] for row in source_rows)


def test_sources_reach_target_word_counts(spark, sample):
    rows = [tuple(row.values()) for row in sample.rows("documents")]
    usage_df = queries.source_mix(spark, sample.path)
    assert_mix(usage_df, rows)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(usage_df)
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[:3], []],
    ids=["odd", "no words", "empty"],
)
def test_handles_edge_case_tables(spark, rows):
    assert_mix(
        queries.plan_mix(with_clashing_columns(documents(spark, rows))).usage(), rows
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame of documents with equal word counts, mostly from one source."""
    return documents(
        spark,
        [
            (n, prose(n, 30), "en", "big" if n % 3 else "abc"[n % 9 // 3])
            for n in range(900)
        ],
    )


def plan(df, **options):
    weight = when(col("source") == "big", 5).when(col("source") != "c", 1)
    return mixing.mix_sources(
        df, weight, total_share=0.9, max_epochs=3, block_words=16, **options
    )


def test_schedule_windows_match_target_proportions(lopsided):
    spans = sorted(
        collect_dicts(plan(lopsided).spans),
        key=lambda span: (span["slot"], span["offset"]),
    )
    blocks = list(grouped((span["slot"], span) for span in spans).values())
    for block in blocks:
        assert [span["offset"] for span in block] == [
            sum(s["n_words"] for s in block[:i]) for i in range(len(block))
        ]
    assert sum(sum(span["n_words"] for span in block) != 16 for block in blocks) <= 3

    source_ranks = [block[0]["source_rank"] for block in blocks]
    for start in range(0, len(source_ranks) - 70, 13):
        counts = Counter(source_ranks[start : start + 70])
        assert (
            set(counts) == {0, 1, 2}
            and max(abs(counts[0] - 10), abs(counts[1] - 10), abs(counts[2] - 50)) <= 3
        )

    sampled_words = [
        (s["row"], s["epoch"], s["first_word"] + i)
        for s in spans
        for i in range(s["n_words"])
    ]
    assert len(set(sampled_words)) == len(sampled_words) and all(
        0 <= position < 30 for *_, position in sampled_words
    )


def test_mix_depends_on_seed_not_partitioning(lopsided):
    baseline = collect_tuples(plan(lopsided).usage())
    assert_rows_equal(plan(lopsided.repartition(7)).usage(), baseline)
    assert sorted(collect_tuples(plan(lopsided, seed=1).usage())) != sorted(baseline)


def test_whole_documents_are_emitted_once_per_sampled_epoch(spark):
    df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    upsampled_df = mixing.mix_sources(
        df, lit(1), total_share=2, max_epochs=2
    ).whole_documents(df)
    assert upsampled_df.columns == df.columns
    assert_rows_equal(
        upsampled_df, [row for row in collect_tuples(df) if naive.words(row[1])] * 2
    )


def test_whole_documents_follow_schedule_order(lopsided):
    sources = [
        row["source"] for row in collect_dicts(plan(lopsided).whole_documents(lopsided))
    ]
    assert len(sources) == pytest.approx(810, abs=2)
    assert all(
        abs(sources[start : start + 35].count("big") - 25) <= 3
        for start in range(len(sources) - 35)
    )


def test_rejects_too_many_sources(lopsided, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        plan(lopsided)
