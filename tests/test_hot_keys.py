"""Data skew tests on synthetic tables where one hot key accounts for at least a third of the rows.

Spark's thresholds are scaled down so that joins are planned as they would be for large tables.
"""

import pytest
from pyspark.sql.functions import count, input_file_name, spark_partition_id

from tests import awkward
from tests.support import assert_rows_equal, configured, create_df, collect_tuples
from topicmill.operators import (
    categories,
    ordering,
    redirects,
    revisions,
    term_statistics,
)
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.storage import materialise

N_ROWS = 9000
PAGE_SCHEMA = "page_id bigint, title string, text string"
EDIT_SCHEMA = "rev_id bigint, page_id bigint, edited_at timestamp, is_deletion boolean, text string"


@pytest.fixture(autouse=True)
def tables_count_as_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def was_split(capsys):
    """Return a function that checks whether AQE split a skewed join partition in an executed DataFrame."""

    def has_skew_join(df):
        df.explain()
        return "skew=true" in capsys.readouterr().out

    return has_skew_join


def get_skewed_key(row_no):
    return 0 if row_no % 3 == 0 else row_no


def test_subcorpora_use_skew_join_for_hot_category(spark, was_split):
    rows = [
        (n, f"Page {n}", f"[[Category:C{get_skewed_key(n)}]]") for n in range(N_ROWS)
    ]
    result = categories.build_subcorpora(
        create_df(spark, rows, PAGE_SCHEMA).repartition(4)
    )
    assert_rows_equal(result, [(f"C{get_skewed_key(n)}", n, 1) for n in range(N_ROWS)])
    assert was_split(result)


def test_subcategories_use_skew_join_for_hot_parent(spark, was_split):
    links = [(f"C{get_skewed_key(n)}", f"S{n}") for n in range(N_ROWS)]
    edges = materialise(
        create_df(spark, links, "parent string, child string").repartition(4)
    )
    frontier = edges.selectExpr(
        "parent AS root_category", "parent AS category"
    ).distinct()
    result = categories.find_subcategories(materialise(frontier), edges)
    assert_rows_equal(result, links)
    assert was_split(result)


def test_collocations_use_skew_join_for_hot_first_term(spark, was_split):
    rows = [([f"a{get_skewed_key(n)}", f"b{n}"],) for n in range(N_ROWS)]
    result = term_statistics.find_collocations(
        create_df(spark, rows, "terms array<string>"), min_freq=1
    )
    assert_rows_equal(
        result,
        [(*pair, 1, 3.0 if pair[0] == "a0" else float(N_ROWS)) for (pair,) in rows],
    )
    assert was_split(result)


def test_redirects_use_skew_join_for_hot_target(spark, was_split):
    articles = [(n, f"P{n}", "text") for n in range(N_ROWS)]
    redirect_pages = [
        (N_ROWS + n, f"R{n}", f"#REDIRECT [[P{get_skewed_key(n)}]]")
        for n in range(N_ROWS)
    ]
    resolved = redirects.resolve_redirects(
        create_df(spark, articles + redirect_pages, PAGE_SCHEMA).repartition(4)
    )
    hot_key_files = (
        resolved.filter("final_page_id = 0").select(input_file_name()).distinct()
    )
    assert hot_key_files.count() > 1

    result = redirects.propagate_to_redirects(
        spark.range(N_ROWS).toDF("page_id"), resolved
    )
    assert_rows_equal(
        result,
        [
            row
            for n in range(N_ROWS)
            for row in ((n, n), (get_skewed_key(n), N_ROWS + n))
        ],
    )
    assert was_split(result)


def test_hot_page_edits_are_spread_across_partitions(spark):
    rows = [
        (n, get_skewed_key(n), awkward.at(n // 10), False, "cats" if n % 2 else "dogs")
        for n in range(N_ROWS)
    ]
    edits = create_df(spark, rows, EDIT_SCHEMA)
    expected = [
        (n, 0, n - 3, 1, 1, 1) if n and not get_skewed_key(n) else (n, n, None, 1, 1, 0)
        for n in range(N_ROWS)
    ]
    assert_rows_equal(
        revisions.compute_term_changes(edits.repartition(4), Lexicon()), expected
    )

    lagged = ordering.with_lag(
        edits, "page_id", revisions.VERSION_COLUMNS, "rev_id", "previous"
    )
    partition_counts = collect_tuples(
        lagged.groupBy(spark_partition_id()).agg(count("previous"))
    )
    assert max(n_rows for _, n_rows in partition_counts) < N_ROWS / 6


def test_first_edits_are_spread_across_partitions(spark):
    rows = [
        (n, n // 2, awkward.at(n), False, "cats birds" if n % 2 else "cats dogs fish")
        for n in range(N_ROWS)
    ]
    changes = revisions.compute_term_changes(
        create_df(spark, rows, EDIT_SCHEMA).repartition(4), Lexicon()
    )
    with configured(spark, {"spark.sql.adaptive.skewJoin.enabled": False}):
        with_partition_id = materialise(
            changes.withColumn("task", spark_partition_id())
        )
    expected = [
        (n, n // 2, n - 1, 2, 1, 2) if n % 2 else (n, n // 2, None, 3, 3, 0)
        for n in range(N_ROWS)
    ]
    assert_rows_equal(with_partition_id.drop("task"), expected)
    assert (
        max(
            n_rows
            for _, n_rows in collect_tuples(with_partition_id.groupBy("task").count())
        )
        < N_ROWS / 6
    )
