"""Tests of input and shuffle volume, measured with Spark's metrics. All text is synthetic."""

import random
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import awkward
from tests.support import (
    assert_rows_equal,
    configured,
    create_df,
    grouped,
    collect_tuples,
)
from topicmill.operators import categories, term_statistics
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.partitioned import PartitionedTable
from topicmill.sources.storage import materialise
from topicmill.streaming import documents, runner

N_TASKS = 2
PAGE_SCHEMA = "page_id bigint, text string"


@pytest.fixture(autouse=True)
def tables_count_as_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, settings):
        yield


def find_exchanges(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        return find_exchanges(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return find_exchanges(node.plan())
    nested = [
        exchange
        for i in range(node.children().size())
        for exchange in find_exchanges(node.children().apply(i))
    ]
    return [node, *nested] if node.nodeName() == "Exchange" else nested


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Return a function that sums a shuffle metric over an executed DataFrame and all checkpointed DataFrames."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return checkpoint(df)

    def sum_metric(result, metric_name):
        plans = [
            df._jdf.queryExecution().executedPlan()
            for df in (*checkpointed_dfs, result)
        ]
        return sum(
            node.metrics().apply(metric_name).value()
            for plan in plans
            for node in find_exchanges(plan)
        )

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return sum_metric


def create_documents_df(spark, term_lists):
    return materialise(
        create_df(
            spark, [(terms,) for terms in term_lists], "terms array<string>"
        ).coalesce(N_TASKS)
    )


def expected_collocations(term_lists, min_freq):
    pairs = [pair for terms in term_lists for pair in pairwise(terms or [])]
    first_counts = Counter(first for first, _ in pairs)
    second_counts = Counter(second for _, second in pairs)
    return [
        (
            first,
            second,
            n,
            n * len(pairs) / (first_counts[first] * second_counts[second]),
        )
        for (first, second), n in Counter(pairs).items()
        if n >= min_freq and None not in (first, second)
    ]


@pytest.fixture
def mostly_rare_pairs():
    rng = random.Random(1)
    return [[f"t{rng.randrange(300)}" for _ in range(100)] for _ in range(100)]


def test_rare_pairs_are_shuffled_only_for_counting(spark, shuffled, mostly_rare_pairs):
    result = term_statistics.find_collocations(
        create_documents_df(spark, mostly_rare_pairs)
    )
    assert_rows_equal(result, expected_collocations(mostly_rare_pairs, 3))
    assert (
        0
        < shuffled(result, "shuffleRecordsWritten")
        < 1.2 * sum(map(len, mostly_rare_pairs))
    )


@pytest.mark.parametrize("min_freq", [0, 1, 3])
def test_collocations_edge_cases(spark, min_freq):
    term_lists = [
        None,
        [],
        ["a"],
        ["lone"],
        ["a"] * 4,
        ["a", None, "b"],
        [None, None],
        ["", "a", "", ""],
        ["a", "b"],
    ]
    term_lists = term_lists * 3 + [["a", "rare", "b"]]
    result = term_statistics.find_collocations(
        create_documents_df(spark, term_lists), min_freq
    )
    assert_rows_equal(result, expected_collocations(term_lists, min_freq))


def test_collocations_shuffle_fewer_bytes_than_two_column_group_by(spark, shuffled):
    rng = random.Random(1)
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 11))) for _ in range(500)
    ]
    term_lists = [rng.choices(words, k=300) for _ in range(100)]
    pairs = create_df(
        spark,
        [pair for terms in term_lists for pair in pairwise(terms)],
        "a string, b string",
    )
    baseline = pairs.coalesce(N_TASKS).groupBy("a", "b").count()
    assert collect_tuples(baseline)
    baseline_bytes = shuffled(baseline, "shuffleBytesWritten")

    result = term_statistics.find_collocations(create_documents_df(spark, term_lists))
    assert_rows_equal(result, expected_collocations(term_lists, 3))
    assert shuffled(result, "shuffleBytesWritten") < baseline_bytes


def test_terms_with_spaces_and_percent_signs_do_not_collide(spark):
    words = [
        "a",
        "b",
        "a b",
        "b a",
        " ",
        "",
        "a ",
        " a",
        "%",
        "%20",
        "%25",
        "%2520",
        "a%20b",
        "é 語",
    ]
    term_lists = [[first, second] for first in words for second in words]
    result = term_statistics.find_collocations(
        create_documents_df(spark, term_lists), min_freq=1
    )
    assert_rows_equal(result, expected_collocations(term_lists, 1))


def generate_synthetic_words(rng, n_words):
    """Generate random words that are unchanged by stemming."""
    return ["".join(rng.choices("bcdfghkmnpqrtvwxz", k=6)) for _ in range(n_words)]


def compute_category_terms(spark, pages):
    rows = [
        (1, " ".join([*terms, *(f"[[Category:{name}]]" for name in names)]))
        for names, terms in pages
    ]
    return categories.top_terms_per_category(
        create_df(spark, rows, PAGE_SCHEMA).coalesce(N_TASKS), Lexicon()
    )


def expected_category_terms(pages):
    for name, members in grouped(
        (name, terms) for names, terms in pages for name in names
    ).items():
        counts = Counter(term for terms in members for term in terms)
        for rank, term in enumerate(
            sorted(counts, key=lambda term: (-counts[term], term))[:10], 1
        ):
            yield name, rank, term, counts[term], sum(
                term in terms for terms in members
            )


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Lower the minimum task size and pin parallelism so a few terms fill every task on any machine."""
    monkeypatch.setattr(categories, "_SMALLEST_TASK_TERMS", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", N_TASKS)


def test_small_categories_shuffle_pages_instead_of_terms(spark, shuffled, tiny_tasks):
    rng = random.Random(1)
    words = generate_synthetic_words(rng, 1000)
    pages = [
        ([f"A{n % 50}", f"B{n % 37}"], rng.choices(words, k=100)) for n in range(100)
    ]
    result = compute_category_terms(spark, pages)
    assert_rows_equal(result, expected_category_terms(pages))
    assert 0 < shuffled(result, "shuffleRecordsWritten") < 3 * len(pages)


@pytest.mark.parametrize(("max_large", "n_gathered"), [(100, 300), (1, 400), (0, 700)])
def test_large_categories_are_not_shuffled_to_one_task(
    spark, monkeypatch, tiny_tasks, max_large, n_gathered
):
    monkeypatch.setattr(categories, "_MAX_LARGE_CATEGORIES", max_large)
    rng = random.Random(1)
    words = generate_synthetic_words(rng, 200)
    pages = [
        ([f"C{n}", "All", *["Third"] * (n % 3 == 0)], rng.choices(words, k=20))
        for n in range(300)
    ]
    result = compute_category_terms(spark, pages)
    assert_rows_equal(result, expected_category_terms(pages))
    (exchange,) = find_exchanges(result._jdf.queryExecution().executedPlan())
    assert exchange.metrics().apply("shuffleRecordsWritten").value() == n_gathered


def test_small_wiki_is_not_repartitioned(spark):
    result = compute_category_terms(spark, [([f"C{n}"], ["cat"]) for n in range(100)])
    assert_rows_equal(result, [(f"C{n}", 1, "cat", 1, 1) for n in range(100)])
    assert "REPARTITION" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n_categories", [0, 1, 100])
def test_category_terms_edge_cases(spark, tiny_tasks, n_categories):
    uncounted = [
        None,
        "",
        "cats",
        "[[Category:Bare]]",
        "the [[Category:C0]]",
        "#REDIRECT [[A]] [[Category:C0]]",
    ]
    counted = [
        f"the cats cat [[Category:c{n}]] [[Category:C{n}]] [[Category: ]]"
        for n in range(n_categories)
    ]
    pages = create_df(
        spark, [(None, text) for text in (uncounted + counted) * 2], PAGE_SCHEMA
    )
    result = categories.top_terms_per_category(
        pages, Lexicon(stop_words=frozenset({"the"}))
    )
    assert_rows_equal(result, [(f"C{n}", 1, "cat", 4, 2) for n in range(n_categories)])


@pytest.fixture
def follow_pages(spark, tmp_path, output):
    """Return a function that runs the latest-documents stream on one batch of edits and returns the finished query."""

    def run_batch(batch_no, edits):
        (batch_dir := tmp_path / str(batch_no)).mkdir()
        awkward.write_tables(batch_dir, {"page_revisions": edits})
        stream = runner.edit_stream(spark, f"{tmp_path}/*/page_revisions.parquet")
        query = documents.start_latest_documents(stream, output, Lexicon())
        query.awaitTermination()
        return query

    return run_batch


def test_edit_batch_is_read_once(follow_pages):
    for batch_no in range(2):
        query = follow_pages(
            batch_no,
            [
                awkward.make_revision_row(100 * batch_no + n, n % 20, batch_no, "cats")
                for n in range(50)
            ],
        )
        assert sum(progress.numInputRows for progress in query.recentProgress) == 50


def test_latest_edits_span_all_partitions_without_second_shuffle(
    spark, follow_pages, monkeypatch
):
    batch_stats = []
    original_stem_pages = documents.stem_pages

    def stem_pages_spy(pages, lexicon):
        with_partition_id = pages.select(spark_partition_id(), "*")
        partition_ids = {
            partition_id for partition_id, *_ in collect_tuples(with_partition_id)
        }
        shuffles = find_exchanges(
            with_partition_id._jdf.queryExecution().executedPlan()
        )
        batch_stats.append(
            (
                len(partition_ids),
                any("text" in node.schema().fieldNames() for node in shuffles),
            )
        )
        return original_stem_pages(pages, lexicon)

    monkeypatch.setattr(documents, "stem_pages", stem_pages_spy)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}):
        for hour in range(2):
            follow_pages(
                hour,
                [
                    awkward.make_revision_row(
                        1000 * hour + n, n if n % 3 else 0, hour, "cats"
                    )
                    for n in range(300)
                ],
            )
    assert (
        batch_stats
        == [(int(spark.conf.get("spark.sql.shuffle.partitions")), False)] * 2
    )


def test_edit_batch_is_unpersisted_even_after_failure(spark, follow_pages, monkeypatch):
    def get_persisted_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def fail(*_):
        raise OSError("simulated crash")

    initial_rdd_ids = get_persisted_rdd_ids()
    follow_pages(0, [awkward.make_revision_row(1, 1, 0, "cats")])
    monkeypatch.setattr(PartitionedTable, "append", fail)
    with pytest.raises(Exception, match="simulated crash"):
        follow_pages(1, [awkward.make_revision_row(2, 1, 1, "dogs")])
    assert get_persisted_rdd_ids() <= initial_rdd_ids


def test_latest_documents_handle_duplicate_late_and_empty_edits(
    spark, follow_pages, output
):
    # Revision id, page id, hour of the edit and text.
    first = [
        (1, 0, 1, "cats"),
        (2, 1, 5, "cats"),
        (3, 2, 1, "cats"),
        (4, 3, 5, None),
        (5, 4, 1, "cats"),
    ]
    second = [
        (6, 0, 2, "dogs"),
        (7, 1, 1, "dogs"),
        (8, 2, 2, None),
        (9, 3, 1, "dogs"),
        (10, 4, 1, ""),
    ]
    for batch_no, edits in enumerate([first * 2, [], second * 2, first]):
        follow_pages(batch_no, [awkward.make_revision_row(*edit) for edit in edits])
    latest = documents.read_latest_documents(spark, output).select(
        "page_id", "rev_id", "text"
    )
    assert_rows_equal(latest, [(0, 6, "dog"), (1, 2, "cat"), (4, 10, "")])


def test_null_page_id_fails_stream_before_commit(spark, follow_pages, output):
    with pytest.raises(Exception, match="ValueError"):
        follow_pages(
            0,
            [
                awkward.make_revision_row(1, 1, 0, "cats"),
                awkward.make_revision_row(2, None, 0, "dogs"),
            ],
        )
    assert_rows_equal(documents.read_latest_documents(spark, output), [])
