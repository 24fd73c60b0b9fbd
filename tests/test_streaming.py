"""Tests for streaming jobs using randomized input batches, with a crash before one commit and a replay of another."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from tests import awkward
from tests.naive import dumps, feeds
from tests.naive import terms as naive_terms
from tests.support import (
    assert_rows_equal,
    configured,
    collect_dicts,
    create_df,
    collect_tuples,
    write_files,
)
from tests.topic_checks import assert_mixtures, assert_top_terms
from topicmill.operators.revisions import deduplicate_within_batches
from topicmill.operators.vocabulary import Vocabulary
from topicmill.plans import dump_jobs, scoring
from topicmill.queries.inputs import read_article_terms, wiki_pages
from topicmill.sources import commits
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.partitioned import PartitionedTable
from topicmill.sources.tables import read_texts
from topicmill.streaming import (
    daily_terms,
    documents,
    feed_audit,
    runner,
    terms,
    topics,
)
from topicmill.topics.settings import TopicSettings

SOURCES = {
    "dump_files": runner.dump_stream,
    "page_revisions": runner.edit_stream,
    "articles": runner.article_stream,
}
N_PARTS = 3


@pytest.fixture(params=["sample", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def write_input_batch(data, table, batch_id, input_dir):
    rows = data.table(table)
    rows = rows.take(
        random.Random(1).sample(range(len(rows)), len(rows))[batch_id::N_PARTS]
    )
    input_dir.mkdir(exist_ok=True)
    if table == "dump_files":
        write_files(
            input_dir, {row["file_name"]: row["xml_text"] for row in rows.to_pylist()}
        )
    else:
        pq.write_table(rows, input_dir / f"part-{batch_id}.parquet")


def remove_last_batch_commit(output):
    """Delete the checkpoint's last commit log entry to simulate a crash right after the sink finished."""
    commit_log_dir = Path(output, "_checkpoint", "commits")
    last_batch_id = max(
        int(entry.name) for entry in commit_log_dir.iterdir() if entry.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commit_log_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, data, tmp_path, output, die_before_commit, monkeypatch):
    monkeypatch.setattr(commits, "CHANGES_BEFORE_COMPACTION", 1)
    input_dir = tmp_path / "inbox"

    def run(table, start_query, crash=True):
        def process_available():
            start_query(SOURCES[table](spark, str(input_dir))).awaitTermination()

        write_input_batch(data, table, 0, input_dir)
        process_available()
        write_input_batch(data, table, 1, input_dir)
        if crash:
            with die_before_commit():
                process_available()
        process_available()
        remove_last_batch_commit(output)
        write_input_batch(data, table, 2, input_dir)
        process_available()

    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        yield run


def test_dump_cleaning(spark, data, feed, output):
    feed(
        "dump_files",
        lambda records: documents.start_dump_cleaning(records, output, data.lexicon),
    )
    assert_rows_equal(
        dump_jobs.read_pages(spark, output).drop("ns"), dumps.documents(data)
    )
    files = data.rows("dump_files")
    n_malformed = sum(row["xml_text"].count("<page>") for row in files) - len(
        list(dumps.pages(files))
    )
    assert dump_jobs.read_quarantine(spark, output).count() == n_malformed


def test_latest_documents(spark, data, feed, output):
    feed(
        "page_revisions",
        lambda edits: documents.start_latest_documents(edits, output, data.lexicon),
    )
    assert_rows_equal(
        documents.read_latest_documents(spark, output), feeds.latest_documents(data)
    )


def test_feed_audit(spark, data, feed, output):
    feed("page_revisions", lambda edits: feed_audit.start_feed_audit(edits, output))
    assert_rows_equal(feed_audit.read_feed_audit(spark, output), feeds.audit(data))


def test_daily_top_terms(spark, data, feed, output):
    feed(
        "page_revisions",
        lambda edits: daily_terms.start_daily_top_terms(edits, output, data.lexicon),
    )
    assert_rows_equal(
        daily_terms.read_daily_top_terms(spark, output), feeds.daily_top_terms(data)
    )


def test_vocabulary(spark, data, feed, output):
    size = len(data.term_ids) // 4
    feed(
        "articles",
        lambda articles: terms.start_vocabulary(articles, output, data.lexicon, size),
    )
    expected = naive_terms.vocabulary((row["terms"] for row in data.articles), size)
    assert_rows_equal(terms.read_vocabulary(spark, output), expected)


def test_term_registry(spark, data, feed, output):
    feed(
        "articles",
        lambda articles: terms.start_term_registry(articles, output, data.lexicon),
    )
    assert_rows_equal(
        terms.read_term_registry(spark, output), feeds.term_register(data)
    )


def test_edit_scoring_uses_initial_model_across_restarts(
    spark, data, feed, output, tmp_path
):
    models, model_output = [], str(tmp_path / "model")

    def refit_and_start(edits):
        settings = TopicSettings(iterations=2, seed=len(models))
        models.append(
            scoring.train_on_pages(
                wiki_pages(spark, data.path), model_output, data.lexicon, settings
            )
        )
        return topics.start_edit_scoring(edits, model_output, output)

    feed("page_revisions", refit_and_start, crash=False)
    scores_df = topics.read_edit_scores(spark, output)
    assert_rows_equal(
        scores_df.select("rev_id", "page_id", "n_known"),
        feeds.known_terms_per_edit(data),
    )
    assert_mixtures(collect_dicts(scores_df))
    all_edits_df = (
        read_texts(spark, data.path, "page_revisions")
        .filter("NOT is_deletion")
        .distinct()
    )
    assert_rows_equal(
        scores_df,
        collect_tuples(
            models[0].score_wikitext(all_edits_df).select(scores_df.columns)
        ),
    )


def test_topic_training_processes_each_article_exactly_once(spark, data, feed, output):
    vocabulary = Vocabulary.fit(read_article_terms(spark, data.path))
    feed(
        "articles",
        lambda articles: topics.start_topic_training(
            articles, output, vocabulary, data.lexicon
        ),
    )
    rows = collect_dicts(topics.describe_model(topics.read_model(spark, output)))
    assert_top_terms(rows, [row["terms"] for row in data.articles])
    in_vocab_counts = [
        sum(term in data.term_ids for term in row["terms"]) for row in data.articles
    ]
    seen_counts = {(row["n_documents_seen"], row["n_occurrences_seen"]) for row in rows}
    assert seen_counts == {
        (len(in_vocab_counts) - in_vocab_counts.count(0), sum(in_vocab_counts))
    }


def test_query_with_trigger_interval_stays_active(
    spark, awkward_data, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = feed_audit.start_feed_audit(
        runner.edit_stream(spark, str(input_dir), 1),
        output,
        interval="100 milliseconds",
    )
    try:
        for batch_id in range(N_PARTS):
            write_input_batch(
                awkward_data, "page_revisions", batch_id, tmp_path / "upload"
            )
            (tmp_path / "upload").rename(input_dir / str(batch_id))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(
        feed_audit.read_feed_audit(spark, output), feeds.audit(awkward_data)
    )


def test_stream_rejects_output_dir_of_batch_job(spark, tmp_path, output):
    input_dir = write_files(tmp_path / "inbox", {})
    dump_jobs.ingest(spark, input_dir, output)
    with pytest.raises(ValueError, match="no stream checkpoint"):
        feed_audit.start_feed_audit(runner.edit_stream(spark, input_dir), output)


@pytest.mark.parametrize("table", SOURCES)
def test_stream_reads_files_a_month_older_than_latest(
    spark, sample, tmp_path, output, table
):
    input_dir = tmp_path / "inbox"
    month_ago = time.time() - 31 * 86_400
    counts = []
    input_dir.mkdir()
    for batch_id in range(N_PARTS):
        write_input_batch(sample, table, batch_id, input_dir / str(batch_id))
        for file in (input_dir / str(batch_id)).iterdir():
            os.utime(file, (month_ago, month_ago) if batch_id else None)
        writer = runner.create_checkpointed_writer(
            SOURCES[table](spark, str(input_dir)), output, None
        )
        writer.foreachBatch(
            lambda batch_df, _: counts.append(batch_df.count())
        ).start().awaitTermination()
    assert len(counts) == N_PARTS and min(counts) > 0


@pytest.mark.parametrize(
    ("start", "read", "n_rows"),
    [
        (daily_terms.start_daily_top_terms, daily_terms.read_daily_top_terms, 4),
        (documents.start_latest_documents, documents.read_latest_documents, 3),
    ],
)
def test_micro_batch_reads_only_affected_partitions(
    spark, tmp_path, output, monkeypatch, start, read, n_rows
):
    monkeypatch.setattr(commits, "CHANGES_BEFORE_COMPACTION", 1)

    def run_batch(batch_id, edits):
        (batch_dir := tmp_path / str(batch_id)).mkdir()
        rows = [
            awkward.make_revision_row(
                10 * batch_id + day, day * documents.IDS_PER_RUN, 24 * day, text
            )
            for day, text in edits
        ]
        awkward.write_tables(batch_dir, {"page_revisions": rows})
        start(
            runner.edit_stream(spark, f"{tmp_path}/*/page_revisions.parquet"),
            output,
            Lexicon(),
        ).awaitTermination()

    run_batch(0, [(0, "cats"), (1, "cats"), (2, "cats")])
    _, middle_partition, _ = sorted(
        {path.name for path in Path(output).rglob("part=*")}
    )
    unaffected_files = {
        file: file.read_bytes()
        for file in Path(output).rglob(f"{middle_partition}/*.parquet")
    }
    for file in unaffected_files:
        # Corrupt the file so that the next batch fails if it reads it.
        file.write_bytes(b"no Parquet")
    run_batch(1, [(0, "dogs"), (2, "cats")])
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert unaffected_files and read(spark, output).count() == n_rows


def test_edits_in_single_row_group_are_converted_in_parallel(
    spark, sample, tmp_path, output, monkeypatch
):
    task_counts = []
    original_document_terms = daily_terms.document_terms

    def document_terms_spy(pages_df, lexicon):
        task_counts.append(pages_df.select(spark_partition_id()).distinct().count())
        return original_document_terms(pages_df, lexicon)

    monkeypatch.setattr(daily_terms, "document_terms", document_terms_spy)
    (input_dir := tmp_path / "inbox").mkdir()
    pq.write_table(sample.table("page_revisions"), input_dir / "edits.parquet")
    daily_terms.start_daily_top_terms(
        runner.edit_stream(spark, str(input_dir)), output, Lexicon()
    ).awaitTermination()
    assert min(task_counts) >= min(spark.sparkContext.defaultParallelism // 2, 4)


def test_compaction_bounds_files_per_partition(spark, output, monkeypatch):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(commits, "CHANGES_BEFORE_COMPACTION", 3)
    table = PartitionedTable(
        commits.Output(spark, output),
        "counts",
        "day int, n bigint",
        col("day"),
        sum_by_day,
    )
    for day in range(12):
        with table.output.commit(full=False) as commit:
            table.append(commit, create_df(spark, [(-1, 1), (day, 1)], table.schema))
        assert len(table.read([-1]).inputFiles()) <= 3
    assert_rows_equal(
        sum_by_day(table.read()), [(-1, 12), *((day, 1) for day in range(12))]
    )


def test_hot_revision_is_deduplicated_without_shuffle(spark):
    edits_df = spark.range(30_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 0, id) AS rev_id"
    )
    by_partition = deduplicate_within_batches(edits_df).groupBy(spark_partition_id())
    counts_df = by_partition.agg(count_if(col("rev_id") == 0), count("*"))
    assert_rows_equal(counts_df, [(0, 1, 6667), (1, 1, 6668), (2, 1, 6668)])
