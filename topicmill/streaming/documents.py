"""Document tables updated incrementally from incoming dump files and edits."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from topicmill.operators.documents import is_document, stem_pages
from topicmill.operators.revisions import (
    VERSION_COLUMNS,
    latest_edits,
    select_latest_edits,
    nullify_deleted_text,
)
from topicmill.plans.dump_jobs import clean_records, store_records
from topicmill.sources.commits import Commit, Output
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.partitioned import PartitionedTable
from topicmill.sources.storage import repartition_evenly, repartition_if_skewed
from topicmill.streaming.runner import start_commit_stream

# Ranges of consecutive page ids are assigned to buckets round-robin, so that new pages affect few buckets.
IDS_PER_RUN, N_BUCKETS = 4096, 1024


def start_dump_cleaning(
    records: DataFrame, output: str, lexicon: Lexicon, interval: str | None = None
) -> StreamingQuery:
    """Append the documents and invalid records from incoming dump files.

    Read them with ``read_pages`` and ``read_quarantine`` from ``topicmill.plans.dump_jobs``.
    """
    sink = Output(records.sparkSession, output)

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        store_records(commit, clean_records(repartition_if_skewed(batch), lexicon))

    return start_commit_stream(records, sink, write_batch, interval)


def _open_latest_documents_table(spark: SparkSession, output: str) -> PartitionedTable:
    schema = (
        "page_id bigint, rev_id bigint, title string, edited_at timestamp, text string"
    )
    bucket = pmod(expr(f"page_id DIV {IDS_PER_RUN}"), lit(N_BUCKETS))
    return PartitionedTable(
        Output(spark, output), "documents", schema, bucket, latest_edits
    )


def start_latest_documents(
    edits: DataFrame, output: str, lexicon: Lexicon, interval: str | None = None
) -> StreamingQuery:
    """Maintain the stemmed text of each page's latest revision. A batch reads and writes only its pages' buckets.

    Only edits that supersede the stored revision are converted. Pages that are not documents keep a tombstone
    row, so that an older edit cannot restore them.
    """
    table = _open_latest_documents_table(edits.sparkSession, output)

    def upsert_batch(batch: DataFrame, commit: Commit) -> None:
        latest_in_batch = latest_edits(
            batch.select("page_id", "rev_id", "title", "edited_at", "text")
        )
        # Persist to avoid rereading the batch's files on each use. Unlike a checkpoint, this keeps partitioning by page.
        latest_in_batch.persist(StorageLevel.DISK_ONLY)
        try:
            stored_versions = latest_edits(
                table.read(table.partitions_of(latest_in_batch)).select(
                    "page_id", *VERSION_COLUMNS
                )
            )
            updates = select_latest_edits(
                latest_in_batch, stored_versions, cut_down=False
            ).drop("stored")
            table.append(
                commit, stem_pages(repartition_evenly(updates, "page_id"), lexicon)
            )
        finally:
            latest_in_batch.unpersist()

    return start_commit_stream(
        nullify_deleted_text(edits), table.output, upsert_batch, interval
    )


def read_latest_documents(spark: SparkSession, output: str) -> DataFrame:
    """Read the pages whose latest revision is a document."""
    return latest_edits(_open_latest_documents_table(spark, output).read()).filter(
        is_document(col("text"))
    )
