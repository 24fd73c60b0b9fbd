"""Maintain a wiki page table incrementally from the edit feed, without reloading a full dump.

A merge writes only the changed pages. Deleted pages are kept as tombstones with null text so that
a late-arriving older edit cannot restore them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from topicmill.operators.revisions import (
    VERSION_COLUMNS,
    select_latest_edits,
    nullify_deleted_text,
)
from topicmill.sources.commits import KeyedTable, Output

_PAGE_COLUMNS = ("page_id", "ns", "title", "rev_id", "edited_at", "text")
_SCHEMA = (
    "page_id bigint, ns int, title string, rev_id bigint, edited_at timestamp, text string, "
    "outcome string, is_deletion boolean"
)


def _open_page_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(Output(spark, output), "pages", "page_id", _SCHEMA)


def load_snapshot(snapshot: DataFrame, output: str) -> None:
    """Overwrite the table with a snapshot that has one row per page."""
    table = _open_page_table(snapshot.sparkSession, output)
    pages = snapshot.select(
        *_PAGE_COLUMNS, lit("kept").alias("outcome"), lit(False).alias("is_deletion")
    )
    with table.output.commit(full=True) as commit:
        table.output.write(commit, table.name, pages)


def merge_edits(edits: DataFrame, output: str) -> None:
    """Upsert the edits that are newer than the stored pages. The merge is idempotent."""
    table = _open_page_table(edits.sparkSession, output)
    latest_edits = select_latest_edits(
        nullify_deleted_text(edits),
        table.read().select("page_id", *VERSION_COLUMNS, "outcome"),
    )
    outcome = when(col("stored.outcome") != "inserted", "updated").otherwise("inserted")
    with table.output.commit(full=table.output.is_due_for_compaction()) as commit:
        table.upsert(
            commit,
            latest_edits.select(
                *_PAGE_COLUMNS, outcome.alias("outcome"), "is_deletion"
            ),
        )


def read_pages(spark: SparkSession, output: str) -> DataFrame:
    """Read the non-deleted pages. ``outcome`` is ``kept`` (as in the snapshot), ``updated`` or ``inserted``."""
    return (
        _open_page_table(spark, output)
        .read()
        .filter("NOT is_deletion")
        .drop("is_deletion")
    )
