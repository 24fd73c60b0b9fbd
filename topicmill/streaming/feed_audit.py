"""Daily data quality metrics for the edit feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from topicmill.functions.markup import is_redirect
from topicmill.operators.revisions import deduplicate_within_batches, utc_date
from topicmill.sources.commits import KeyedTable, Output
from topicmill.streaming.runner import start_upsert_stream

LATE_AFTER_SECONDS = 3600

_COUNT_COLUMNS = (
    "n_rows",
    "n_revisions",
    "n_late",
    "n_deletions",
    "n_no_text",
    "n_empty_text",
    "n_redirects",
)


def _open_audit_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = ", ".join(
        ["edit_day date", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
    )
    return KeyedTable(Output(spark, output), "days", "edit_day", schema)


def start_feed_audit(
    edits: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count each UTC day's rows and its distinct revisions by category. Late rows update the day of their edit."""
    text = col("text")
    is_edit = ~col("is_deletion")
    delay_micros = unix_micros("received_at") - unix_micros("edited_at")
    flagged = edits.select(
        "rev_id",
        utc_date(col("edited_at")).alias("edit_day"),
        lit(True).alias("n_revisions"),
        (delay_micros > LATE_AFTER_SECONDS * 1_000_000).alias("n_late"),
        col("is_deletion").alias("n_deletions"),
        (is_edit & text.isNull()).alias("n_no_text"),
        (is_edit & (text == "")).alias("n_empty_text"),
        (is_edit & is_redirect(text)).alias("n_redirects"),
    )
    deliveries = flagged.select("edit_day", lit(True).alias("n_rows"))
    combined = (
        deduplicate_within_batches(flagged)
        .dropDuplicates(["rev_id"])
        .unionByName(deliveries, allowMissingColumns=True)
    )
    daily_counts = combined.groupBy("edit_day").agg(
        *(count_if(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return start_upsert_stream(
        daily_counts, _open_audit_table(edits.sparkSession, output), interval
    )


def read_feed_audit(spark: SparkSession, output: str) -> DataFrame:
    """Read the audit counts, one row per ``edit_day``."""
    return _open_audit_table(spark, output).read()
