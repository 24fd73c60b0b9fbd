"""File sources and exactly-once output for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from topicmill.sources import storage
from topicmill.sources.commits import Commit, KeyedTable, Output
from topicmill.sources.dumps import TEXT_OPTIONS, lines_to_records
from topicmill.sources.tables import SCHEMAS, flatten_revision

_CHECKPOINT_DIR = "_checkpoint"
# By default Spark skips files more than a week older than the latest file, such as those from a backfill.
_MAX_FILE_AGE = "365000d"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def dump_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from XML dump files as they arrive in a directory."""
    return lines_to_records(
        _create_stream_reader(spark, files_per_batch)
        .options(**TEXT_OPTIONS)
        .text(input_dir)
    )


def edit_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the edit feed from Parquet files with the ``page_revisions`` schema."""
    return flatten_revision(
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["page_revisions"])
        .parquet(input_dir)
    )


def article_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream plain-text documents from Parquet files with the ``articles`` schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["articles"])
        .parquet(input_dir)
        .filter("text IS NOT NULL")
    )


def create_checkpointed_writer(
    df: DataFrame, output: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints inside the output directory, so that the two stay together."""
    writer = df.writeStream.option("checkpointLocation", f"{output}/{_CHECKPOINT_DIR}")
    return (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )


def start_commit_stream(
    df: DataFrame,
    output: Output,
    write_batch: Callable[[DataFrame, Commit], object],
    interval: str | None,
    is_full: Callable[[], bool] = lambda: False,
) -> StreamingQuery:
    """Write each micro-batch of new or updated rows as one commit, numbered by its batch id.

    After a crash Spark replays the last batch. If it is already committed, it is sent to the no-op sink rather
    than skipped, because stateful operators rebuild their state as their rows are read.
    """
    if (
        output.last_number() >= 0
        and _CHECKPOINT_DIR
        not in storage.list_names_descending(output.spark, output.root)
    ):
        raise ValueError(
            f"{output.root} has results but no stream checkpoint; its first batches would be skipped"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= output.last_number():
            batch.write.format("noop").mode("append").save()
            return
        with output.commit(is_full(), batch_id) as commit:
            write_batch(batch, commit)

    return (
        create_checkpointed_writer(df, output.root, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def start_upsert_stream(
    df: DataFrame,
    table: KeyedTable,
    interval: str | None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Upsert each micro-batch into a keyed table, applying the optional ``transform_batch`` first."""

    def upsert_batch(batch: DataFrame, commit: Commit) -> None:
        table.upsert(commit, transform_batch(batch))

    return start_commit_stream(
        df, table.output, upsert_batch, interval, table.output.is_due_for_compaction
    )
