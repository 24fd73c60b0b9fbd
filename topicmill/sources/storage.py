"""Shared storage utilities, built on the Hadoop FileSystem API to support any URI that Spark can read."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 64 << 10


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``(FileSystem, Path)`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """List the names in a directory, if it exists, in descending order. Names are fetched lazily from the JVM."""
    file_system, pattern = hadoop_path(spark, f"{directory}/*")
    return (
        status.getPath().getName()
        for status in reversed(file_system.globStatus(pattern) or [])
    )


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file; fail if it exists."""
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files, as recorded in Spark's file listing."""
    return int(
        str(
            rows._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )


def _largest_split_bytes(rows: DataFrame) -> int:
    """Estimate the size of the largest indivisible input split, or return 0 if there are no input files.

    Spark lists the largest split first. It splits Parquet files at arbitrary offsets, but one task reads each row group.
    """
    scan = rows._jdf.queryExecution().sparkPlan().collectLeaves().head().execute()
    while not scan.dependencies().isEmpty():
        scan = scan.dependencies().head().rdd()
    if (
        scan.getClass().getSimpleName() != "FileScanRDD"
        or scan.filePartitions().isEmpty()
    ):
        return 0
    split = scan.filePartitions().head().files()[0]
    if split.toPath().getName().endswith(".parquet"):
        return min(split.fileSize(), max(split.length(), _ROW_GROUP_BYTES))
    return split.length()


def repartition_if_skewed(rows: DataFrame) -> DataFrame:
    """Repartition newly read input across all cores if one split exceeds twice the average bytes per core.

    Text processing costs far more than shuffling the text, and a row group or gzip file is read by a single task
    regardless of size. Evenly split input of any size is returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    total_bytes = _input_bytes(rows)
    if _largest_split_bytes(rows) <= max(
        2 * total_bytes / parallelism, _MIN_TASK_BYTES
    ):
        return rows
    return rows.repartition(
        max(
            min(parallelism, 1 + total_bytes // _MIN_TASK_BYTES),
            total_bytes // _ROW_GROUP_BYTES,
        )
    )


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Distribute shuffled rows evenly across all shuffle partitions before text conversion.

    Adaptive query execution coalesces partitions by byte size, which leaves too few tasks for work that costs
    a hundred times as much as reading the data. If ``keys`` are given, they must be unique; the rows are
    hash-partitioned by them, and Spark skips the shuffle if they are already partitioned that way.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def get_shared_temp_dir(spark: SparkSession) -> str:
    """Return this application's directory for intermediate data, accessible to all executors.

    This is the SparkContext checkpoint directory, which is under ``spark.checkpoint.dir`` unless the caller has
    set another. Only local mode may leave both unset, in which case a new temporary directory is used.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="topicmill-")
            file_system, path = hadoop_path(spark, checkpoint_dir)
            file_system.deleteOnExit(path)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared temporary directory."""
    return f"{get_shared_temp_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared temporary directory, so that they survive executor loss."""
    get_shared_temp_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read(
    rows: DataFrame, location: str, compression: str | None = None
) -> DataFrame:
    """Write the rows to a ``new_temp_path`` location and read them back. It is deleted when the application exits."""
    rows.write.parquet(location, compression=compression)
    file_system, path = hadoop_path(rows.sparkSession, location)
    file_system.deleteOnExit(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def store_table(
    rows: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Like ``materialise``, but write Parquet, which is a third of the size for terms and allows column pruning."""
    return _write_and_read(rows, new_temp_path(rows.sparkSession, prefix), compression)


class IterationCheckpoint:
    """A checkpoint for a table that is rewritten on every iteration. Only the latest version is retained."""

    def __init__(self, label: str):
        self._label = label
        self._location: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint this iteration's rows, then delete the previous checkpoint, which must not be read again."""
        previous_location, self._location = self._location, new_temp_path(
            rows.sparkSession, self._label
        )
        checkpointed = _write_and_read(rows, self._location)
        if previous_location:
            file_system, path = hadoop_path(rows.sparkSession, previous_location)
            file_system.delete(path, True)
        return checkpointed

    def store_counting(
        self, rows: DataFrame, condition: Column
    ) -> tuple[DataFrame, int]:
        """``store`` the rows and count those matching ``condition``, for use as a convergence check."""
        checkpointed = self.store(rows)
        return checkpointed, checkpointed.filter(condition).count()
