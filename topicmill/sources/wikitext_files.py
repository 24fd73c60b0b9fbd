"""Reader for exports with one page per file, named ``TITLE.wikitext``.

Spark's file sources ignore names that start with a dot or an underscore, skip empty files and fail on colons, all of
which occur in page exports. Files are therefore listed and read inside tasks, without collecting names to the driver.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicmill.sources.storage import repartition_evenly
from topicmill.sources.task_files import arrow_path, qualify_path

WIKITEXT_SUFFIX = ".wikitext"

# Directories down to this depth are distributed across tasks. Below it, each task lists a whole subtree.
_PARALLEL_LISTING_DEPTH = 2
_FILES_PER_BATCH = 256


def _expand_folders(
    directory: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry with its page files and, unless ``recursive``, its subdirectories."""
    file_system, root = arrow_path(directory)
    prefix = root.rstrip("/") + "/"
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for subdir in batch["file_path"].filter(batch["is_folder"]).to_pylist():
            file_infos = file_system.get_file_info(
                fs.FileSelector(prefix + subdir, recursive=recursive)
            )
            entries = [
                {
                    "file_path": entry.path.removeprefix(prefix),
                    "is_folder": not entry.is_file,
                }
                for entry in file_infos
                if (entry.is_file and entry.path.endswith(WIKITEXT_SUFFIX))
                or (entry.type == fs.FileType.Directory and not recursive)
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _read_files(
    directory: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = arrow_path(directory)

    def read_file(file_path: str) -> str:
        with file_system.open_input_file(f"{root}/{file_path}") as file:
            return file.read().decode(errors="replace")

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            paths = batch["file_path"].slice(start, _FILES_PER_BATCH)
            yield pa.record_batch(
                {
                    "file_path": paths,
                    "wikitext": list(map(read_file, paths.to_pylist())),
                }
            )


def read_wikitext_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each UTF-8 page file under ``directory`` into a ``(file_path, wikitext)`` row, with a relative path."""
    directory = qualify_path(spark, directory)
    entries = spark.range(1, numPartitions=1).select(
        lit("").alias("file_path"), lit(True).alias("is_folder")
    )
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        entries = repartition_evenly(
            entries.mapInArrow(
                partial(_expand_folders, directory, depth == _PARALLEL_LISTING_DEPTH),
                entries.schema,
            )
        )
    return entries.mapInArrow(
        partial(_read_files, directory), "file_path string, wikitext string"
    )
