"""Arrow-based file access inside Python tasks, for formats and file names that Spark's readers cannot handle."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession

from topicmill.sources.storage import hadoop_path

_URI_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
# Maps Hadoop object store schemes to Arrow schemes. Arrow expects the bucket as the first path component.
_OBJECT_STORES = {
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a location with its scheme and host, so that it resolves identically in every task."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow ``(FileSystem, path)`` for a location from ``qualify_path``. The path is treated literally."""
    scheme, host, path = _URI_PATTERN.fullmatch(location).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{_OBJECT_STORES.get(scheme, scheme)}://{host}/"
    )
    return file_system, root.rstrip("/") + path
