"""Partitioned tables for streaming appends and lookups, where a batch accesses only the partitions it needs."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from topicmill.sources import commits, storage
from topicmill.sources.commits import Commit, Output

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one directory per commit and ``partition``, an integer with at most a few thousand values.

    Every commit writes a manifest of each partition's directories, so older commits never need listing. A partition
    with too many directories is rewritten with ``compact`` applied to its rows; other partitions are unchanged.
    """

    output: Output
    name: str
    schema: str
    partition: Column
    compact: Callable[[DataFrame], DataFrame] = lambda df: df

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of ``df``."""
        return [value for (value,) in df.select(self.partition).distinct().collect()]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the committed rows of the given partitions, defaulting to all partitions."""
        manifest = self._committed_folders()
        return self._read(manifest, manifest if partitions is None else partitions)

    def append(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored. Every commit to the output must append to each of its tables."""
        manifest, new_entries = self._committed_folders(), self._write(
            df, commit.path(self.name)
        )
        manifest |= {
            partition: manifest.get(partition, []) + new_dirs
            for partition, new_dirs in new_entries.items()
        }
        if to_compact := [
            partition
            for partition in new_entries
            if len(manifest[partition]) > commits.CHANGES_BEFORE_COMPACTION
        ]:
            manifest |= self._write(
                self.compact(self._read(manifest, to_compact)),
                commit.path(f"{self.name}_compacted"),
            )
        storage.write_text(
            self.output.spark,
            commit.path(f"{self.name}.json"),
            json.dumps(list(manifest.items())),
        )
        return self._read(new_entries, new_entries)

    def _committed_folders(self) -> dict[int, list[str]]:
        latest_commit = self.output.newest()
        manifest_json = (
            storage.read_text(
                self.output.spark, latest_commit.path(f"{self.name}.json")
            )
            if latest_commit
            else "[]"
        )
        return dict(json.loads(manifest_json))

    def _read(
        self, manifest: dict[int, list[str]], partitions: Iterable[int]
    ) -> DataFrame:
        root = self.output.root
        paths = [
            f"{root}/{directory}/{_PARTITION_COLUMN}={value}"
            for value in partitions
            for directory in manifest.get(value, [])
        ]
        return self.output.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, location: str) -> dict[int, list[str]]:
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        rebalanced = df.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(location)
        names = storage.list_names_descending(self.output.spark, location)
        written_partitions = (
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            partition: [location.removeprefix(f"{self.output.root}/")]
            for partition in written_partitions
        }
