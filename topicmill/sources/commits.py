"""Atomic job output on plain Parquet.

A job never overwrites existing data. Each run or batch writes its tables to a new directory, then
commits that directory by creating an empty marker file::

    output/_commits/0000000002-1f0c9a7e-full
    output/0000000002-1f0c9a7e-full/vocabulary/part-....parquet

A failed run leaves no marker, so readers continue to see the previous output. Nothing is renamed or
deleted, which makes this safe on object stores. An output supports only one writer at a time.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from topicmill.sources import storage

# A keyed table is compacted into a full snapshot after this many incremental commits.
CHANGES_BEFORE_COMPACTION = 10

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A directory of tables. A full commit supersedes all earlier commits; an incremental one adds to them."""

    number: int
    is_full: bool
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table in this commit."""
        return f"{self.folder}/{table}"


@dataclass(frozen=True)
class Output:
    """A job's output location, stored as a sequence of numbered commits."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        if set(self.root) & set("*?[]{}"):
            raise ValueError(
                f"the output {self.root} would be read back as a glob pattern"
            )

    def _named(self, name: str) -> Commit:
        number, _, commit_type = name.split("-")
        return Commit(int(number), commit_type == "full", f"{self.root}/{name}")

    def _newest_first(self) -> Iterator[Commit]:
        return map(
            self._named,
            storage.list_names_descending(self.spark, f"{self.root}/_commits"),
        )

    def current(self) -> list[Commit]:
        """Return the latest full commit and all later commits, oldest first. Earlier ones are safe to delete."""
        commits = []
        for commit in self._newest_first():
            commits.append(commit)
            if commit.is_full:
                break
        return commits[::-1]

    def newest(self) -> Commit | None:
        """Return the latest commit, or None if there are no commits."""
        return next(self._newest_first(), None)

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return next((commit.number for commit in self._newest_first()), -1)

    def is_due_for_compaction(self) -> bool:
        """Return whether the next commit of keyed tables should be a full commit."""
        return not 0 < len(self.current()) <= CHANGES_BEFORE_COMPACTION

    @contextmanager
    def commit(self, full: bool, number: int | None = None) -> Iterator[Commit]:
        """Yield a pending commit to write to, and publish it if the block exits without an error.

        Fails if another writer committed in the meantime, because the result may be based on stale tables.
        """
        last_number = self.last_number()
        number = last_number + 1 if number is None else number
        name = f"{number:010d}-{uuid.uuid4().hex[:8]}-{'full' if full else 'part'}"
        yield self._named(name)
        if self.last_number() != last_number:
            raise RuntimeError(
                f"another job wrote to {self.root} while this one ran; run it again"
            )
        storage.write_text(self.spark, f"{self.root}/_commits/{name}", "")
        _log.info("committed %s/%s", self.root, name)

    def read(
        self,
        table: str,
        schema: str | StructType,
        commits: Iterable[Commit] | None = None,
    ) -> DataFrame:
        """Read a table from the given commits, defaulting to all current commits."""
        paths = [
            commit.path(table)
            for commit in (self.current() if commits is None else commits)
        ]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read the latest version of a table that every commit rewrites in full."""
        return self.read(table, schema, islice(self._newest_first(), 1))

    def write(self, commit: Commit, table: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        df.write.parquet(commit.path(table))
        return self.spark.read.schema(df.schema).parquet(commit.path(table))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows."""

    output: Output
    name: str
    key: str
    schema: str

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._merge(self.output.current())

    def upsert(
        self, commit: Commit, df: DataFrame, delete: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and delete the keys of rows matching ``delete``.

        Returns the changed rows as stored. Every commit to the output must upsert each of its keyed tables.
        """
        previous_commits = self.output.current()
        changes = df.withColumn("is_removed", lit(False) if delete is None else delete)
        if not (commit.is_full and previous_commits):
            return self.output.write(commit, self.name, changes).drop("is_removed")
        changes = self.output.write(commit, f"{self.name}_changes", changes)
        self._apply(self._merge(previous_commits), changes).write.parquet(
            commit.path(self.name)
        )
        return changes.drop("is_removed")

    def _merge(self, commits: list[Commit]) -> DataFrame:
        schema = f"{self.schema}, is_removed boolean"
        base = self._kept(self.output.read(self.name, schema, commits[:1]))
        deltas = [
            self.output.read(self.name, schema, [c]).withColumn(
                "version", lit(c.number)
            )
            for c in commits[1:]
        ]
        if not deltas:
            return base
        changes = reduce(DataFrame.unionByName, deltas)
        if len(deltas) > 1:
            version_rank = row_number().over(
                Window.partitionBy(self.key).orderBy(desc("version"))
            )
            changes = changes.withColumn("age", version_rank).filter("age = 1")
        return self._apply(base, changes.drop("version", "age"))

    def _apply(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = base.join(changes, self.key, "left_anti").select(base.columns)
        return unchanged.unionByName(self._kept(changes))

    @staticmethod
    def _kept(df: DataFrame) -> DataFrame:
        return df.filter("is_removed IS NOT TRUE").drop("is_removed")
