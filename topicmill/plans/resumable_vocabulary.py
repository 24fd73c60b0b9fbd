"""Build the vocabulary of a large dump in resumable steps.

Term and document frequencies are additive across files. Each step converts a batch of files and commits
their counts together with their paths, so a later run resumes with exactly the unprocessed files.
Malformed records are skipped; ``dump_jobs.ingest`` reports them.
"""

import json
import logging
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.documents import document_terms
from topicmill.operators.vocabulary import (
    FREQUENCY_SCHEMA,
    VOCABULARY_SCHEMA,
    VOCABULARY_SIZE,
    merge_frequencies,
    rank_terms,
    compute_term_frequencies,
)
from topicmill.sources import storage
from topicmill.sources.commits import Output
from topicmill.sources.dumps import list_files, parse_records, read_listed_files
from topicmill.sources.lexicon import Lexicon

BYTES_PER_STEP = 64 << 30
# Cap the batch size because each step's file paths are held in driver memory.
MAX_FILES_PER_STEP = 100_000

_log = logging.getLogger(__name__)


def read_processed_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``path`` of each file whose counts have been committed."""
    return Output(spark, f"{output}/steps").read("files", "path string")


def _batch_files_by_size(files: DataFrame, bytes_per_step: int) -> Iterator[list[str]]:
    """Yield one batch of paths per step, including the file that reaches the byte or file count limit."""
    paths, batch_bytes = [], 0
    for path, file_size in files.toLocalIterator():
        paths.append(path)
        batch_bytes += file_size
        if batch_bytes >= bytes_per_step or len(paths) == MAX_FILES_PER_STEP:
            yield paths
            paths, batch_bytes = [], 0
    if paths:
        yield paths


def count_pending_files(
    spark: SparkSession,
    dump: str,
    output: str,
    lexicon: Lexicon,
    bytes_per_step: int = BYTES_PER_STEP,
    max_steps: int | None = None,
) -> None:
    """Compute and commit term counts for unprocessed files, running at most ``max_steps`` steps.

    The dump is listed once, and each step reads only its own batch of files.
    """
    steps_output = Output(spark, f"{output}/steps")
    pending_files = list_files(spark, dump).join(
        read_processed_files(spark, output), "path", "left_anti"
    )
    pending_files = storage.store_table(pending_files.hint("rebalance"), "pending")
    for paths in islice(_batch_files_by_size(pending_files, bytes_per_step), max_steps):
        _log.info("counting the terms of %d files", len(paths))
        documents = document_terms(
            parse_records(read_listed_files(spark, paths)), lexicon
        )
        with steps_output.commit(full=False) as commit:
            steps_output.write(commit, "counts", compute_term_frequencies(documents))
            steps_output.write(
                commit,
                "files",
                spark.createDataFrame(pa.table({"path": paths})).coalesce(1),
            )


def build_vocabulary(
    spark: SparkSession,
    dump: str,
    output: str,
    lexicon: Lexicon,
    size: int = VOCABULARY_SIZE,
    bytes_per_step: int = BYTES_PER_STEP,
) -> DataFrame:
    """Process pending files, then write and return the vocabulary. Skip the write if it is up to date."""
    count_pending_files(spark, dump, output, lexicon, bytes_per_step)
    steps_output = Output(spark, f"{output}/steps")
    target = Output(spark, output)
    build_metadata = json.dumps({"last_step": steps_output.last_number(), "size": size})
    if build_metadata not in (
        storage.read_text(spark, commit.path("basis.json"))
        for commit in target.current()
    ):
        with target.commit(full=True) as commit:
            totals = merge_frequencies(steps_output.read("counts", FREQUENCY_SCHEMA))
            target.write(commit, "vocabulary", rank_terms(totals, size))
            storage.write_text(spark, commit.path("basis.json"), build_metadata)
    return target.read("vocabulary", VOCABULARY_SCHEMA)
