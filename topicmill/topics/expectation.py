"""The expectation step (E-step) for topic models, run on partitioned count vectors.

The E-step distributes each of a document's term counts across topics, in proportion to the document-topic
weight times the topic-term weight. Per-document sums stay local to the task; per-term sums are
aggregated across the cluster.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from topicmill.topics.arrays import flat_values, to_list_array, to_matrix

COUNT_COLUMNS = ["term_ids", "term_counts"]
# Default number of variational updates to each document's topic mixture.
UPDATES_PER_DOCUMENT = 40

# Approximate number of (entry, topic) cells per block of documents, chosen to fit in the CPU cache.
_BLOCK_CELLS = 1 << 18
# Partial sums of up to this many cells in total are collected directly; larger ones are first reduced by a shuffle.
_DIRECT_FETCH_CELLS = 1 << 22


@contextmanager
def shared_for_now(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` for actions inside the ``with`` block, then free it on the driver and executors."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the digamma function of positive values using the recurrence relation and an asymptotic series."""
    shifted = x + 10
    u = 1 / (shifted * shifted)
    series = u * (
        1 / 12
        - u
        * (1 / 120 - u * (1 / 252 - u * (1 / 240 - u * (1 / 132 - u * 691 / 32760))))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (x + step) for step in range(10))
    )


@dataclass(frozen=True)
class PaddedBlock:
    """Count vectors of similar length, zero-padded into 2-D arrays. ``rows`` holds their indices in the batch."""

    rows: np.ndarray
    term_ids: np.ndarray
    counts: np.ndarray

    def _scaled_counts(self, theta: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
        return self.counts / np.maximum(
            (term_weights @ theta[:, :, None])[:, :, 0], 1e-300
        )

    def document_amounts(
        self, theta: np.ndarray, term_weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected document-topic counts. ``term_weights`` are the topic matrix rows for ``term_ids``."""
        return (
            theta
            * (self._scaled_counts(theta, term_weights)[:, None, :] @ term_weights)[
                :, 0
            ]
        )

    def add_term_amounts(
        self, totals: np.ndarray, theta: np.ndarray, phi: np.ndarray
    ) -> None:
        """Add the expected term-topic counts to ``totals`` in place."""
        term_weights = phi.take(self.term_ids, axis=0)
        expected_counts = (
            term_weights
            * theta[:, None, :]
            * self._scaled_counts(theta, term_weights)[:, :, None]
        )
        self.add_by_term(totals, expected_counts)

    def add_by_term(self, totals: np.ndarray, amounts: np.ndarray) -> None:
        """Sum the per-entry ``amounts`` by term ID and add them to ``totals`` in place."""
        for topic in range(totals.shape[1]):
            totals[:, topic] += np.bincount(
                self.term_ids.ravel(), amounts[:, :, topic].ravel(), len(totals)
            )

    def variational_gamma(
        self, phi: np.ndarray, prior: float, iterations: int = UPDATES_PER_DOCUMENT
    ) -> np.ndarray:
        """Estimate the Dirichlet parameters of each document's topic mixture, starting from all ones."""
        term_weights = phi.take(self.term_ids, axis=0)
        gamma = np.ones((len(self.rows), phi.shape[1]))
        for _ in range(iterations):
            gamma = prior + self.document_amounts(np.exp(digamma(gamma)), term_weights)
        return gamma


def blocks(batch: pa.RecordBatch, n_topics: int) -> Iterator[PaddedBlock]:
    """Bucket a batch's ``term_ids`` and ``term_counts`` by length into padded blocks, skipping empty vectors."""
    lengths = np.asarray(pc.list_value_length(batch["term_ids"]))
    offsets = np.cumsum(lengths) - lengths
    term_ids = flat_values(batch["term_ids"])
    counts = flat_values(batch["term_counts"])
    buckets = np.ceil(2 * np.log2(np.maximum(lengths, 1)))
    for bucket in np.unique(buckets[lengths > 0]):
        bucket_rows = np.flatnonzero((buckets == bucket) & (lengths > 0))
        # Pad to the bucket's fixed width so that a document's rounding errors do not depend on the rest of the batch.
        positions = np.arange(math.ceil(2 ** (bucket / 2)))
        rows_per_block = max(1, _BLOCK_CELLS // (len(positions) * n_topics))
        for rows in np.split(
            bucket_rows, range(rows_per_block, len(bucket_rows), rows_per_block)
        ):
            mask = positions < lengths[rows, None]
            indices = np.where(mask, offsets[rows, None] + positions, 0)
            yield PaddedBlock(
                rows,
                term_ids[indices].astype(np.intp),
                np.where(mask, counts[indices], 0.0),
            )


def infer_topic_shares(
    spark: SparkSession,
    weights: np.ndarray,
    prior: float,
    iterations: int = UPDATES_PER_DOCUMENT,
) -> Column:
    """Infer topic mixtures from ``term_ids`` and ``term_counts`` using variational inference with fixed topics."""
    n_topics = weights.shape[1]
    phi = spark.sparkContext.broadcast(weights)

    @arrow_udf("array<double>")
    def infer(term_ids: pa.Array, term_counts: pa.Array) -> pa.Array:
        gamma = np.ones((len(term_ids), n_topics))
        for block in blocks(
            pa.record_batch([term_ids, term_counts], COUNT_COLUMNS), n_topics
        ):
            gamma[block.rows] = block.variational_gamma(phi.value, prior, iterations)
        return to_list_array(gamma / gamma.sum(axis=1, keepdims=True))

    return infer(*COUNT_COLUMNS)


def aggregate_sufficient_stats(
    vectors: DataFrame,
    shape: tuple[int, int],
    add_block: Callable[[np.ndarray, pa.RecordBatch, PaddedBlock], None],
) -> np.ndarray:
    """Call ``add_block(totals, batch, block)`` on each block of materialised vectors and sum across partitions."""
    n_terms, n_topics = shape

    def add_vectors(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for block in blocks(batch, n_topics):
            add_block(totals, batch, block)

    def merge_partial_sums(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(totals, np.asarray(batch["term_id"]), to_matrix(batch["amounts"]))

    def aggregate_partitions(
        df: DataFrame, add_batch: Callable[[np.ndarray, pa.RecordBatch], None]
    ) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, order="F")
            for batch in batches:
                add_batch(totals, batch)
            nonzero_ids = np.flatnonzero(totals.any(axis=1))
            yield pa.record_batch(
                {"term_id": nonzero_ids, "amounts": to_list_array(totals[nonzero_ids])}
            )

        return df.mapInArrow(sum_partition, "term_id bigint, amounts array<double>")

    partial_sums = aggregate_partitions(vectors, add_vectors)
    if vectors.rdd.getNumPartitions() * n_terms * n_topics > _DIRECT_FETCH_CELLS:
        partial_sums = aggregate_partitions(
            partial_sums.repartition("term_id"), merge_partial_sums
        )
    collected = partial_sums.toArrow()
    term_ids = np.asarray(collected["term_id"])
    stats = to_matrix(collected["amounts"]).reshape(-1, n_topics)
    return np.column_stack(
        [np.bincount(term_ids, column, n_terms) for column in stats.T]
    )
