"""Run the ``LabelledTopics`` iterations across multiple label blocks.

Allocating a term count to topics needs only one value from the other blocks: the sum of their unnormalised
responsibilities (the ``claims`` column). Each block is therefore broadcast in turn and processes arrays of its own
labels, and only ``claims`` is summed between iterations. Every table has one row per document or per term and block,
never one per count and label.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    transform,
)

from topicmill.operators.corpus import Corpus
from topicmill.sources.storage import IterationCheckpoint, store_table
from topicmill.topics.arrays import to_matrix
from topicmill.topics.expectation import (
    COUNT_COLUMNS,
    PaddedBlock,
    digamma,
    shared_for_now,
    aggregate_sufficient_stats,
)
from topicmill.topics.label_blocks import LabelledTopics, lookup_label
from topicmill.topics.matrix import TopicMatrix

StrengthFn = Callable[[np.ndarray], np.ndarray]


def _array_sum(array_col: Column | str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


class _DocumentWeights:
    """One block's topic weights (``theta``) and partial normalisers (``claims``) for each document ``id``."""

    def __init__(
        self,
        documents: DataFrame,
        phi: np.ndarray,
        smoothing: float,
        strength_fn: StrengthFn,
    ):
        """Initialise all weights to 1. A topic's unnormalised responsibility is ``phi * strength_fn(theta)``."""
        self._rounds = IterationCheckpoint("label-weights")
        self._smoothing = smoothing
        self._strength = strength_fn
        self._store(documents, phi, phi)

    def advance(
        self, scaled_df: DataFrame, phi: np.ndarray, next_phi: np.ndarray
    ) -> None:
        """Update ``theta`` using ``phi``, then compute the next iteration's ``claims`` using ``next_phi``."""
        self._store(self._with_theta(scaled_df), phi, next_phi)

    def term_amounts(self, scaled_df: DataFrame, phi: np.ndarray) -> np.ndarray:
        """Return the expected term-topic counts under ``phi`` and the current ``theta``."""
        strength_fn = self._strength

        def accumulate_block(
            stats: np.ndarray, batch: pa.RecordBatch, block: PaddedBlock
        ) -> None:
            theta = strength_fn(to_matrix(batch["theta"])[block.rows])
            np.add.at(
                stats, block.term_ids, block.counts[:, :, None] * theta[:, None, :]
            )

        return phi * aggregate_sufficient_stats(
            self._with_theta(scaled_df), phi.shape, accumulate_block
        )

    def _with_theta(self, scaled_df: DataFrame) -> DataFrame:
        return scaled_df.join(self.rows.select("id", "theta").hint("merge"), "id")

    def _store(
        self, documents: DataFrame, phi: np.ndarray, next_phi: np.ndarray
    ) -> None:
        smoothing = self._smoothing
        strength_fn = self._strength

        def update_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_matrix, next_matrix = matrices_bc.value
            for batch in batches:
                term_ids, counts = (
                    [row.values.to_numpy() for row in batch[name]]
                    for name in COUNT_COLUMNS
                )
                theta = np.ones((len(batch), current_matrix.shape[1]))
                if "theta" in batch.column_names:
                    update_factors = [
                        scaled @ current_matrix[ids]
                        for ids, scaled in zip(term_ids, counts)
                    ]
                    theta = (
                        smoothing
                        + strength_fn(to_matrix(batch["theta"])) * update_factors
                    )
                normalisers = [
                    next_matrix[ids] @ weights
                    for ids, weights in zip(term_ids, strength_fn(theta))
                ]
                yield pa.record_batch(
                    {"id": batch["id"], "theta": list(theta), "claims": normalisers}
                )

        schema = f"{documents.select('id').schema.toDDL()}, theta array<double>, claims array<double>"
        with shared_for_now(documents.sparkSession, (phi, next_phi)) as matrices_bc:
            self.rows = self._rounds.store(documents.mapInArrow(update_weights, schema))


def _scaled_counts(documents: DataFrame, weights: list[_DocumentWeights]) -> DataFrame:
    """Divide each term count by its normaliser, the sum of ``claims`` over all blocks."""
    normalisers_df = reduce(
        DataFrame.union, (block.rows.select("id", "claims") for block in weights)
    )
    joined_df = documents.join(
        normalisers_df.groupBy("id").agg(collect_list("claims").alias("claims")), "id"
    )
    scaled = transform(
        "term_counts",
        lambda count, i: count / _array_sum(transform("claims", lambda arr: arr[i])),
    )
    return joined_df.select("id", "term_ids", scaled.alias("term_counts"))


@dataclass(frozen=True, eq=False)
class StoredTopics:
    """One topic per value of the ``label`` column. Each block holds its labels and a persisted table of weights."""

    label: str
    blocks: list[tuple[list[str], DataFrame]]

    @classmethod
    def of(cls, label: str, blocks: Iterable[LabelledTopics]) -> "StoredTopics":
        """Persist each block as it is produced, so that only one is in memory at a time."""
        tables = (
            (block.labels, block.matrix.normalised().wide_table()) for block in blocks
        )
        return cls(
            label, [(labels, store_table(table, "labels")) for labels, table in tables]
        )

    def _matrices(self) -> Iterator[TopicMatrix]:
        return (
            TopicMatrix.from_table(table, len(labels)) for labels, table in self.blocks
        )

    def refined(
        self,
        corpus: Corpus,
        iterations: int = 10,
        document_smoothing: float = 5.0,
        term_smoothing: float = 0.1,
    ) -> "StoredTopics":
        """Refine the topics by expectation-maximisation on both labelled and unlabelled documents."""
        documents = _store_nonempty_vectors(
            corpus.vectors, monotonically_increasing_id()
        )
        weights = [
            _DocumentWeights(documents, phi.amounts, document_smoothing, np.asarray)
            for phi in self._matrices()
        ]
        topics = self
        counts_checkpoint = IterationCheckpoint("label-splits")
        checkpoints = [IterationCheckpoint("labels") for _ in self.blocks]
        for _ in range(iterations):
            scaled_df = counts_checkpoint.store(_scaled_counts(documents, weights))
            refined_blocks = []
            for (labels, _), matrix, block, checkpoint in zip(
                self.blocks, topics._matrices(), weights, checkpoints
            ):
                updated = replace(
                    matrix,
                    amounts=term_smoothing
                    + block.term_amounts(scaled_df, matrix.amounts),
                ).normalised()
                block.advance(scaled_df, matrix.amounts, updated.amounts)
                refined_blocks.append((labels, checkpoint.store(updated.wide_table())))
            topics = replace(self, blocks=refined_blocks)
        return topics

    def _by_label(
        self, tables: Iterable[DataFrame], key: str, array_col: str
    ) -> DataFrame:
        """Explode ``array_col`` in each block's table and union the results as ``(key, label, value)`` rows."""
        exploded_dfs = (
            table.select(key, posexplode(array_col).alias("topic", "value"))
            for table in tables
        )
        label_cols = (
            lookup_label(col("topic"), labels).alias(self.label)
            for labels, _ in self.blocks
        )
        return reduce(
            DataFrame.union,
            (
                df.select(key, label, "value")
                for df, label in zip(exploded_dfs, label_cols)
            ),
        )

    def table(self) -> DataFrame:
        """Return ``(label, term, weight)`` for every topic and term."""
        weights_df = self._by_label(
            (table for _, table in self.blocks), "term", "amounts"
        )
        return weights_df.select(self.label, "term", col("value").alias("weight"))

    def infer_shares(
        self, vectors: DataFrame, key: str, prior: float = 0.1, iterations: int = 20
    ) -> DataFrame:
        """Infer ``(key, label, topic_share)`` by variational updates for every document with a vocabulary term."""

        def exp_digamma(gamma: np.ndarray) -> np.ndarray:
            return np.exp(digamma(gamma))

        documents = _store_nonempty_vectors(vectors, col(key))
        counts_checkpoint = IterationCheckpoint("label-splits")
        weights = [
            _DocumentWeights(documents, matrix.amounts, prior, exp_digamma)
            for matrix in self._matrices()
        ]
        for _ in range(iterations):
            scaled_df = counts_checkpoint.store(_scaled_counts(documents, weights))
            for matrix, block in zip(self._matrices(), weights):
                block.advance(scaled_df, matrix.amounts, matrix.amounts)

        # Every count is fully allocated, so a document's weights sum to its total term count plus the priors.
        n_labels = sum(len(labels) for labels, _ in self.blocks)
        totals_df = documents.select(
            "id", (_array_sum("term_counts") + prior * n_labels).alias("total")
        )
        shares = transform("theta", lambda gamma: gamma / col("total"))
        tables = (
            block.rows.join(totals_df, "id").withColumn("shares", shares)
            for block in weights
        )
        return self._by_label(tables, "id", "shares").toDF(
            key, self.label, "topic_share"
        )


def _store_nonempty_vectors(vectors: DataFrame, key: Column) -> DataFrame:
    return store_table(
        vectors.filter(size("term_ids") > 0).select(key.alias("id"), *COUNT_COLUMNS),
        "vectors",
    )
