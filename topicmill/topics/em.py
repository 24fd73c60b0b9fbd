"""Full-batch training with expectation-maximisation (EM).

Uses the smoothed updates from Asuncion et al., "On smoothing and inference for topic models" (2009).
Spark ML's EM represents the document-term matrix as a graph and shuffles along its edges in every
iteration. Here documents are never shuffled, and each task emits only one sum per term and topic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from topicmill.operators.vocabulary import Vocabulary
from topicmill.sources.storage import IterationCheckpoint
from topicmill.topics.arrays import to_list_array, to_matrix
from topicmill.topics.expectation import (
    COUNT_COLUMNS,
    PaddedBlock,
    blocks,
    aggregate_sufficient_stats,
)
from topicmill.topics.matrix import TopicMatrix
from topicmill.topics.settings import TopicSettings

# Checkpoint interval for document weights. Between checkpoints, tasks recompute them from the
# earlier topic matrices, which is cheaper than writing out the corpus on every iteration.
_ITERATIONS_PER_CHECKPOINT = 5
_STORED_SCHEMA = "term_ids array<int>, term_counts array<bigint>, theta array<double>"


@dataclass(frozen=True)
class _ReplayLog:
    """One topic matrix per iteration since the last checkpoint, used to recompute the document weights ``theta``."""

    matrices: tuple[Broadcast, ...]
    n_topics: int
    document_smoothing: float

    def theta(
        self, batch: pa.RecordBatch, block: PaddedBlock, steps: int | None = None
    ) -> np.ndarray:
        if "theta" in batch.column_names:
            theta = to_matrix(batch["theta"])[block.rows]
        else:
            theta = np.ones((len(block.rows), self.n_topics))
        for phi in self.matrices[:steps]:
            theta = self.document_smoothing + block.document_amounts(
                theta, phi.value.take(block.term_ids, axis=0)
            )
        return theta

    def add_last_step(
        self, totals: np.ndarray, batch: pa.RecordBatch, block: PaddedBlock
    ) -> None:
        block.add_term_amounts(
            totals, self.theta(batch, block, steps=-1), self.matrices[-1].value
        )

    def with_theta(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            theta = np.ones((batch.num_rows, self.n_topics))
            for block in blocks(batch, self.n_topics):
                theta[block.rows] = self.theta(batch, block)
            yield batch.select(COUNT_COLUMNS).append_column(
                "theta", to_list_array(theta)
            )


def fit_em(
    matrix: TopicMatrix,
    vectors: DataFrame,
    iterations: int,
    document_smoothing: float,
    term_smoothing: float,
) -> TopicMatrix:
    """Run EM on materialised ``term_ids`` and ``term_counts``, starting from ``matrix`` and uniform document weights.

    Each iteration computes the expected counts per topic once. A document's new weights are its expected counts plus
    ``document_smoothing``, and a topic's new weights are its expected counts plus ``term_smoothing``.
    """
    n_topics = matrix.amounts.shape[1]
    broadcasts = ()
    checkpoint = IterationCheckpoint("document-weights")
    for _ in range(iterations):
        if len(broadcasts) == _ITERATIONS_PER_CHECKPOINT:
            replay_log = _ReplayLog(broadcasts, n_topics, document_smoothing)
            vectors = checkpoint.store(
                vectors.mapInArrow(replay_log.with_theta, _STORED_SCHEMA)
            )
            _destroy_broadcasts(broadcasts)
            broadcasts = ()
        broadcasts += (vectors.sparkSession.sparkContext.broadcast(matrix.weights),)
        replay_log = _ReplayLog(broadcasts, n_topics, document_smoothing)
        expected_counts = aggregate_sufficient_stats(
            vectors, matrix.amounts.shape, replay_log.add_last_step
        )
        matrix = TopicMatrix(matrix.vocabulary, term_smoothing + expected_counts)
    _destroy_broadcasts(broadcasts)
    return matrix


def _destroy_broadcasts(broadcasts: tuple[Broadcast, ...]) -> None:
    for broadcast in broadcasts:
        broadcast.destroy()


def fit(
    vocabulary: Vocabulary, vectors: DataFrame, settings: TopicSettings
) -> TopicMatrix:
    """Initialise topics by randomly splitting each term's corpus frequency across them, then run ``fit_em``."""
    shares = np.random.default_rng(settings.seed).dirichlet(
        np.ones(settings.n_topics), len(vocabulary)
    )
    document_prior, topic_prior = settings.priors
    initial = TopicMatrix(
        vocabulary,
        topic_prior - 1 + shares * np.asarray(vocabulary.rows["corpus_freq"])[:, None],
    )
    return fit_em(
        initial, vectors, settings.iterations, document_prior - 1, topic_prior - 1
    )
