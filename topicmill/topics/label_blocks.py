"""Per-label topics, split into blocks small enough to broadcast."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, posexplode, size

from topicmill.functions.expressions import typed_literal
from topicmill.operators.corpus import Corpus
from topicmill.operators.vocabulary import explode_vectors
from topicmill.sources.storage import materialise
from topicmill.topics import em
from topicmill.topics.expectation import COUNT_COLUMNS, infer_topic_shares
from topicmill.topics.matrix import TopicMatrix, max_topics

# A block's labels are embedded in the query plan as a literal, so cap their number even for a tiny vocabulary.
MAX_BLOCK_LABELS = 10_000


def lookup_label(index: Column, labels: list[str]) -> Column:
    """Return the label at the given index within a block."""
    return get(typed_literal(labels, "array<string>"), index.cast("int"))


@dataclass(frozen=True, eq=False)
class LabelledTopics:
    """A block of values from the ``label`` column, with one topic per value.

    ``labels[topic]`` is a topic's name and ``sizes[topic]`` its document count. ``is_last`` marks the final block.
    """

    label: str
    labels: list[str]
    sizes: list[int]
    matrix: TopicMatrix
    is_last: bool

    def refined(
        self,
        corpus: Corpus,
        iterations: int = 10,
        document_smoothing: float = 5.0,
        term_smoothing: float = 0.1,
    ) -> "LabelledTopics":
        """Refine the topics with expectation-maximisation on both labelled and unlabelled documents."""
        if not self.matrix.amounts.size:
            return self
        vectors = materialise(corpus.vectors.select(COUNT_COLUMNS))
        return replace(
            self,
            matrix=em.fit_em(
                self.matrix, vectors, iterations, document_smoothing, term_smoothing
            ),
        )

    def _name(self) -> Column:
        return lookup_label(col("topic"), self.labels).alias(self.label)

    def table(self) -> DataFrame:
        """Return ``(label, term, weight)`` for every topic and term."""
        return self.matrix.long_table().select(self._name(), "term", "weight")

    def infer_shares(
        self, vectors: DataFrame, key: str, prior: float = 0.1, iterations: int = 20
    ) -> DataFrame:
        """Compute ``(key, label, topic_share)`` by variational inference for documents with in-vocabulary terms."""
        shares = infer_topic_shares(
            vectors.sparkSession, self.matrix.weights, prior, iterations
        )
        nonempty = vectors.filter((size("term_ids") > 0) & bool(self.labels))
        doc_topics = nonempty.select(
            key, posexplode(shares).alias("topic", "topic_share")
        )
        return doc_topics.select(key, self._name(), "topic_share")


def iter_label_blocks(
    corpus: Corpus, label: str, smoothing: float
) -> Iterator[LabelledTopics]:
    """Yield the topics for all labels in blocks, sorted by label. Yield one empty block if there are no labels.

    A term's weight in a topic is ``smoothing`` plus its count in the documents with that label. Only non-zero
    counts are shuffled.
    """
    block_size = min(max_topics(corpus.vocabulary), MAX_BLOCK_LABELS)
    remaining = labelled = corpus.vectors.dropna(subset=label)
    while True:
        rows = remaining.groupBy(label).count().orderBy(label).take(block_size + 1)
        labels, sizes = (
            [row[column] for row in rows[:block_size]] for column in (0, 1)
        )
        topic = array_position(typed_literal(labels, "array<string>"), col(label)) - 1
        entries = explode_vectors(
            remaining.withColumn("topic", topic).filter("topic >= 0"), "topic"
        )
        term_counts = (
            entries.groupBy("term_id", "topic").agg(F.sum("tf").alias("tf")).toArrow()
        )
        smoothed = np.full((len(corpus.vocabulary), len(labels)), float(smoothing))
        smoothed[
            np.asarray(term_counts["term_id"]), np.asarray(term_counts["topic"])
        ] += np.asarray(term_counts["tf"])
        yield LabelledTopics(
            label,
            labels,
            sizes,
            TopicMatrix(corpus.vocabulary, smoothed),
            len(rows) <= block_size,
        )
        if len(rows) <= block_size:
            return
        remaining = labelled.filter(col(label) > labels[-1])
