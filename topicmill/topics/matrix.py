"""The topic-term matrix and its tabular representations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from topicmill.operators.vocabulary import VOCABULARY_SCHEMA, Vocabulary
from topicmill.topics.arrays import to_list_array, to_matrix

TOP_TERMS = 10
# The matrix is broadcast to every task, so cap it at 128 MB.
MAX_MATRIX_CELLS = 1 << 24

_WIDE_SCHEMA = f"{VOCABULARY_SCHEMA}, amounts array<double>"


def max_topics(vocabulary: Vocabulary) -> int:
    """Return the maximum number of topics allowed for this vocabulary."""
    return MAX_MATRIX_CELLS // max(len(vocabulary), 1)


def check_matrix_size(vocabulary: Vocabulary, n_topics: int) -> None:
    """Raise ``ValueError`` if the model is too large to broadcast."""
    if n_topics > max_topics(vocabulary):
        raise ValueError(
            f"{len(vocabulary)} terms allow at most {max_topics(vocabulary)} topics; use fewer of either"
        )


@dataclass(frozen=True, eq=False)
class TopicMatrix:
    """Topic-term matrix where ``amounts[term_id, topic]`` is proportional to the term's probability in the topic."""

    vocabulary: Vocabulary
    amounts: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """Term probabilities per topic. Every column sums to 1."""
        return self.amounts / self.amounts.sum(axis=0)

    def normalised(self) -> "TopicMatrix":
        """Return a copy with ``amounts`` normalised to probabilities."""
        return TopicMatrix(self.vocabulary, self.weights)

    def top_term_ids(self, limit: int = TOP_TERMS) -> np.ndarray:
        """Return one row of top term ids per topic, ranked by weight, then term. Empty if the vocabulary is empty."""
        if not len(self.vocabulary):
            return np.zeros((0, 0), dtype=int)
        sorted_ids = np.array(
            sorted(range(len(self.vocabulary)), key=self.vocabulary.terms.__getitem__)
        )
        return sorted_ids[
            np.argsort(-self.weights[sorted_ids], axis=0, kind="stable")[:limit].T
        ]

    def top_term_lists(self, limit: int = TOP_TERMS) -> list[list[str]]:
        """Return the terms corresponding to ``top_term_ids``."""
        return [
            [self.vocabulary.terms[term_id] for term_id in row]
            for row in self.top_term_ids(limit)
        ]

    def top_terms(self, limit: int = TOP_TERMS) -> pa.Table:
        """Return ``(topic, term_rank, term_id, term, weight)`` for each topic's top terms, sorted by topic and rank."""
        term_ids = self.top_term_ids(limit)
        topic, rank = (
            index.ravel() for index in np.indices(term_ids.shape, dtype=np.int32)
        )
        term_rows = self.vocabulary.rows.take(term_ids.ravel())
        return pa.table(
            {
                "topic": topic,
                "term_rank": rank + 1,
                "term_id": term_rows["term_id"],
                "term": term_rows["term"],
                "weight": self.weights[term_ids.ravel(), topic],
            }
        )

    def top_terms_table(self, limit: int = TOP_TERMS) -> DataFrame:
        """Return ``top_terms`` as a DataFrame."""
        return self.vocabulary.spark.createDataFrame(self.top_terms(limit))

    def wide_table(self) -> DataFrame:
        """Return the vocabulary table with each term's matrix row in the array column ``amounts``."""
        rows = self.vocabulary.rows.append_column(
            "amounts", to_list_array(self.amounts)
        )
        return self.vocabulary.spark.createDataFrame(rows, _WIDE_SCHEMA)

    def long_table(self) -> DataFrame:
        """Return ``(topic, term_id, term, weight)`` for every topic and term."""
        wide_df = self.normalised().wide_table()
        exploded_df = wide_df.select(
            "term_id", "term", posexplode("amounts").alias("topic", "weight")
        )
        return exploded_df.select("topic", "term_id", "term", "weight")

    def write(self, path: str) -> None:
        """Write ``wide_table`` as a single Parquet file."""
        self.wide_table().coalesce(1).write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str, n_topics: int) -> "TopicMatrix":
        """Load a matrix saved by ``write``."""
        return cls.from_table(spark.read.schema(_WIDE_SCHEMA).parquet(path), n_topics)

    @classmethod
    def from_table(cls, table: DataFrame, n_topics: int) -> "TopicMatrix":
        """Build a matrix from a ``wide_table``, raising an error if it is too large to broadcast."""
        collected = Vocabulary.from_table(table, MAX_MATRIX_CELLS // n_topics)
        amounts = to_matrix(collected.rows["amounts"]).reshape(-1, n_topics)
        return cls(
            Vocabulary(collected.spark, collected.rows.drop_columns("amounts")), amounts
        )
