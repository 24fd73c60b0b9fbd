"""Data for a topic browser: an intertopic distance map, and term-topic assignments for highlighting text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    col,
    get,
    inline,
    lit,
    zip_with,
)
from pyspark.sql.types import StructType

from topicmill.topics.arrays import to_list_array
from topicmill.topics.matrix import TopicMatrix

_MAP_SCHEMA = "topic int, prevalence double, weights array<double>, distances array<double>, x double, y double"


def assign_terms_to_topics(
    matrix: TopicMatrix, scored: DataFrame, key: str
) -> DataFrame:
    """Assign each term of each scored document to its most likely ``topic``, breaking ties by lowest topic ID.

    A topic's score is the document's ``topic_share`` times the topic's ``term_weight``, and ``probability`` is that
    score normalised over all topics. The topic matrix is broadcast to avoid a shuffle.
    """
    entries = scored.select(
        key,
        "mixture",
        inline(arrays_zip("term_ids", "term_counts")).alias("term_id", "tf"),
    )
    weighted = entries.join(broadcast(matrix.normalised().wide_table()), "term_id")
    term_scores = weighted.withColumn(
        "claims", zip_with("mixture", "amounts", lambda share, weight: share * weight)
    )
    topic = (array_position("claims", array_max("claims")) - 1).cast("int")
    return term_scores.withColumn("topic", topic).select(
        *(key, "term_id", "term", "tf", "topic"),
        get("mixture", "topic").alias("topic_share"),
        get("amounts", "topic").alias("term_weight"),
        (
            array_max("claims") / aggregate("claims", lit(0.0), lambda acc, x: acc + x)
        ).alias("probability"),
    )


def pairwise_js_divergence(distributions: np.ndarray) -> np.ndarray:
    """Compute the pairwise Jensen-Shannon divergence, in nats, between rows of strictly positive probabilities."""

    def entropy(rows: np.ndarray) -> np.ndarray:
        return -(rows * np.log(rows)).sum(axis=1)

    entropies = entropy(distributions)
    mixture_entropies = np.array(
        [entropy((distributions + row) / 2) for row in distributions]
    )
    return np.maximum(mixture_entropies - (entropies[:, None] + entropies) / 2, 0)


def classical_mds(distances: np.ndarray) -> np.ndarray:
    """Embed points in 2-D using classical multidimensional scaling. Axes with non-positive eigenvalues are zero."""
    centring = np.eye(len(distances)) - 1 / len(distances)
    eigenvalues, eigenvectors = np.linalg.eigh(
        -centring @ np.square(distances) @ centring / 2
    )
    return (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0)))[:, :-3:-1]


def build_topic_map(matrix: TopicMatrix, scored: DataFrame) -> DataFrame:
    """Return each topic's ``prevalence`` among all term occurrences, ``weights`` by term ID, ``distances`` to all
    topics, and ``x``, ``y`` coordinates in a 2-D embedding that approximates those distances.
    """
    spark = scored.sparkSession
    topics = range(matrix.amounts.shape[1])
    if not len(matrix.vocabulary):
        return spark.createDataFrame([], _MAP_SCHEMA)
    # Sum as decimals so the result does not depend on aggregation order.
    topic_sums = (
        F.sum((col("mixture")[topic] * col("n_known")).cast("decimal(28,12)"))
        for topic in topics
    )
    occurrences = np.array(scored.agg(*topic_sums).first(), np.float64)
    weights = np.ascontiguousarray(matrix.weights.T)
    distances = pairwise_js_divergence(weights)
    columns = [
        list(topics),
        occurrences / occurrences.sum(),
        to_list_array(weights),
        to_list_array(distances),
    ]
    table = pa.table(
        [*columns, *classical_mds(distances).T], StructType.fromDDL(_MAP_SCHEMA).names
    )
    return spark.createDataFrame(table, _MAP_SCHEMA)
