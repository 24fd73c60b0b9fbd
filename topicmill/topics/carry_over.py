"""Warm-start a model on an updated corpus and vocabulary while keeping topic IDs stable."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, isnull, lit, sequence, when

from topicmill.operators.corpus import Corpus
from topicmill.topics import variational
from topicmill.topics.matrix import TopicMatrix
from topicmill.topics.model import TopicModel, partition_deterministically


def solve_linear_assignment(gains: np.ndarray) -> np.ndarray:
    """Assign a distinct column to each row of a square matrix, maximising the total gain.

    Uses cycle cancelling: start from the identity assignment and rotate columns along improving cycles until none
    remain.
    """
    size = len(gains)
    assignment = np.arange(size)
    while True:
        # Gain from giving a row another row's column. Longest paths fail to converge only if a positive cycle exists.
        swap_gains = gains[:, assignment] - gains[np.arange(size), assignment][:, None]
        distance = np.zeros(size)
        successor = np.arange(size)
        for _ in range(size):
            relaxed = swap_gains + distance
            improved = relaxed.max(axis=1) > distance + 1e-14
            if not improved.any():
                return assignment
            successor[improved], distance[improved] = (
                relaxed.argmax(axis=1)[improved],
                relaxed.max(axis=1)[improved],
            )
        path = [improved.argmax()]
        while successor[path[-1]] not in path:
            path.append(successor[path[-1]])
        cycle = path[path.index(successor[path[-1]]) :]
        assignment[cycle] = assignment[successor[cycle]]


def carry_over(model: TopicModel, corpus: Corpus) -> TopicModel:
    """Continue training a model on all documents of a corpus with a different vocabulary.

    Shared terms are initialised from the existing model, and new terms near the prior. Topics can switch places
    during training, so they are reordered to maximise their similarity to the previous topics.
    """
    priors = (
        {}
        if model.settings.optimizer != "em"
        else {"document_prior": None, "topic_prior": None}
    )
    settings = replace(model.settings, optimizer="cyclic", **priors)
    old_ids = pc.index_in(corpus.vocabulary.rows["term"], model.vocabulary.rows["term"])
    is_shared = np.asarray(old_ids.is_valid())
    old_ids = np.asarray(old_ids.drop_null())

    initial_params = (
        settings.priors[1]
        * variational.init_random_topics(corpus.vocabulary, settings).amounts
    )
    initial_params[is_shared] = model.matrix.amounts[old_ids]
    matrix = TopicMatrix(corpus.vocabulary, initial_params)
    if len(corpus.vocabulary):
        vectors = partition_deterministically(corpus, settings)
        matrix = variational.fit_cyclic(
            matrix, vectors, settings, steps_before=settings.iterations
        )
    topic_order = solve_linear_assignment(
        np.sqrt(model.matrix.weights[old_ids]).T @ np.sqrt(matrix.weights[is_shared])
    )
    return TopicModel(replace(matrix, amounts=matrix.amounts[:, topic_order]), settings)


def compare_topics(before: TopicMatrix, after: TopicMatrix) -> DataFrame:
    """Return the ``term_status`` (kept, entered or left) and both weights per topic and term in either vocabulary."""
    old, new = (
        matrix.normalised().wide_table().select("term", col("amounts").alias(name))
        for matrix, name in ((before, "before"), (after, "after"))
    )
    status = (
        when(isnull("before"), "entered")
        .when(isnull("after"), "left")
        .otherwise("kept")
    )
    topics = explode(sequence(lit(0), lit(after.amounts.shape[1] - 1)))
    weights = (
        get(name, "topic").alias(f"weight_{name}") for name in ("before", "after")
    )
    term_topics = old.join(new, "term", "full").withColumn("topic", topics)
    return term_topics.select("topic", "term", status.alias("term_status"), *weights)
