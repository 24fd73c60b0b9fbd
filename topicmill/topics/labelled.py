"""Named topics initialised from editor-assigned labels instead of at random. Supports any number of labels."""

from dataclasses import replace
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    exp,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from topicmill.operators.corpus import Corpus
from topicmill.sources.storage import store_table
from topicmill.topics.expectation import COUNT_COLUMNS, blocks, shared_for_now
from topicmill.topics.label_blocks import (
    LabelledTopics,
    iter_label_blocks,
    lookup_label,
)
from topicmill.topics.many_labels import StoredTopics


def fit_labelled_topics(
    corpus: Corpus, label: str, smoothing: float = 0.1
) -> LabelledTopics | StoredTopics:
    """Fit one topic per label, weighting each term by ``smoothing`` plus its count in the documents with that label.

    If all labels fit in one block, there is no cross-block state to persist between iterations.
    """
    label_blocks = iter_label_blocks(corpus, label, smoothing)
    first_block = next(label_blocks)
    return (
        first_block
        if first_block.is_last
        else StoredTopics.of(label, chain([first_block], label_blocks))
    )


def _predict_block(
    topics: LabelledTopics, documents: DataFrame, smoothing: float
) -> DataFrame:
    """Replace each document's counts with its ``best`` label in this block and the log-sum-exp of its label scores."""
    log_priors = np.log(np.add(topics.sizes, smoothing))
    with shared_for_now(
        documents.sparkSession, np.log(topics.matrix.weights)
    ) as log_weights:

        @arrow_udf("struct<cost: double, topic: bigint, total: double>")
        def classify(term_ids: pa.Array, term_counts: pa.Array) -> pa.Array:
            def reduce_scores(scores: np.ndarray) -> list[np.ndarray]:
                return [
                    -scores.max(axis=1),
                    scores.argmax(axis=1),
                    np.logaddexp.reduce(scores, axis=1),
                ]

            columns = [
                values.repeat(len(term_ids))
                for values in reduce_scores(log_priors[None])
            ]
            for block in blocks(
                pa.record_batch([term_ids, term_counts], COUNT_COLUMNS), len(log_priors)
            ):
                scores = (
                    log_priors
                    + (block.counts[:, None, :] @ log_weights.value[block.term_ids])[
                        :, 0
                    ]
                )
                for column, values in zip(columns, reduce_scores(scores)):
                    column[block.rows] = values
            return pa.StructArray.from_arrays(columns, ["cost", "topic", "total"])

        best = struct(
            "best.cost",
            lookup_label(col("best.topic"), topics.labels).alias("name"),
            "best.total",
        )
        predictions = documents.withColumn("best", classify(*COUNT_COLUMNS)).withColumn(
            "best", best
        )
        return store_table(predictions.drop(*COUNT_COLUMNS), "predictions")


def predict_labels(
    corpus: Corpus, key: str, label: str, is_training: Column, smoothing: float = 0.3
) -> DataFrame:
    """Train multinomial naive Bayes and return ``(key, label, predicted, confidence)`` for non-training documents.

    The training set is the labelled documents where ``is_training`` is true. If it is empty, ``predicted`` and
    ``confidence`` are null. ``key`` identifies a document. Only the best label per block and document is shuffled.
    """
    train_filter = isnotnull(label) & is_training
    documents = corpus.vectors.filter(~train_filter).select(key, label, *COUNT_COLUMNS)
    label_blocks = iter_label_blocks(
        replace(corpus, vectors=corpus.vectors.filter(train_filter)), label, smoothing
    )
    block_dfs = [
        _predict_block(topics, documents, smoothing)
        for topics in label_blocks
        if topics.labels
    ]
    if not block_dfs:
        return documents.selectExpr(
            key,
            label,
            "CAST(NULL AS STRING) AS predicted",
            "CAST(NULL AS DOUBLE) AS confidence",
        )

    sorted_candidates = sort_array(collect_list("best")).alias("all")
    ranked = (
        reduce(DataFrame.union, block_dfs).groupBy(key, label).agg(sorted_candidates)
    )
    best = col("all")[0]
    normaliser = aggregate(
        "all",
        lit(0.0),
        lambda acc, candidate: acc + exp(candidate["total"] + best["cost"]),
    )
    return ranked.select(
        key,
        label,
        best["name"].alias("predicted"),
        (1 / normaliser).alias("confidence"),
    )
