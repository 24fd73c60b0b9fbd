"""Topic model evaluation: coherence, stability across seeds, and selection of the number of topics."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    count,
    explode,
    flatten,
    log,
    posexplode,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from topicmill.functions.expressions import typed_literal
from topicmill.operators.corpus import Corpus
from topicmill.parallel import map_concurrently
from topicmill.sources.storage import materialise
from topicmill.topics.expectation import COUNT_COLUMNS
from topicmill.topics.matrix import TOP_TERMS, TopicMatrix
from topicmill.topics.model import TopicModel
from topicmill.topics.settings import TopicSettings

_COMPARISON_SCHEMA = "n_topics int, n_train bigint, n_heldout bigint, heldout_occurrences bigint, log_perplexity double, is_best boolean"


def _create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with one row per topic or model. Uses Arrow so that reading it starts no Python workers."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)}),
        schema,
    )


def summarize_top_terms(matrix: TopicMatrix, limit: int = TOP_TERMS) -> DataFrame:
    """Return each topic's ``top_terms`` and ``n_exclusive``, the number of them in no other topic's top terms."""
    top_terms = matrix.top_term_lists(limit)
    n_exclusive = [
        sum(sum(term in other for other in top_terms) == 1 for term in terms)
        for terms in top_terms
    ]
    rows = list(zip(range(len(top_terms)), top_terms, n_exclusive))
    return _create_small_df(
        matrix.vocabulary.spark,
        rows,
        "topic int, top_terms array<string>, n_exclusive int",
    )


def coherence(matrix: TopicMatrix, corpus: Corpus, limit: int = TOP_TERMS) -> DataFrame:
    """Compute UMass coherence (Mimno et al., 2011) from the document co-occurrence of each topic's top terms.

    Sums ``ln((D(a, b) + 1) / D(a))`` over all pairs where term a ranks above b, and D is the document frequency.
    Documents are pre-aggregated by the subset of a topic's top terms they contain. There are few such subsets,
    and all pair counts can be derived from their counts.
    """
    term_ids = matrix.top_term_ids(limit).tolist()
    top_terms = typed_literal(term_ids, "array<array<int>>")
    top_term_pairs = typed_literal(
        [list(combinations(ids, 2)) for ids in term_ids], "array<array<array<int>>>"
    )

    documents = corpus.vectors.select(
        array_intersect("term_ids", flatten(top_terms)).alias("term_ids")
    )
    matched_terms = transform(top_terms, lambda ids: array_intersect(ids, "term_ids"))
    subset_counts = (
        documents.select(posexplode(matched_terms).alias("topic", "held"))
        .groupBy("topic", "held")
        .count()
    )

    has_first, has_second = (array_contains("held", col("pair")[i]) for i in (0, 1))
    n_first = F.sum(when(has_first, col("count")))
    n_both = F.sum(when(has_first & has_second, col("count")).otherwise(0))
    pairs = subset_counts.withColumn("pair", explode(top_term_pairs[col("topic")]))
    scores = pairs.groupBy("topic", "pair").agg(
        log((n_both + 1) / n_first).alias("score")
    )

    # Sum as decimals so the result is bit-for-bit reproducible regardless of aggregation order.
    totals = scores.groupBy("topic").agg(
        F.sum(col("score").cast("decimal(24,18)")).cast("double").alias("coherence")
    )
    summary = (
        summarize_top_terms(matrix, limit)
        .join(totals, "topic", "left")
        .fillna(0.0, "coherence")
    )
    return summary.select("topic", "top_terms", "coherence", "n_exclusive")


def _match_topics_by_jaccard(
    run_no: int, topics: list[list[str]], other_topics: list[list[str]]
) -> Iterator[tuple]:
    for topic, terms in enumerate(topics):
        similarities = [
            len(set(terms) & set(other)) / len(set(terms) | set(other))
            for other in other_topics
        ]
        yield run_no, topic, terms, similarities.index(max(similarities)), max(
            similarities
        )


def evaluate_seed_stability(
    corpus: Corpus, settings: TopicSettings, seeds: tuple[int, int] = (1, 2)
) -> DataFrame:
    """Fit with two seeds and match each topic to the closest in the other run by Jaccard similarity of top terms."""
    models = TopicModel.fit_each(
        corpus, [replace(settings, seed=seed) for seed in seeds]
    )
    first, second = (model.matrix.top_term_lists() for model in models)
    rows = [
        *_match_topics_by_jaccard(1, first, second),
        *_match_topics_by_jaccard(2, second, first),
    ]
    schema = "run_no int, topic int, top_terms array<string>, matched_topic int, overlap double"
    return _create_small_df(corpus.vocabulary.spark, rows, schema)


def compare_topic_counts(
    corpus: Corpus,
    is_heldout: Column,
    settings: TopicSettings,
    candidates: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Fit a model for each candidate topic count and flag the one with the lowest held-out ``log_perplexity``."""
    # Derive the training set size by subtraction so that its documents are vectorised only once, during fitting.
    excluded = corpus.vectors.filter(is_heldout.isNull() | is_heldout)
    excluded = materialise(
        excluded.select(is_heldout.alias("is_heldout"), "n_known", *COUNT_COLUMNS)
    )
    heldout = excluded.filter("is_heldout")
    n_train = corpus.size - excluded.count()
    n_heldout, n_tokens = heldout.agg(count("*"), zeroifnull(F.sum("n_known"))).first()
    train_corpus = replace(
        corpus, vectors=corpus.vectors.filter(~is_heldout), size=n_train
    )

    def log_perplexity(model: TopicModel) -> float:
        return max(0.0, -model.log_likelihood(heldout) / n_tokens)

    scores, best = dict.fromkeys(candidates), None
    if n_tokens and not train_corpus.vectors.filter("n_known > 0").isEmpty():
        models = TopicModel.fit_each(
            train_corpus,
            [replace(settings, n_topics=n_topics) for n_topics in candidates],
        )
        scores.update(zip(candidates, map_concurrently(log_perplexity, models)))
        best = min(sorted(candidates), key=scores.get)
    rows = [
        (n_topics, n_train, n_heldout, n_tokens, score, n_topics == best)
        for n_topics, score in scores.items()
    ]
    return _create_small_df(corpus.vocabulary.spark, rows, _COMPARISON_SCHEMA)
