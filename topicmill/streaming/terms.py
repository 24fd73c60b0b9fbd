"""Streaming term statistics for plain-text documents. Running totals are kept in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, explode, struct
from pyspark.sql.streaming import StreamingQuery

from topicmill.operators.documents import extract_terms
from topicmill.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    VOCABULARY_SIZE,
    rank_terms,
    compute_term_frequencies,
)
from topicmill.sources.commits import Commit, KeyedTable, Output
from topicmill.sources.lexicon import Lexicon
from topicmill.streaming.runner import start_commit_stream, start_upsert_stream


def start_vocabulary(
    documents: DataFrame,
    output: str,
    lexicon: Lexicon,
    size: int = VOCABULARY_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that counts all terms and writes the ``size`` most frequent after each micro-batch.

    Counts never decrease, so a term can only enter the vocabulary in a batch that contains it. Ranking the
    previous vocabulary together with the batch's terms is therefore exact and avoids scanning the long tail.
    """
    target = Output(documents.sparkSession, output)

    def write_vocabulary(updates: DataFrame, commit: Commit) -> None:
        candidates = (
            read_vocabulary(target.spark, output).drop("term_id").unionByName(updates)
        )
        latest = candidates.groupBy("term").agg(
            *(F.max(name).alias(name) for name in ("corpus_freq", "doc_freq"))
        )
        target.write(commit, "vocabulary", rank_terms(latest, size))

    frequencies = compute_term_frequencies(extract_terms(documents, lexicon))
    return start_commit_stream(
        frequencies, target, write_vocabulary, interval, is_full=lambda: True
    )


def read_vocabulary(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest committed vocabulary."""
    return Output(spark, output).read("vocabulary", VOCABULARY_SCHEMA)


def _open_term_registry(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "term string, first_seen_at timestamp, first_doc_id bigint, doc_freq bigint"
    )
    return KeyedTable(Output(spark, output), "terms", "term", schema)


def start_term_registry(
    documents: DataFrame, output: str, lexicon: Lexicon, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each term's earliest timestamped document. Late data corrects existing entries."""
    timestamped = extract_terms(documents.filter("created_at IS NOT NULL"), lexicon)
    doc_terms = timestamped.select(
        "created_at", "doc_id", explode(array_distinct("terms")).alias("term")
    )
    earliest = F.min(struct("created_at", "doc_id"))
    entries = doc_terms.groupBy("term").agg(
        earliest["created_at"].alias("first_seen_at"),
        earliest["doc_id"].alias("first_doc_id"),
        count("*").alias("doc_freq"),
    )
    return start_upsert_stream(
        entries, _open_term_registry(documents.sparkSession, output), interval
    )


def read_term_registry(spark: SparkSession, output: str) -> DataFrame:
    """Read ``(term, first_seen_at, first_doc_id, doc_freq)`` for every term seen so far."""
    return _open_term_registry(spark, output).read()
