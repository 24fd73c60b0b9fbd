"""Deterministic hash-based mini-batch sampling, independent of row order and file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from topicmill.topics.settings import BASE_BATCH_FRACTION

_MANTISSA_BITS = 53


def batch_fraction(corpus_size: Column) -> Column:
    """Return the default mini-batch sampling fraction, or null for an empty corpus."""
    return when(
        corpus_size > 0,
        least(lit(1.0), BASE_BATCH_FRACTION + try_divide(lit(1.0), corpus_size)),
    )


def sample_minibatches(
    documents: DataFrame, key: str, n_batches: int = 10, seed: int = 1
) -> DataFrame:
    """Return ``(batch_no, key, fraction)``, sampling each document into each batch with probability ``fraction``."""
    fraction = documents.agg(batch_fraction(count("*"))).scalar()
    batch_no = explode(sequence(lit(1), lit(n_batches)))
    candidates_df = documents.select(batch_no.alias("batch_no"), key).withColumn(
        "fraction", fraction
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "batch_no", key), 64 - _MANTISSA_BITS)
        / 2**_MANTISSA_BITS
    )
    return candidates_df.filter(uniform < col("fraction"))
