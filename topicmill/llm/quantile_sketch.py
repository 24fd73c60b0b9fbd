"""Mergeable quantile sketches stored as DataFrame rows.

Implements DDSketch (Masson, Rim and Lee, 2019): values are counted in logarithmic buckets, which bounds the
relative error of any quantile by ``RELATIVE_ERROR``. Merging sums the counts. Unlike sampling-based sketches, the
result is deterministic regardless of row order, partitioning or task retries.
A sketch has fewer than 2,000 buckets for values up to 10^9, regardless of row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01
# Smaller values, including 0, are clamped to this minimum.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of the non-null values per key. Returns the key columns, ``bucket`` and ``n``."""
    bucket = ceil(
        log(greatest(col(value_col), lit(MIN_INDEXABLE_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Roll up sketches to the coarser grouping given by ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``n_values`` and one estimate column per named entry in ``quantiles``."""
    window = Window.partitionBy(*keys)
    cdf = sketches.withColumn(
        "share", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = [
        F.min(when(col("share") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return cdf.groupBy(*keys).agg(F.sum("n").alias("n_values"), *estimates)
