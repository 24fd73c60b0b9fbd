"""Helpers for joining and grouping on skewed keys."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    first,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

# Assumes narrow rows with a few numeric columns.
MAX_BROADCAST_ROWS = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if the row count upper bound ``max_rows`` is small enough; otherwise allow a shuffle."""
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def build_lookup_table(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, for joining to a table with skewed keys.

    Adaptive query execution only splits a skewed join partition if both sides come directly from a shuffle. Passing
    the join key through an aggregate prevents Spark from reusing the groupBy partitioning for the join.
    """
    return (
        df.groupBy(col(key).alias("grouped"))
        .agg(first(key).alias(key), *aggregates)
        .drop("grouped")
    )


def cogroup_with_salting(
    index_rows: DataFrame, probes: DataFrame, n_shards: int, load: Column, max_load: int
) -> PandasCogroupedOps:
    """Cogroup index rows and probes by ``shard``, using salting to bound the group size.

    Shards are equal in size, but one may receive most of the probes. Its probes are hashed by ``salt`` into buckets
    of about ``max_load``, and its index rows are replicated to every bucket.
    """
    n_buckets = ceil(F.sum(load) / max_load).cast("int").alias("n_parts")
    bucket_counts = broadcast_if_small(
        build_lookup_table(probes, "shard", n_buckets), n_shards
    )
    all_buckets = explode(sequence(lit(0), col("n_parts") - 1))

    def group_by_bucket(df: DataFrame, bucket: Column) -> GroupedData:
        salted = df.join(bucket_counts, "shard").select(*df.columns, bucket)
        return salted.toDF(*df.columns, "part").groupBy("shard", "part")

    return group_by_bucket(index_rows, all_buckets).cogroup(
        group_by_bucket(probes, pmod(F.hash("salt"), "n_parts"))
    )
