"""Distributed row numbering and lag that avoid a single-partition window over the whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    lag,
    lead,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from topicmill.sources.storage import materialise


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows into sorted partitions of roughly equal size.

    ``slice`` is the partition id, and ``position`` is consecutive within a partition. Materialising the
    result pins the sampled range bounds.
    """
    position_cols = {
        "slice": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return materialise(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )


def add_sequential_ids(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add consecutive ids starting at 0, ordered by the unique ``key``."""
    partitioned = _range_partition_and_sort(df, [key])
    partition_stats = partitioned.groupBy("slice").agg(
        count("*").alias("size"), F.min("position").alias("start")
    )
    rows_before = F.sum("size").over(Window.orderBy("slice")) - col("size")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = broadcast(
        partition_stats.select("slice", (rows_before - col("start")).alias("shift"))
    )
    return partitioned.join(offsets, "slice").select(
        *df.columns, (col("position") + col("shift")).alias(output_col)
    )


def with_lag(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each group as ``output_col``; null for the group's first row.

    A large group spans many partitions. Only the last row of each partition is carried over to the next.
    """
    partitioned = _range_partition_and_sort(df, [group_col, *order_by])
    last_rows = partitioned.groupBy("slice").agg(
        *(max_by(c, "position").alias(c) for c in (group_col, value_col))
    )
    boundary_rows = last_rows.withColumn(
        "slice", lead("slice").over(Window.orderBy("slice"))
    )
    previous = lag(value_col).over(
        Window.partitionBy("slice", group_col).orderBy(asc_nulls_first("position"))
    )
    combined = partitioned.unionByName(boundary_rows, allowMissingColumns=True)
    return (
        combined.withColumn(output_col, previous)
        .filter("position IS NOT NULL")
        .select(*df.columns, output_col)
    )
