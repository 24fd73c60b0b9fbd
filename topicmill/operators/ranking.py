"""Top-N selection per group that tolerates heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

# Up to this threshold, Spark applies the per-group limit map-side, before the shuffle.
_MAP_SIDE_LIMIT = 1000
_N_SALT_BUCKETS = 256


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group, sorted by ``order_by``, with a 1-based rank in ``rank_col``.

    To avoid sending a whole group to one task, a limit too large for Spark to apply map-side is first
    applied within salted buckets of each group.
    """

    def rank_and_limit(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit > _MAP_SIDE_LIMIT:
        df = rank_and_limit(
            df, *group_cols, pmod(xxhash64(*df.columns), lit(_N_SALT_BUCKETS))
        )
    return rank_and_limit(df, *group_cols)
