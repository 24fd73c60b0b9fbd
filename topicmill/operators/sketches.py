"""Single-pass estimates from mergeable sketches. Tasks shuffle one sketch per group instead of raw terms."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    size,
    spark_partition_id,
)

from topicmill.sources.storage import materialise

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch tracking k items overcounts by at most 3.5 / k of all occurrences.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256
_QUANTILE_ACCURACY = 10_000


def estimate_distinct_terms(documents: DataFrame, group_col: str) -> DataFrame:
    """Estimate the number of distinct terms with HyperLogLog.

    Returns one row per group, with the name of ``group_col`` as ``scope``, plus a total row with scope ``all``.
    """
    exploded = documents.select(
        group_col, posexplode_outer("terms").alias("place", "term")
    )
    groups = materialise(
        exploded.groupBy(group_col).agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_documents"),
            count("term").alias("n_occurrences"),
            hll_sketch_agg("term", _REGISTER_BITS).alias("sketch"),
        )
    )
    counts = ("n_documents", "n_occurrences")
    totals = groups.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = groups.withColumn("scope", lit(group_col)).unionByName(
        totals.withColumn("scope", lit("all")), allowMissingColumns=True
    )
    return combined.select(
        "scope",
        group_col,
        *counts,
        hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )


def estimate_frequent_terms(
    documents: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Return all terms with at least ``min_share`` of the occurrences, and none below ``min_share - max_error``.

    ``freq_estimate`` never undercounts, and overcounts by at most ``max_error * total_occurrences``.
    Sketches are merged in two stages, so no single task receives them all.
    """
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    merge_group = spark_partition_id() % _MERGE_GROUPS
    exploded = documents.select(
        merge_group.alias("merge_group"), explode("terms").alias("term")
    )
    sketches = exploded.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
        count("*").alias("occurrences"),
    )
    # Group by a constant: on empty input, a global aggregate would fail trying to combine zero sketches.
    merged = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
        F.sum("occurrences").alias("total_occurrences"),
    )
    candidates = merged.select(
        inline("top").alias("term", "freq_estimate"), "total_occurrences"
    )
    return candidates.filter(
        col("freq_estimate") / col("total_occurrences") >= min_share
    )


def estimate_length_quantiles(
    documents: DataFrame, group_col: str, pcts: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the number of terms per document, for each value of ``group_col``."""
    estimates = percentile_approx(
        size("terms").cast("bigint"), [pct / 100 for pct in pcts], _QUANTILE_ACCURACY
    )
    groups = documents.groupBy(group_col).agg(
        count("*").alias("n_documents"), estimates.alias("estimates")
    )
    pairs = inline(arrays_zip(lit(list(pcts)), "estimates")).alias(
        "pct", "length_estimate"
    )
    return groups.select(group_col, "n_documents", pairs).select(
        group_col, "pct", "n_documents", "length_estimate"
    )
