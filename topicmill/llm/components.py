"""Connected components, computed on arrays within a task or on an edge DataFrame across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from topicmill.llm.skew import build_lookup_table
from topicmill.sources.storage import IterationCheckpoint

# There are far fewer edges than documents, so one file per shuffle partition would be mostly small-file overhead.
_EDGES_PER_FILE = 1 << 20


def stars(edges: np.ndarray) -> np.ndarray:
    """Reduce each component to a star that links its other nodes to the smallest. Each array column is an edge."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[parents[is_leaf]]])


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce edges from ``node`` to a smaller ``root`` to one per node, pointing to its component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so long chains converge in few iterations
    and the edge count never grows. Both steps join against a per-node minimum, which lets Spark split skewed keys.
    """

    def get_min_roots(df: DataFrame) -> DataFrame:
        return build_lookup_table(df, "node", F.min("root").alias("lowest"))

    checkpoint = IterationCheckpoint("components")
    edges_df, n_changed = checkpoint.store_counting(edges_df, lit(True))
    n_files = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        n_changed // _EDGES_PER_FILE,
    )
    while n_changed:
        parents_df = get_min_roots(edges_df).withColumnRenamed("node", "root")
        large_star_df = edges_df.select("node", "root").join(parents_df, "root", "left")
        large_star_df = large_star_df.select(
            "node",
            coalesce("lowest", "root").alias("root"),
            isnotnull("lowest").alias("moved"),
        )

        is_min_root = col("root") == col("lowest")
        small_star_df = large_star_df.join(get_min_roots(large_star_df), "node").select(
            when(is_min_root, col("node")).otherwise(col("root")).alias("node"),
            col("lowest").alias("root"),
            (col("moved") | ~is_min_root).alias("moved"),
        )
        deduplicated_df = small_star_df.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        edges_df, n_changed = checkpoint.store_counting(
            deduplicated_df.coalesce(n_files), col("moved")
        )
    return edges_df.select("node", "root")
