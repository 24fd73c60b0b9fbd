import math
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, create_df, grouped, collect_tuples
from topicmill.llm import queries
from topicmill.llm.centroid_graph import (
    CentroidGraph,
    balanced_centroids,
    squared_distances,
)
from topicmill.llm.vector_search import IndexSettings, VectorIndex

SCHEMA = "vec_id bigint, embedding array<float>"
SMALL_SHARDS = IndexSettings(list_size=16, shard_values=64 * 150)


def inner_product(a, b):
    return reduce(lambda acc, pair: acc + pair[0] * pair[1], zip(a, b), 0.0)


def validate_and_compute_recall(neighbours_df, vectors, k):
    """Validate ranks, ordering and scores, and return recall@k against an exact search."""
    results_by_query = grouped(
        (row[0], row[1:]) for row in sorted(collect_tuples(neighbours_df))
    )
    n_hits = 0
    assert sorted(results_by_query) == sorted(
        vec_id for vec_id in vectors if vec_id % 20 == 0
    )
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id, rows in results_by_query.items():
        retrieved = [(-score, vec_id) for _, vec_id, score in rows]
        assert [row[0] for row in rows] == list(
            range(1, k + 1)
        ) and retrieved == sorted(set(retrieved))
        assert all(
            -neg_score == inner_product(vectors[query_id], vectors[vec_id])
            for neg_score, vec_id in retrieved
        )
        exact_ranking = ids[
            np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))
        ]
        n_hits += len(
            set(exact_ranking[exact_ranking != query_id][:k])
            & {vec_id for _, vec_id in retrieved}
        )
    return n_hits / (k * len(results_by_query))


def search(spark, matrix, settings, k=10):
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = create_df(spark, list(vectors.items()), SCHEMA)
    index = VectorIndex.build(vectors_df, settings)
    result = index.search(vectors_df.filter("vec_id % 20 = 0"), k)
    return index, result, validate_and_compute_recall(result.neighbours, vectors, k)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_recall_on_sample_data(spark, sample):
    vectors = {row["vec_id"]: row["embedding"] for row in sample.rows("embeddings")}
    assert (
        validate_and_compute_recall(
            queries.nearest_vectors(spark, sample.path), vectors, 20
        )
        >= 0.9
    )


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    index, result, recall = search(
        spark,
        generate_clustered_vectors(6000),
        replace(SMALL_SHARDS, n_trial_queries=100),
    )
    assert (
        recall >= 0.9 and result.trial_recall >= 0.97 and result.trial_lists_read < 0.05
    )
    replica_counts = [
        size for (size,) in collect_tuples(index.vectors.select(F.size("lists")))
    ]
    assert (
        len(replica_counts) == 6000
        and min(replica_counts) == 1 < max(replica_counts) <= SMALL_SHARDS.max_replicas
    )


def test_inner_product_recall_with_varying_norms(spark):
    norms = np.random.default_rng(1).lognormal(0, 1, (3000, 1))
    assert (
        search(
            spark,
            generate_clustered_vectors(3000) * norms,
            replace(SMALL_SHARDS, n_trial_queries=50),
        )[2]
        >= 0.9
    )


def test_full_recall_with_many_duplicate_vectors(spark):
    matrix = generate_clustered_vectors(3000)
    matrix[::3] = matrix[0]
    assert (
        search(
            spark,
            matrix,
            replace(SMALL_SHARDS, target_recall=1.0, shard_values=64 * 30),
        )[2]
        == 1
    )


def test_search_handles_edge_case_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (5, [3.0]),
        (4, [1.0, 1.0]),
        (-1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_clashing_columns(
        create_df(spark, [*rows, *enumerate(invalid_vectors, 20)], SCHEMA)
    )
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 20 OR vec_id IS NULL")
    neighbours_df = VectorIndex.build(vectors_df).search(queries_df, 20).neighbours
    assert_rows_equal(neighbours_df, [(0, 1, 4, 3.0), (0, 2, 5, 3.0), (0, 3, -1, -1.0)])
    for index_df, search_df in (
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
        (queries_df, queries_df),
    ):
        assert_rows_equal(
            VectorIndex.build(index_df).search(search_df, 20).neighbours, []
        )


def test_graph_finds_nearest_centroid_and_clusters_are_balanced():
    points = generate_clustered_vectors(8000).astype(np.float32)
    centroids = balanced_centroids(points, 250)
    nearest = squared_distances(points, centroids).argmin(axis=1)
    assert (
        np.mean(CentroidGraph.of(centroids).nearest(points, 12)[0][:, 0] == nearest)
        > 0.98
    )
    assert np.bincount(nearest).max() < 4 * 8000 / 250
