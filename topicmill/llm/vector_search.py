"""Approximate maximum inner product search over balanced posting lists (based on SPANN, Chen et al., 2021).

Each vector is assigned to its nearest centroid, and boundary vectors are replicated to a few more. The centroids and
their neighbour graph are held in memory; the posting lists are concatenated and split into equal-sized shards. A
query probes the lists whose centroid distance is within a given ratio of the nearest centroid's. That ratio is
calibrated as the smallest value that reaches the target recall on a sample of the queries.

Vectors are augmented with an extra dimension to equalise their norms, so ranking by distance matches ranking by inner
product. Scores are always computed from the original vectors, in double precision.
"""

import bisect
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sqrt,
    xxhash64,
)

from topicmill.llm.batches import (
    lengths_to_offsets,
    positions_within_groups,
    find_run_offsets,
)
from topicmill.llm.centroid_graph import MAX_CELLS, CentroidGraph, balanced_centroids
from topicmill.llm.posting_scan import RESULT_SCHEMA, as_matrix, scan_all, scan_lists
from topicmill.llm.skew import cogroup_with_salting
from topicmill.operators.ranking import top_per_group
from topicmill.sources.storage import store_table

_BEAM_WIDTH = 12


@dataclass(frozen=True)
class IndexSettings:
    """Index build and search settings.

    The index has one centroid per ``list_size`` vectors, capped so that a training sample of ``max_sample_values``
    components has eight vectors per centroid. A vector is assigned to up to ``max_replicas`` lists whose centroid
    distance is within ``replica_ratio`` of the nearest. ``n_trial_queries`` queries are run by brute force to calibrate
    the distance ratio for ``target_recall``. A task holds about ``shard_values`` vector components for postings, and
    at most as many for queries.
    """

    list_size: int = 64
    max_sample_values: int = 1 << 23
    max_replicas: int = 4
    replica_ratio: float = 1.1
    target_recall: float = 0.97
    n_trial_queries: int = 200
    shard_values: int = 1 << 21


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found and the distance ``ratio`` used, plus the recall and the fraction of posting lists
    probed by the calibration queries at that ratio."""

    neighbours: DataFrame
    ratio: float = 1.0
    trial_recall: float = 1.0
    trial_lists_read: float = 0.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``norm`` for rows with a non-null id and a finite, non-zero vector."""
    squared_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    with_norms = vectors.select(
        col("vec_id").cast("long"), "embedding", sqrt(squared_norm).alias("norm")
    )
    return with_norms.filter(
        isnotnull("vec_id") & (col("norm") > 0) & (col("norm") < math.inf)
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample_by_hash(vectors: DataFrame, n_ids: int, size: int) -> pa.Table:
    """Sample up to ``size`` vectors by id hash, pre-filtering to keep the shuffle on the order of ``size`` rows."""
    id_hash = pmod(xxhash64("vec_id"), lit(1 << 52))
    return (
        _deduplicate_by_id(
            vectors.filter(id_hash <= (2 * size + 50) / n_ids * (1 << 52))
        )
        .orderBy(id_hash)
        .limit(size)
        .toArrow()
    )


def _augment_to_unit_norm(matrix: np.ndarray, norm: float | np.ndarray) -> np.ndarray:
    """Divide the rows by ``norm`` and append a component that makes each a unit vector."""
    scaled = matrix / np.maximum(norm, np.finfo(float).tiny)
    residual = 1 - np.square(scaled).sum(axis=1, keepdims=True)
    return np.hstack(
        [scaled, np.sqrt(np.where(residual > 1e-6, residual, 0))], dtype=np.float32
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge scan results into the top ``k`` per query. Replicas of a vector tie exactly and are deduplicated."""
    rank = (
        dense_rank()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        matches.select("query_id", rank, "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


@dataclass(frozen=True)
class Router:
    """Routes vectors and queries to posting lists. ``max_norm`` is the largest norm of any indexed vector."""

    graph: CentroidGraph
    max_norm: float
    width: int

    def portions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split batches into chunks small enough for a single graph search."""
        chunk_size = max(
            1, MAX_CELLS // max(len(self.graph.centroids), _BEAM_WIDTH * self.width)
        )
        return (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )

    def homes(self, embeddings: pa.Array, settings: IndexSettings) -> pa.ListArray:
        """Assign each vector to posting lists, nearest first.

        A centroid that is closer to an already selected centroid than to the vector adds little recall and is skipped.
        """
        beam, distances = self.graph.nearest(
            _augment_to_unit_norm(as_matrix(embeddings, self.width), self.max_norm),
            _BEAM_WIDTH,
        )
        is_selected = distances <= settings.replica_ratio**2 * distances[:, :1]
        centroids = self.graph.centroids[beam]
        for rank in range(1, beam.shape[1]):
            already_selected = is_selected[:, :rank]
            centroid_distances = np.square(
                centroids[:, :rank] - centroids[:, rank, None]
            ).sum(axis=2)
            is_redundant = (
                already_selected & (centroid_distances < distances[:, rank, None])
            ).any(axis=1)
            is_selected[:, rank] &= ~is_redundant & (
                already_selected.sum(axis=1) < settings.max_replicas
            )
        offsets = lengths_to_offsets(is_selected.sum(axis=1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), beam[is_selected].astype(np.int32)
        )

    def select(
        self, embeddings: pa.Array, ratio: float, primary_counts: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a boolean mask of the posting lists to probe for each query.

        Starts with the lists within ``ratio`` and widens the radius until they hold more than ``k`` primary
        assignments or all lists are selected.
        """
        queries = as_matrix(embeddings, self.width)
        points = _augment_to_unit_norm(
            queries, np.linalg.norm(queries, axis=1, keepdims=True)
        )
        seeds, distances = self.graph.nearest(points, _BEAM_WIDTH)
        radii = ratio**2 * (distances[:, 0].astype(np.float64) + 1e-9)
        pending = np.arange(len(points))
        probe_mask = np.zeros((len(points), len(primary_counts)), bool)
        while len(pending):
            probe_mask[pending] = self.graph.flood(
                points[pending], seeds[pending], radii[pending]
            )
            pending = pending[
                (probe_mask[pending] @ primary_counts <= k)
                & ~probe_mask[pending].all(axis=1)
            ]
            radii *= 1.5
        return probe_mask


@dataclass(frozen=True)
class _Layout:
    """Concatenated posting lists, split into shards of ``shard_size`` postings. A list can span several shards."""

    offsets: np.ndarray
    n_at_home: np.ndarray
    shard_size: int

    @classmethod
    def of(cls, indexed: DataFrame, n_lists: int, max_shard_size: int) -> "_Layout":
        list_sizes = (
            indexed.select(posexplode("lists"))
            .groupBy("col")
            .agg(count("*"), count_if(col("pos") == 0))
        )
        list_ids, *count_columns = (
            column.to_numpy() for column in list_sizes.toArrow().columns
        )
        counts = np.zeros((2, n_lists), np.int64)
        counts[:, list_ids] = count_columns
        n_postings = int(counts[0].sum())
        return cls(
            lengths_to_offsets(counts[0]),
            counts[1],
            math.ceil(n_postings / math.ceil(n_postings / max_shard_size)),
        )

    @property
    def n_shards(self) -> int:
        return math.ceil(self.offsets[-1] / self.shard_size)

    def postings(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Route each vector to one shard of each of its ``lists``, chosen by its ``salt``."""
        rows = batch["lists"].value_parent_indices().to_numpy()
        list_ids = batch["lists"].flatten().to_numpy()
        positions = (
            self.offsets[list_ids]
            + batch["salt"].to_numpy()[rows] % np.diff(self.offsets)[list_ids]
        )
        return self._addressed(batch, rows, list_ids, positions // self.shard_size)

    def probes(self, batch: pa.RecordBatch, probe_mask: np.ndarray) -> pa.RecordBatch:
        """Route each query to every shard of the lists it probes."""
        rows, list_ids = np.nonzero(probe_mask & (np.diff(self.offsets) > 0))
        first_shards = self.offsets[list_ids] // self.shard_size
        shard_counts = (
            (self.offsets[list_ids + 1] - 1) // self.shard_size - first_shards + 1
        )
        shards = first_shards.repeat(shard_counts) + positions_within_groups(
            lengths_to_offsets(shard_counts)
        )
        return self._addressed(
            batch, rows.repeat(shard_counts), list_ids.repeat(shard_counts), shards
        )

    @staticmethod
    def _addressed(
        batch: pa.RecordBatch,
        rows: np.ndarray,
        list_ids: np.ndarray,
        shards: np.ndarray,
    ) -> pa.RecordBatch:
        """Replicate each row once per target shard, with the ids of its posting lists in that shard."""
        order = np.lexsort((shards, rows))
        offsets = find_run_offsets(rows[order], shards[order])
        replicas = batch.select(["vec_id", "embedding", "salt"]).take(
            rows[order[offsets[:-1]]]
        )
        list_ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), list_ids[order].astype(np.int32)
        )
        return replicas.append_column("lists", list_ids).append_column(
            "shard", pa.array(shards[order[offsets[:-1]]])
        )


@dataclass(frozen=True)
class VectorIndex:
    """The persisted valid vectors with their ``lists``, and the broadcast ``Router`` (None for an empty index).

    Rows with a null id, or a vector that is null, empty, zero or has a null or non-finite component, are excluded
    from both indexing and querying. Duplicate ids keep the lexicographically smallest vector. Shorter vectors are
    zero-padded. An empty input yields no results. Other columns are ignored.
    """

    vectors: DataFrame
    router: Broadcast | None
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Fit centroids on a bounded sample and assign ``vectors`` (``vec_id``, ``embedding``) to posting lists."""
        valid_vectors = _filter_valid_vectors(vectors)
        stats = valid_vectors.agg(
            count_distinct("vec_id"), F.max(F.size("embedding")), F.max("norm")
        )
        n_ids, dim, max_norm = stats.first()
        if not n_ids:
            return cls(valid_vectors, None, settings)
        sample = _sample_by_hash(
            valid_vectors, n_ids, max(1, settings.max_sample_values // max(dim, 64))
        )["embedding"]
        n_lists = max(1, min(n_ids // settings.list_size, len(sample) // 8))
        centroids = balanced_centroids(
            _augment_to_unit_norm(as_matrix(sample, dim), max_norm), n_lists
        )
        router = vectors.sparkSession.sparkContext.broadcast(
            Router(CentroidGraph.of(centroids), max_norm, dim)
        )

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in router.value.portions(batches):
                yield batch.append_column(
                    "lists", router.value.homes(batch["embedding"], settings)
                )

        deduplicated = _deduplicate_by_id(valid_vectors)
        indexed = deduplicated.mapInArrow(
            assign_lists, f"{deduplicated.schema.toDDL()}, lists array<int>"
        )
        return cls(store_table(indexed, "vectors"), router, settings)

    def search(self, queries: DataFrame, k: int) -> SearchResult:
        """Find the ``k`` nearest neighbours of each query (``vec_id``, ``embedding``), excluding self-matches.

        Returns all other vectors if there are fewer than ``k``. The neighbours have columns ``query_id``, ``rank``
        (1-based), ``vec_id`` and ``score``. Ties are broken by ascending id.
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries.sparkSession
        queries = _deduplicate_by_id(_filter_valid_vectors(queries))
        if self.router is None or not (n_queries := queries.count()):
            return SearchResult(
                _merge_top_k(spark.createDataFrame([], RESULT_SCHEMA), k)
            )
        router, dim = self.router, self.router.value.width
        queries = queries.withColumn("embedding", F.slice("embedding", 1, dim))
        # Among identical vectors, only the k + 1 with the smallest ids can appear in any query's top k.
        candidates = store_table(
            top_per_group(self.vectors, ["embedding"], ["vec_id"], k + 1, "copy"),
            "candidates",
        )
        max_shard_size = max(1, self.settings.shard_values // max(dim, 64))
        layout = _Layout.of(
            candidates, len(router.value.graph.centroids), max_shard_size
        )
        ratio, *trial_metrics = self._calibrate(
            candidates,
            _sample_by_hash(queries, n_queries, self.settings.n_trial_queries),
            layout,
            k,
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in router.value.portions(batches):
                yield layout.probes(
                    batch,
                    router.value.select(batch["embedding"], ratio, layout.n_at_home, k),
                )

        def assign_shards(df: DataFrame, route_fn: Callable) -> DataFrame:
            schema = f"{df.select('vec_id', 'embedding').schema.toDDL()}, salt long, lists array<int>, shard long"
            return df.withColumn("salt", xxhash64("vec_id")).mapInArrow(
                route_fn, schema
            )

        postings = assign_shards(
            candidates, lambda batches: map(layout.postings, batches)
        )
        probes = store_table(assign_shards(queries, route_queries), "probes")
        groups = cogroup_with_salting(
            postings, probes, layout.n_shards, lit(1), max_shard_size
        )
        matches = groups.applyInArrow(
            lambda postings, probes: scan_lists(postings, probes, dim, k), RESULT_SCHEMA
        )
        return SearchResult(_merge_top_k(matches, k), ratio, *trial_metrics)

    def _calibrate(
        self, candidates: DataFrame, trial_queries: pa.Table, layout: _Layout, k: int
    ) -> tuple[float, float, float]:
        """Return the smallest ratio that meets the target recall, with its recall and fraction of lists probed."""
        router = self.router.value
        dim = self.router.value.width

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from scan_all(batch, trial_queries, dim, k).to_batches()

        ground_truth = broadcast(
            _merge_top_k(
                candidates.select("vec_id", "embedding").mapInArrow(
                    brute_force_search, RESULT_SCHEMA
                ),
                k,
            )
        )
        ground_truth = (
            candidates.join(ground_truth, "vec_id")
            .select("query_id", "lists")
            .toArrow()
        )
        if not len(ground_truth):
            return 1.0, 1.0, 1.0
        assignments = ground_truth["lists"].combine_chunks()
        pair_indices = assignments.value_parent_indices().to_numpy()
        list_ids = assignments.flatten().to_numpy()
        query_indices = pc.index_in(
            ground_truth["query_id"], trial_queries["vec_id"]
        ).to_numpy()[pair_indices]

        def evaluate_ratio(ratio: float) -> tuple[float, float, float]:
            probe_mask = router.select(
                trial_queries["embedding"], ratio, layout.n_at_home, k
            )
            return (
                ratio,
                len(np.unique(pair_indices[probe_mask[query_indices, list_ids]]))
                / len(ground_truth),
                float(probe_mask.mean()),
            )

        ratios = [1.0, *(1 + np.geomspace(0.01, 1000, 1000)).tolist(), math.inf]
        ratio_index = bisect.bisect_left(
            ratios[:-1],
            self.settings.target_recall,
            key=lambda ratio: evaluate_ratio(ratio)[1],
        )
        return evaluate_ratio(ratios[ratio_index])
