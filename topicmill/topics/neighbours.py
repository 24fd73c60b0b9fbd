"""Approximate nearest-neighbour search over topic mixtures, at a constant cost per document.

Similarity is the Bhattacharyya coefficient, the sum of ``sqrt(p * q)`` over the topics. It equals the dot product
of the mixtures' square roots, which are points on the unit sphere.

Each document is assigned to the cells of its nearest pivots, so that neighbours almost always share a cell. The
assignments are sorted by cell, then by Z-order code, and split into equal-sized windows. Documents are compared
only within a window. A skewed cell or a large number of duplicates therefore spans more windows without increasing
the window size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    first,
    flatten,
    floor,
    least,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from topicmill.operators.ordering import add_sequential_ids
from topicmill.sources.storage import store_table
from topicmill.topics.arrays import to_list_array, to_matrix

CELL_SIZE = 96
CELLS_PER_DOCUMENT = 4
WINDOW_SIZE = 2048
# Caps the number of pivots, which are collected and broadcast.
MAX_CELLS = 16_384

_CHUNK_ROWS = 256
_Z_ORDER_BITS = 62
_PAIRS_TYPE = "array<struct<cost: double, id: bigint>>"
_NEIGHBOURS_SCHEMA = "id bigint, mixture array<double>, related_ids array<bigint>, similarities array<double>"


def _to_hellinger_points(mixtures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.sqrt(to_matrix(mixtures))


def _top_k_indices(
    points: np.ndarray, candidates: np.ndarray, k: int, skip_own: bool = False
) -> np.ndarray:
    """Return the indices of the ``k`` most similar candidates for each point."""
    top_k = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), _CHUNK_ROWS):
        similarities = points[start : start + _CHUNK_ROWS] @ candidates.T
        rows = np.arange(len(similarities))
        if skip_own:
            similarities[rows, start + rows] = -np.inf
        for rank in range(k):
            top_k[start + rows, rank] = nearest = similarities.argmax(axis=1)
            similarities[rows, nearest] = -np.inf
    return top_k


def _z_order_codes(points: np.ndarray) -> np.ndarray:
    """Compute Z-order codes by interleaving the leading bits of all coordinates."""
    codes = np.zeros(len(points), np.int64)
    for level, axis in (divmod(bit, points.shape[1]) for bit in range(_Z_ORDER_BITS)):
        codes = (
            2 * codes
            + (np.minimum(points[:, axis], 1 - 1e-12) * 2 ** (level + 1)).astype(
                np.int64
            )
            % 2
        )
    return codes


def assign_to_cells(
    mixtures: DataFrame, n_documents: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return one ``(id, mixture)`` row for each of a document's nearest pivots, with the sort key ``order``."""
    n_cells = min(MAX_CELLS, math.ceil(n_documents / cell_size))
    sample = mixtures.orderBy(xxhash64("id")).limit(n_cells).toArrow()
    pivots_bc = mixtures.sparkSession.sparkContext.broadcast(
        np.unique(_to_hellinger_points(sample["mixture"]), axis=0)
    )

    @arrow_udf("struct<cells: array<bigint>, position: bigint>")
    def find_cells(mixture: pa.Array) -> pa.Array:
        points = _to_hellinger_points(mixture)
        cells = _top_k_indices(
            points, pivots_bc.value, min(CELLS_PER_DOCUMENT, len(pivots_bc.value))
        )
        return pa.StructArray.from_arrays(
            [to_list_array(cells), _z_order_codes(points)], ["cells", "position"]
        )

    assigned_df = mixtures.withColumn("place", find_cells("mixture")).withColumn(
        "cell", explode_outer("place.cells")
    )
    return assigned_df.select(
        "id", "mixture", struct("cell", "place.position", "id").alias("order")
    )


def _search_window(limit: int, window: pa.Table) -> pa.Table:
    ids, first_rows = np.unique(np.asarray(window["id"]), return_index=True)
    mixtures = window["mixture"].take(first_rows)
    points = _to_hellinger_points(mixtures)
    top_k = _top_k_indices(points, points, min(limit, len(ids) - 1), skip_own=True)
    # Recompute per pair so that a pair's similarity is bitwise identical in every window.
    similarities = (points[:, None] * points[top_k]).sum(axis=2)
    neighbour_cols = {
        "related_ids": to_list_array(ids[top_k]),
        "similarities": to_list_array(similarities),
    }
    return pa.table({"id": ids, "mixture": mixtures} | neighbour_cols)


def find_related_documents(
    scored_df: DataFrame, key: str, limit: int = 5, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Return ``(key, mixture, related_ids, similarities)`` for each document with a mixture.

    ``key`` must be a unique integer column. Each document gets ``limit`` neighbours, or all other documents if there
    are fewer, sorted by descending similarity, then key. A larger window improves recall at a proportional cost.
    """
    mixtures = scored_df.select(col(key).cast("bigint").alias("id"), "mixture").dropna(
        subset="mixture"
    )
    mixtures = store_table(mixtures, "mixtures")
    window_size = max(window_size, CELLS_PER_DOCUMENT * (limit + 1))
    candidates_df = scored_df.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
    if n_documents := mixtures.count():
        assigned_df = store_table(assign_to_cells(mixtures, n_documents), "cells")
        last_window = max(0, assigned_df.count() // window_size - 1)
        window_id = least(floor(col("number") / window_size), lit(last_window))
        windows_df = add_sequential_ids(assigned_df, "order", "number").select(
            "id", "mixture", window_id.alias("window")
        )
        candidates_df = windows_df.groupBy("window").applyInArrow(
            lambda table: _search_window(limit, table), _NEIGHBOURS_SCHEMA
        )

    pairs = arrays_zip(
        transform("similarities", lambda value: -value), "related_ids"
    ).cast(_PAIRS_TYPE)
    top_k = F.slice(sort_array(array_distinct(flatten(collect_list(pairs)))), 1, limit)
    merged_df = candidates_df.groupBy(col("id").alias(key)).agg(
        first("mixture").alias("mixture"), top_k.alias("best")
    )
    similarities = transform("best.cost", lambda cost: -cost).alias("similarities")
    return merged_df.select(
        key, "mixture", col("best.id").alias("related_ids"), similarities
    )
