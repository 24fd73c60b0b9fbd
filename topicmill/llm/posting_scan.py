"""Scan one shard's posting lists for the top-k matches of the queries that probe them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmill.llm.batches import distinct, positions_within_groups, find_run_offsets
from topicmill.llm.centroid_graph import MAX_CELLS

RESULT_SCHEMA = "query_id long, vec_id long, score double"


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to the rows of a float64 matrix, zero-padding those shorter than ``dim``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists = table["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    rows = lists.value_parent_indices().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    starts = find_run_offsets(list_ids[order])[:-1]
    return dict(
        zip(list_ids[order][starts].tolist(), np.split(rows[order], starts[1:]))
    )


class _TopKAccumulator:
    """Track the top ``k`` vectors for each query, breaking ties by the smaller id.

    Candidates are selected by matrix multiplication and then rescored by sequential summation, so that rounding
    does not depend on a vector's position and identical vectors get identical scores.
    """

    def __init__(self, vectors: pa.Table, queries: pa.Table, dim: int, k: int):
        self._vectors = as_matrix(vectors["embedding"], dim)
        self._queries = as_matrix(queries["embedding"], dim)
        self._vec_ids = vectors["vec_id"].to_numpy()
        self._query_ids = queries["vec_id"].to_numpy()
        self._k = k
        max_norm = np.linalg.norm(self._vectors, axis=1).max(initial=0)
        self._slack = 1e-12 * max_norm * np.linalg.norm(self._queries, axis=1)
        self._floors = np.full(len(queries), -np.inf)
        # Each pair is encoded as one integer: query index * stride + vector index.
        self._stride = max(1, len(vectors))
        self._pairs = np.empty(0, np.int64)
        self._scores = np.empty(0)
        self._contenders, self._n_contenders = [], 0

    def compare(self, query_rows: np.ndarray, vector_rows: np.ndarray) -> None:
        """Score the queries at ``query_rows`` against the vectors at ``vector_rows`` and collect candidates."""
        vectors = self._vectors[vector_rows].T
        for batch in np.array_split(
            query_rows, 1 + len(query_rows) * len(vector_rows) // MAX_CELLS
        ):
            scores = self._queries[batch] @ vectors
            if len(vector_rows) > self._k:
                # Use the top k + 1, since the query itself may be among the vectors.
                is_unset = np.isinf(self._floors[batch])
                self._floors[batch[is_unset]] = np.partition(
                    scores[is_unset], -self._k - 1
                )[:, -self._k - 1]
            row, col = np.nonzero(
                scores >= (self._floors[batch] - self._slack[batch])[:, None]
            )
            is_not_self = self._query_ids[batch[row]] != self._vec_ids[vector_rows[col]]
            self._contenders.append(
                (batch[row] * self._stride + vector_rows[col])[is_not_self]
            )
            self._n_contenders += len(row)
            if self._n_contenders > self._k * len(self._queries):
                self._settle()

    def _settle(self) -> None:
        candidates = distinct(np.concatenate([self._pairs[:0], *self._contenders]))
        new = np.setdiff1d(candidates, self._pairs, assume_unique=True)
        batches = np.array_split(
            new, 1 + 8 * len(new) * self._queries.shape[1] // MAX_CELLS
        )
        pairs = np.concatenate([self._pairs, new])
        scores = np.concatenate([self._scores, *map(self._exact, batches)])

        query_rows, vector_rows = np.divmod(pairs, self._stride)
        order = np.lexsort((self._vec_ids[vector_rows], -scores, query_rows))
        ranks = positions_within_groups(find_run_offsets(query_rows[order]))
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._floors[query_rows[kth]] = scores[kth]
        self._pairs, self._scores, self._contenders, self._n_contenders = (
            pairs[top_k],
            scores[top_k],
            [],
            0,
        )

    def _exact(self, pairs: np.ndarray) -> np.ndarray:
        terms = (
            self._queries[pairs // self._stride] * self._vectors[pairs % self._stride]
        )
        return np.cumsum(terms, axis=1)[:, -1].copy()

    def table(self) -> pa.Table:
        """Return the top-k matches as a table with ``RESULT_SCHEMA``."""
        self._settle()
        query_idx, vec_idx = np.divmod(self._pairs, self._stride)
        return pa.table(
            {
                "query_id": self._query_ids[query_idx],
                "vec_id": self._vec_ids[vec_idx],
                "score": self._scores,
            }
        )


def scan_lists(postings: pa.Table, probes: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each probing query's top ``k`` matches among the postings that share one of its ``lists``."""
    top_k = _TopKAccumulator(postings, probes, dim, k)
    rows_by_list = _group_rows_by_list(postings)
    for list_id, query_rows in _group_rows_by_list(probes).items():
        if list_id in rows_by_list:
            top_k.compare(query_rows, rows_by_list[list_id])
    return top_k.table()


def scan_all(vectors: pa.RecordBatch, queries: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's top ``k`` matches by brute-force search over all vectors."""
    top_k = _TopKAccumulator(vectors, queries, dim, k)
    top_k.compare(np.arange(len(queries)), np.arange(len(vectors)))
    return top_k.table()
