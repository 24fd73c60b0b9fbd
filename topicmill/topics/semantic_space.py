"""Latent semantic analysis: a truncated SVD of the tf-idf matrix, as a linear counterpart to topic models.

The matrix stays distributed. Each pass multiplies a broadcast block of vectors by the matrix and its transpose,
and each task returns only one sum per term and vector. Spark's built-in SVD needs a separate pass for each vector.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from topicmill.operators.corpus import Corpus
from topicmill.sources.storage import materialise
from topicmill.topics.arrays import to_list_array
from topicmill.topics.expectation import (
    COUNT_COLUMNS,
    PaddedBlock,
    blocks,
    shared_for_now,
    aggregate_sufficient_stats,
)
from topicmill.topics.matrix import check_matrix_size

MAX_PASSES = 100

# Eigenvalues and squared singular values below this fraction of the largest are treated as rounding error.
_EPSILON = 1e-12


def _normalized_tfidf(block: PaddedBlock, idf: np.ndarray) -> np.ndarray:
    tfidf = block.counts * idf[block.term_ids]
    return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)


def leading_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray], dim: int, k: int, tolerance: float
) -> np.ndarray:
    """Return the top ``k`` eigenvectors of a positive semi-definite matrix as columns, zero-padded beyond its rank.

    Uses restarted block Lanczos: each pass keeps the leading Ritz vectors and expands the basis with their residuals.
    """
    basis = products = np.empty((dim, 0))
    directions = np.random.default_rng(0).normal(size=(dim, 2 * k))
    for _ in range(MAX_PASSES):
        for _ in range(2):
            directions, singular_values, _ = np.linalg.svd(
                directions - basis @ (basis.T @ directions), full_matrices=False
            )
            directions = directions[
                :, singular_values > np.sqrt(_EPSILON) * singular_values[0]
            ]
        basis = np.hstack([basis, directions])
        products = np.hstack([products, matmul(directions)])

        eigvals, rotation = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][: 5 * k]
        rotation = rotation[:, ::-1][:, : 5 * k]
        basis = basis @ rotation
        products = products @ rotation
        directions = (products - basis * eigvals)[:, : 2 * k]
        rank = np.count_nonzero(eigvals[:k] > _EPSILON * eigvals[0])
        if (
            np.linalg.norm(directions[:, :rank], axis=0)
            <= tolerance * eigvals[:rank] ** 1.5 / eigvals[0] ** 0.5
        ).all():
            return np.pad(basis[:, :rank], ((0, 0), (0, k - rank)))
    raise RuntimeError(f"the singular vectors did not converge in {MAX_PASSES} passes")


def compute_lsa_coordinates(
    corpus: Corpus, key: str, n_concepts: int = 10, tolerance: float = 0.01
) -> DataFrame:
    """Project each document onto the leading right singular vectors and return ``(key, coordinates)``.

    Coordinates are ordered by descending singular value. Each document row holds ``tf * ln((N + 1) / (df + 1))``
    and is L2-normalised. Zero rows and concepts beyond the matrix's rank yield 0. ``tolerance`` bounds each
    concept's residual, relative to its singular value cubed.
    """
    spark = corpus.vectors.sparkSession
    n_terms = len(corpus.vocabulary)
    check_matrix_size(corpus.vocabulary, 2 * n_concepts)
    idf = np.log(
        (corpus.size + 1) / (np.asarray(corpus.vocabulary.rows["doc_freq"]) + 1)
    )
    vectors = materialise(corpus.vectors.select(key, *COUNT_COLUMNS))

    def multiply_by_gramian(directions: np.ndarray) -> np.ndarray:
        def accumulate_block(
            totals: np.ndarray, _batch: pa.RecordBatch, block: PaddedBlock
        ) -> None:
            tfidf = _normalized_tfidf(block, idf)
            block.add_by_term(
                totals,
                tfidf[:, :, None]
                * (tfidf[:, None, :] @ directions_bc.value[block.term_ids]),
            )

        with shared_for_now(spark, directions) as directions_bc:
            return aggregate_sufficient_stats(
                vectors, directions.shape, accumulate_block
            )

    concepts = (
        leading_eigenvectors(multiply_by_gramian, n_terms, n_concepts, tolerance)
        if n_terms
        else np.empty((0, n_concepts))
    )
    concepts_bc = spark.sparkContext.broadcast(concepts)

    @arrow_udf("array<double>")
    def project(term_ids: pa.Array, term_counts: pa.Array) -> pa.Array:
        coordinates = np.zeros((len(term_ids), n_concepts))
        for block in blocks(
            pa.record_batch([term_ids, term_counts], COUNT_COLUMNS), n_concepts
        ):
            coordinates[block.rows] = (
                _normalized_tfidf(block, idf)[:, :, None]
                * concepts_bc.value[block.term_ids]
            ).sum(axis=1)
        return to_list_array(coordinates)

    return vectors.select(key, project(*COUNT_COLUMNS).alias("coordinates"))
