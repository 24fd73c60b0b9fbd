"""Online variational Bayes over mini-batches that cover the whole corpus, and its evidence lower bound (ELBO).

The updates follow Hoffman, Blei and Bach, "Online learning for latent Dirichlet allocation" (2010). Spark ML
samples its mini-batches at random, so a short fit misses most of a corpus, and it does not support warm starts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, zeroifnull

from topicmill.operators.vocabulary import Vocabulary
from topicmill.topics.expectation import (
    COUNT_COLUMNS,
    PaddedBlock,
    blocks,
    digamma,
    shared_for_now,
    aggregate_sufficient_stats,
)
from topicmill.topics.matrix import TopicMatrix, check_matrix_size
from topicmill.topics.settings import TopicSettings


def init_random_topics(vocabulary: Vocabulary, settings: TopicSettings) -> TopicMatrix:
    """Initialise the topics' Dirichlet parameters to random values close to 1."""
    check_matrix_size(vocabulary, settings.n_topics)
    noise = np.random.default_rng(settings.seed).gamma(
        100, 0.01, (len(vocabulary), settings.n_topics)
    )
    return TopicMatrix(vocabulary, noise)


def exp_dirichlet_expectation(parameters: np.ndarray) -> np.ndarray:
    """Return ``exp(E[log p])``, the geometric mean of each term probability, for these Dirichlet parameters."""
    return np.exp(digamma(parameters) - digamma(parameters.sum(axis=0)))


def accumulate_sufficient_stats(
    stats: np.ndarray, block: PaddedBlock, phi: np.ndarray, document_prior: float
) -> None:
    """Run the E-step on a block of documents and add their expected term-topic counts to ``stats``."""
    block.add_term_amounts(
        stats, np.exp(digamma(block.variational_gamma(phi, document_prior))), phi
    )


def step(
    matrix: TopicMatrix,
    vectors: DataFrame,
    scale: float,
    iteration: int,
    settings: TopicSettings,
) -> TopicMatrix:
    """Apply the update for a 1-based ``iteration``, multiplying the mini-batch's sufficient statistics by ``scale``."""
    document_prior, topic_prior = settings.priors

    def accumulate_block(
        stats: np.ndarray, _batch: pa.RecordBatch, block: PaddedBlock
    ) -> None:
        accumulate_sufficient_stats(stats, block, phi_bc.value, document_prior)

    with shared_for_now(
        vectors.sparkSession, exp_dirichlet_expectation(matrix.amounts)
    ) as phi_bc:
        batch_stats = aggregate_sufficient_stats(
            vectors, matrix.amounts.shape, accumulate_block
        )
    if not batch_stats.any():
        return matrix
    delta = settings.step_size(iteration) * (
        topic_prior + scale * batch_stats - matrix.amounts
    )
    return TopicMatrix(matrix.vocabulary, matrix.amounts + delta)


def is_in_minibatch(
    document_hash: Column, iteration: int, settings: TopicSettings
) -> Column:
    """Return whether the document with this hash belongs to the given iteration's mini-batch."""
    return (
        pmod(document_hash, lit(settings.n_batches)) == iteration % settings.n_batches
    )


def fit_cyclic(
    matrix: TopicMatrix,
    vectors: DataFrame,
    settings: TopicSettings,
    steps_before: int = 0,
) -> TopicMatrix:
    """Fit topics by cycling through mini-batches of materialised vectors, assigned by their ``place`` hash."""
    for iteration in range(steps_before + 1, steps_before + settings.iterations + 1):
        mini_batch = vectors.filter(
            is_in_minibatch(col("place"), iteration, settings)
        ).select(COUNT_COLUMNS)
        matrix = step(matrix, mini_batch, settings.n_batches, iteration, settings)
    return matrix


def likelihood_bound(
    matrix: TopicMatrix, vectors: DataFrame, document_prior: float
) -> float:
    """Return the variational lower bound on the log-likelihood of the documents under fixed topics."""
    n_topics = matrix.amounts.shape[1]
    phi_bc = vectors.sparkSession.sparkContext.broadcast(matrix.weights)
    prior_log_norm = math.lgamma(n_topics * document_prior) - n_topics * math.lgamma(
        document_prior
    )

    @arrow_udf("double")
    def compute_elbo(term_ids: pa.Array, term_counts: pa.Array) -> pa.Array:
        bounds = np.zeros(len(term_ids))
        log_gamma = np.vectorize(math.lgamma)
        for block in blocks(
            pa.record_batch([term_ids, term_counts], COUNT_COLUMNS), n_topics
        ):
            gamma = block.variational_gamma(phi_bc.value, document_prior)
            log_theta = digamma(gamma) - digamma(gamma.sum(axis=1, keepdims=True))
            term_elbo = (
                block.counts
                * np.log(phi_bc.value[block.term_ids] @ np.exp(log_theta)[:, :, None])[
                    :, :, 0
                ]
            )
            theta_elbo = (document_prior - gamma) * log_theta + log_gamma(gamma)
            bounds[block.rows] = (
                term_elbo.sum(axis=1)
                + theta_elbo.sum(axis=1)
                - log_gamma(gamma.sum(axis=1))
                + prior_log_norm
            )
        return pa.array(bounds)

    # Sum as decimals so that the total does not depend on aggregation order.
    return float(
        vectors.agg(
            zeroifnull(F.sum(compute_elbo(*COUNT_COLUMNS).cast("decimal(28,12)")))
        ).first()[0]
    )
