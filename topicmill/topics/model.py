"""Latent Dirichlet allocation: fit, score, save and load."""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    explode,
    least,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from topicmill.functions.expressions import with_pushdown_barrier
from topicmill.operators.corpus import Corpus
from topicmill.operators.vocabulary import Vocabulary, vector_entries
from topicmill.parallel import map_concurrently
from topicmill.sources import storage
from topicmill.topics import em, variational
from topicmill.topics.expectation import COUNT_COLUMNS, infer_topic_shares
from topicmill.topics.matrix import TopicMatrix, check_matrix_size
from topicmill.topics.settings import TopicSettings

_MIN_DOCUMENTS_PER_STEP = 150
_MAX_DOCUMENTS_PER_TASK = 250_000
_SPLITS_PER_TASK = 16
# Returning a topic matrix costs a task as much as inference on about a thousand documents. Cap the tasks added purely
# for parallelism; beyond the cap, each task must have a full load of documents per step.
_MAX_LIGHT_TASKS = 16
_FULL_LOAD_PER_STEP = 5_000

_log = logging.getLogger(__name__)


def _salt_duplicate_vectors(vectors: DataFrame, max_salts: int) -> DataFrame:
    """Salt each distinct vector into up to ``max_salts`` rows, each with a ``place`` hash and a ``copies`` count."""
    counts_df = (
        vectors.groupBy("features")
        .count()
        .withColumn("n_shares", least("count", lit(max_salts)))
    )
    salted_df = counts_df.withColumn(
        "share", explode(sequence(lit(0), col("n_shares") - 1))
    )
    return salted_df.selectExpr(
        "xxhash64(features, share) AS place",
        "features",
        "(count + share) DIV n_shares AS copies",
    )


def _n_tasks(corpus_size: int, settings: TopicSettings) -> int:
    """Choose the number of tasks per iteration. Each returns a full topic matrix regardless of its input size."""
    is_sampled = settings.optimizer == "online"
    batch_size = corpus_size * (
        settings.batch_fraction(corpus_size) if is_sampled else 1 / settings.n_batches
    )
    target_tasks = min(batch_size / _MIN_DOCUMENTS_PER_STEP, math.sqrt(corpus_size) / 2)
    # Spark ML samples per partition, so changing its task count would change the model for a given seed.
    if not is_sampled:
        target_tasks = min(
            target_tasks, max(_MAX_LIGHT_TASKS, batch_size / _FULL_LOAD_PER_STEP)
        )
    return math.ceil(max(target_tasks, corpus_size / _MAX_DOCUMENTS_PER_TASK))


def partition_deterministically(corpus: Corpus, settings: TopicSettings) -> DataFrame:
    """Materialise the vectors, partitioned and sorted by a ``place`` hash that depends only on the documents.

    Spark seeds its sampling by partition and row position, so this makes a seeded fit reproducible regardless of
    input splits or executor loss. Documents without a key are hashed by content, and duplicates are salted to
    avoid skew.
    """
    n_tasks = _n_tasks(corpus.size, settings)
    if corpus.key:
        vectors = corpus.vectors.select(
            xxhash64(*corpus.key).alias("place"), "features", lit(1).alias("copies")
        )
    else:
        vectors = _salt_duplicate_vectors(corpus.vectors, _SPLITS_PER_TASK * n_tasks)
    partitioned_df = vectors.repartition(n_tasks, "place").sortWithinPartitions(
        "place", "features"
    )
    documents = partitioned_df.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    ).select("place", "features")
    return storage.materialise(documents).select("*", *vector_entries())


def _build_online_lda(settings: TopicSettings, corpus_size: int) -> LDA:
    document_prior, topic_prior = settings.priors
    return LDA(
        k=settings.n_topics,
        maxIter=settings.iterations,
        optimizer="online",
        docConcentration=[document_prior],
        topicConcentration=topic_prior,
        optimizeDocConcentration=False,
        subsamplingRate=settings.batch_fraction(corpus_size),
        learningOffset=settings.learning_offset,
        learningDecay=settings.learning_decay,
        seed=settings.seed,
    )


@dataclass(frozen=True, eq=False)
class TopicModel:
    """Fitted topics and their training settings. ``lda`` holds the Spark ML model after an online fit."""

    matrix: TopicMatrix
    settings: TopicSettings
    lda: LocalLDAModel | None = None

    @classmethod
    def fit(cls, corpus: Corpus, settings: TopicSettings) -> "TopicModel":
        """Fit a model on all documents of the corpus."""
        return cls.fit_each(corpus, [settings])[0]

    @classmethod
    def fit_each(
        cls, corpus: Corpus, candidates: Sequence[TopicSettings]
    ) -> list["TopicModel"]:
        """Fit one model per candidate concurrently, sharing one materialised copy of the vectors."""
        vocabulary = corpus.vocabulary
        check_matrix_size(vocabulary, max(settings.n_topics for settings in candidates))
        if not (len(vocabulary) and corpus.size):
            return [
                cls(TopicMatrix(vocabulary, np.ones((len(vocabulary), s.n_topics))), s)
                for s in candidates
            ]
        return map_concurrently(
            partial(
                cls._fit, corpus, partition_deterministically(corpus, candidates[0])
            ),
            candidates,
        )

    @classmethod
    def _fit(
        cls, corpus: Corpus, vectors: DataFrame, settings: TopicSettings
    ) -> "TopicModel":
        _log.info(
            "fitting %d documents over %d terms with %s",
            corpus.size,
            len(corpus.vocabulary),
            settings,
        )
        if settings.optimizer == "em":
            return cls(
                em.fit(corpus.vocabulary, vectors.select(COUNT_COLUMNS), settings),
                settings,
            )
        if settings.optimizer == "cyclic":
            initial_topics = variational.init_random_topics(corpus.vocabulary, settings)
            return cls(
                variational.fit_cyclic(initial_topics, vectors, settings), settings
            )
        lda = _build_online_lda(settings, corpus.size).fit(vectors.select("features"))
        return cls(
            TopicMatrix(corpus.vocabulary, lda.topicsMatrix().toArray()), settings, lda
        )

    @property
    def vocabulary(self) -> Vocabulary:
        """The model's vocabulary."""
        return self.matrix.vocabulary

    def score(self, vectors: DataFrame) -> DataFrame:
        """Add the topic distribution, ``mixture``, and its argmax, ``top_topic`` (lowest index on ties).

        Both are null for a document without vocabulary terms. Each document is scored independently.
        """
        if self.lda is None:
            mixture = infer_topic_shares(
                vectors.sparkSession, self.matrix.weights, self.settings.priors[0]
            )
        else:
            vectors = self.lda.transform(vectors)
            mixture = vector_to_array("topicDistribution")
        scored_df = vectors.withColumn(
            "mixture", with_pushdown_barrier(when(size("term_ids") > 0, mixture))
        )
        top_topic = array_position("mixture", array_max("mixture")) - 1
        return scored_df.withColumn("top_topic", top_topic.cast("int")).drop(
            "topicDistribution"
        )

    def log_likelihood(self, vectors: DataFrame) -> float:
        """Return the variational lower bound on the log-likelihood of the documents, given the topics."""
        return variational.likelihood_bound(
            self.matrix, vectors, self.settings.priors[0]
        )

    def save(self, path: str) -> None:
        """Write the ``topics`` table, which includes the vocabulary, and the settings to a new directory."""
        self.matrix.write(f"{path}/topics")
        if self.lda is not None:
            self.lda.save(f"{path}/lda")
        storage.write_text(
            self.vocabulary.spark,
            f"{path}/settings.json",
            json.dumps(asdict(self.settings)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load a model written by ``save``."""
        settings = TopicSettings(
            **json.loads(storage.read_text(spark, f"{path}/settings.json"))
        )
        lda = (
            LocalLDAModel.load(f"{path}/lda")
            if "lda" in storage.list_names_descending(spark, path)
            else None
        )
        return cls(
            TopicMatrix.read(spark, f"{path}/topics", settings.n_topics), settings, lda
        )
