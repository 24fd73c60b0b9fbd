"""Incremental topic model training on new documents, using the updates in ``topicmill.topics.variational``."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from topicmill.operators.vocabulary import Vocabulary
from topicmill.sources import storage
from topicmill.topics import variational
from topicmill.topics.matrix import TopicMatrix
from topicmill.topics.model import TopicModel
from topicmill.topics.settings import TopicSettings


@dataclass(frozen=True)
class Progress:
    """Training progress counters. Documents with no in-vocabulary terms are excluded."""

    steps: int = 0
    n_documents_seen: int = 0
    n_occurrences_seen: int = 0

    def after_step(self, n_documents: int, n_occurrences: int) -> "Progress":
        """Return the counters advanced by one mini-batch of the given size."""
        return Progress(
            self.steps + 1,
            self.n_documents_seen + n_documents,
            self.n_occurrences_seen + n_occurrences,
        )


@dataclass(frozen=True, eq=False)
class IncrementalModel:
    """The state of online variational Bayes; ``matrix.amounts`` are the topics' Dirichlet parameters."""

    matrix: TopicMatrix
    settings: TopicSettings
    progress: Progress = Progress()

    @classmethod
    def start(
        cls, vocabulary: Vocabulary, settings: TopicSettings
    ) -> "IncrementalModel":
        """Create an untrained model with random, near-uniform topics."""
        return cls(variational.init_random_topics(vocabulary, settings), settings)

    def learn(self, vectors: DataFrame, steps: int = 1) -> "IncrementalModel":
        """Return the model after one training pass over the documents, split by hash into ``steps`` mini-batches."""
        step = pmod(xxhash64("term_ids"), lit(steps)).alias("step")
        batched = storage.materialise(
            vectors.filter("n_known > 0").select(
                step, "term_ids", "term_counts", "n_known"
            )
        )
        model = self
        for step_no, *counts in sorted(
            batched.groupBy("step").agg(count("*"), F.sum("n_known")).collect()
        ):
            model = model._step(batched.filter(col("step") == step_no), *counts)
        return model

    def _step(
        self, vectors: DataFrame, n_documents: int, n_occurrences: int
    ) -> "IncrementalModel":
        """Apply one online update, scaling the mini-batch statistics to the number of documents seen so far."""
        progress = self.progress.after_step(n_documents, n_occurrences)
        scale = progress.n_documents_seen / n_documents
        matrix = variational.step(
            self.matrix, vectors, scale, progress.steps, self.settings
        )
        return replace(self, matrix=matrix, progress=progress)

    def save(self, folder: str) -> None:
        """Save the training progress, and the topics in the format that ``TopicModel.load`` reads for scoring."""
        TopicModel(self.matrix, self.settings).save(folder)
        storage.write_text(
            self.matrix.vocabulary.spark,
            f"{folder}/progress.json",
            json.dumps(asdict(self.progress)),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "IncrementalModel":
        """Load a model written by ``save``."""
        model = TopicModel.load(spark, folder)
        progress = json.loads(storage.read_text(spark, f"{folder}/progress.json"))
        return cls(model.matrix, model.settings, Progress(**progress))
