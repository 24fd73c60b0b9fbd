"""Streaming topic models: edit scoring with a pinned model, and incremental training on incoming documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from topicmill.operators.documents import extract_terms
from topicmill.operators.revisions import deduplicate_within_batches
from topicmill.operators.vocabulary import Vocabulary
from topicmill.plans.scoring import SavedModel, find_latest_model_folder
from topicmill.sources import storage
from topicmill.sources.commits import Commit, Output
from topicmill.sources.lexicon import Lexicon
from topicmill.streaming.runner import create_checkpointed_writer, start_commit_stream
from topicmill.topics.incremental import IncrementalModel
from topicmill.topics.matrix import TOP_TERMS
from topicmill.topics.settings import FAST_LEARNING, TopicSettings

_SCORE_SCHEMA = "rev_id bigint, page_id bigint, n_known bigint, mixture array<double>, top_topic int"


def _load_pinned_model(
    spark: SparkSession, model_output: str, output: str
) -> SavedModel:
    """Load the model that was the latest when the stream first started, so retraining cannot change topic IDs."""
    pin = Output(spark, f"{output}/_model")
    if not pin.current():
        with pin.commit(full=True) as commit:
            storage.write_text(
                spark,
                commit.path("folder.txt"),
                find_latest_model_folder(spark, model_output),
            )
    return SavedModel.load(
        spark, storage.read_text(spark, pin.current()[0].path("folder.txt"))
    )


def start_edit_scoring(
    edits: DataFrame, model_output: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends one topic mixture per revision that qualifies as a document.

    Edits are scored with a saved model and its lexicon before the shuffle, so only scores are shuffled, not text.
    """
    model = _load_pinned_model(edits.sparkSession, model_output, output)
    scored = model.score_wikitext(
        deduplicate_within_batches(edits.filter("NOT is_deletion"))
    )
    scores = scored.select(
        "rev_id", "page_id", "n_known", "mixture", "top_topic"
    ).dropDuplicates(["rev_id"])
    return create_checkpointed_writer(scores, output, interval).start(
        f"{output}/scores", "parquet"
    )


def read_edit_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores from all committed micro-batches."""
    return spark.read.schema(_SCORE_SCHEMA).parquet(f"{output}/scores")


def start_topic_training(
    documents: DataFrame,
    output: str,
    vocabulary: Vocabulary,
    lexicon: Lexicon,
    settings: TopicSettings = FAST_LEARNING,
    steps_per_batch: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates and saves the model for each micro-batch of plain-text documents.

    On restart, training resumes from the saved model, using its vocabulary and settings.
    """
    target = Output(documents.sparkSession, output)
    model = read_model(target.spark, output) or IncrementalModel.start(
        vocabulary, settings
    )

    def train_on_batch(vectors: DataFrame, commit: Commit) -> None:
        nonlocal model
        model = model.learn(vectors, steps_per_batch)
        model.save(commit.path("model"))
        lexicon.save(target.spark, commit.path("model"))

    vectors = model.matrix.vocabulary.vectorise(
        extract_terms(documents.select("text"), lexicon)
    )
    return start_commit_stream(
        vectors.drop("features"), target, train_on_batch, interval, is_full=lambda: True
    )


def read_model(spark: SparkSession, output: str) -> IncrementalModel | None:
    """Load the latest committed model, or return None if there are no commits yet."""
    commits = Output(spark, output).current()
    return IncrementalModel.load(spark, commits[-1].path("model")) if commits else None


def describe_model(model: IncrementalModel, limit: int = TOP_TERMS) -> DataFrame:
    """Return each topic's top terms, with the number of documents and term occurrences seen in training."""
    return model.matrix.top_terms_table(limit).select(
        "topic",
        "term_rank",
        "term",
        "weight",
        lit(model.progress.n_documents_seen).cast("bigint").alias("n_documents_seen"),
        lit(model.progress.n_occurrences_seen)
        .cast("bigint")
        .alias("n_occurrences_seen"),
    )
