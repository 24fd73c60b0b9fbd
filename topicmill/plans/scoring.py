"""Train and save topic models, and use them to score new pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.corpus import Corpus
from topicmill.operators.documents import document_terms
from topicmill.sources.commits import Output
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.storage import store_table
from topicmill.topics.carry_over import carry_over
from topicmill.topics.model import TopicModel
from topicmill.topics.settings import TopicSettings

_SCORE_SCHEMA = "page_id bigint, n_known bigint, n_unknown bigint, mixture array<double>, top_topic int"


def build_page_corpus(pages: DataFrame, lexicon: Lexicon) -> Corpus:
    """Build a corpus of count vectors from the ``(page_id, text, ...)`` rows that qualify as documents.

    The terms are materialised so that the wikitext is converted only once.
    """
    return Corpus.of(store_table(document_terms(pages, lexicon), "terms"), ["page_id"])


@dataclass(frozen=True)
class SavedModel:
    """A topic model bundled with its training lexicon, which together are sufficient to score a page."""

    model: TopicModel
    lexicon: Lexicon

    def save(self, folder: str) -> None:
        """Write the topics, vocabulary, settings and lexicon to a new folder."""
        self.model.save(folder)
        self.lexicon.save(self.model.vocabulary.spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SavedModel":
        """Load the model and lexicon written by ``save``."""
        return cls(TopicModel.load(spark, folder), Lexicon.load(spark, folder))

    def publish(self, output: str) -> "SavedModel":
        """Commit this model as the latest version in ``output``."""
        with Output(self.model.vocabulary.spark, output).commit(full=True) as commit:
            self.save(commit.path("model"))
        return self

    def score_wikitext(self, pages: DataFrame) -> DataFrame:
        """Compute count vectors and topic mixtures for the documents in a batch or stream of pages."""
        return self.model.score(
            self.model.vocabulary.vectorise(document_terms(pages, self.lexicon))
        )


def train_on_pages(
    pages: DataFrame, output: str, lexicon: Lexicon, settings: TopicSettings
) -> SavedModel:
    """Fit a model on the wikitext in ``(page_id, text)`` rows and publish it to ``output``."""
    model = TopicModel.fit(
        build_page_corpus(pages.select("page_id", "text"), lexicon), settings
    )
    return SavedModel(model, lexicon).publish(output)


def warm_start_on_pages(pages: DataFrame, model_output: str, output: str) -> SavedModel:
    """Warm-start from a saved model on the vocabulary and wikitext of ``(page_id, text)`` and publish the result."""
    saved_model = load_model(pages.sparkSession, model_output)
    model = carry_over(
        saved_model.model,
        build_page_corpus(pages.select("page_id", "text"), saved_model.lexicon),
    )
    return SavedModel(model, saved_model.lexicon).publish(output)


def find_latest_model_folder(spark: SparkSession, output: str) -> str:
    """Return the path of the latest model committed to ``output`` by a batch or streaming training job."""
    if not (commit := Output(spark, output).newest()):
        raise FileNotFoundError(f"no finished model in {output}")
    return commit.path("model")


def load_model(spark: SparkSession, output: str) -> SavedModel:
    """Load the latest model from ``output``."""
    return SavedModel.load(spark, find_latest_model_folder(spark, output))


def score_pages(pages: DataFrame, model_output: str, output: str) -> DataFrame:
    """Score pages with a saved model, write their topic mixtures to the ``scores`` table and return it."""
    target = Output(pages.sparkSession, output)
    scored = load_model(target.spark, model_output).score_wikitext(pages)
    with target.commit(full=True) as commit:
        target.write(
            commit,
            "scores",
            scored.select("page_id", "n_known", "n_unknown", "mixture", "top_topic"),
        )
    return read_scores(target.spark, output)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``(page_id, n_known, n_unknown, mixture, top_topic)`` rows written by ``score_pages``."""
    return Output(spark, output).read("scores", _SCORE_SCHEMA)
