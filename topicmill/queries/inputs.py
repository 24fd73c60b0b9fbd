"""Input readers shared across reports."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.corpus import Corpus
from topicmill.operators.documents import extract_terms
from topicmill.sources.lexicon import Lexicon, read_entities, read_stop_words
from topicmill.sources.storage import store_table
from topicmill.sources.tables import read_non_null_texts


def read_markup_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Read a lexicon with entities only, for reports that convert markup without counting terms."""
    return Lexicon(entities=read_entities(spark, data_dir))


def read_prose_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Read a lexicon with stop words only, for reports on plain text."""
    return Lexicon(stop_words=read_stop_words(spark, data_dir))


def wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot pages with non-null wikitext."""
    return read_non_null_texts(spark, data_dir, "page_snapshot")


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the articles with non-null text. Empty and duplicate articles are kept as regular documents."""
    return read_non_null_texts(spark, data_dir, "articles")


def read_article_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the articles and replace their text with the extracted ``terms``."""
    return extract_terms(articles(spark, data_dir), read_prose_lexicon(spark, data_dir))


def build_article_corpus(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> Corpus:
    """Build a corpus of article count vectors, keeping ``doc_id`` and ``extra_columns``.

    The terms are materialised so that the text is processed only once.
    """
    documents = read_article_terms(spark, data_dir).select(
        "doc_id", *extra_columns, "terms"
    )
    return Corpus.of(store_table(documents, "terms"), ["doc_id"])
