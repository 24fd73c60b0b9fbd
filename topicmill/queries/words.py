"""Reports on each article preprocessing step, from raw text to terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit, regexp_count, size

from topicmill.functions.words import NUMBER, normalise
from topicmill.operators import term_statistics
from topicmill.operators.documents import filter_stop_words, stem_prose
from topicmill.queries.inputs import read_article_terms, articles, read_prose_lexicon
from topicmill.sources.lexicon import read_stop_words
from topicmill.sources.tables import read_texts


def strip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each article, strip its numbers and count how many were removed."""
    text = col("text")
    return read_texts(spark, data_dir, "articles").select(
        "doc_id",
        normalise(text).alias("text"),
        regexp_count(text, lit(NUMBER)).alias("n_numbers"),
    )


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each article into one row per word, with its position."""
    return term_statistics.explode_words_with_position(
        articles(spark, data_dir), "doc_id"
    )


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word with its stem and occurrence count."""
    return term_statistics.build_stem_dictionary(articles(spark, data_dir))


def stemmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem each article, preserving word order and keeping stop words."""
    return stem_prose(articles(spark, data_dir).select("doc_id", "title", "text"))


def stop_word_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article on whitespace and return its tokens before and after stop-word removal."""
    return filter_stop_words(
        articles(spark, data_dir).select("doc_id", "text"),
        read_prose_lexicon(spark, data_dir),
    )


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's distinct terms in order of first occurrence, and its term count before deduplication."""
    return read_article_terms(spark, data_dir).select(
        "doc_id",
        array_distinct("terms").alias("terms"),
        size("terms").cast("bigint").alias("n_occurrences"),
    )


def stop_word_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop words missed and content words dropped when stemming precedes filtering, to tune the stop list."""
    return term_statistics.compare_stop_word_order(
        articles(spark, data_dir), read_stop_words(spark, data_dir)
    )


def stem_display_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a surface form for each term so that topics can be displayed as words rather than stems."""
    dictionary = term_statistics.build_stem_dictionary(articles(spark, data_dir))
    return term_statistics.select_display_forms(
        dictionary, read_stop_words(spark, data_dir)
    )


def term_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find term bigrams that occur at least three times, as phrase candidates."""
    return term_statistics.find_collocations(read_article_terms(spark, data_dir))
