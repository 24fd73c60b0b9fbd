"""Reports on term counts, vocabularies and count vectors, with statistics for choosing a vocabulary size."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from topicmill.operators import corpus, sketches, vocabulary
from topicmill.operators.documents import extract_content_terms, extract_terms
from topicmill.operators.ordering import add_sequential_ids
from topicmill.operators.term_statistics import extract_keywords
from topicmill.plans.saved_vocabulary import load_vocabulary, save_vocabulary
from topicmill.queries.inputs import (
    build_article_corpus,
    read_article_terms,
    articles,
    read_prose_lexicon,
)
from topicmill.sources.storage import store_table, new_temp_path
from topicmill.sources.tables import read_non_null_texts, read_table

# The saved vocabulary is fitted on articles created before this timestamp; all others are vectorised with it.
VOCABULARY_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
CANDIDATE_SIZES = (1000, 5000, 10_000, 20_000, 50_000, 100_000)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's corpus frequency and document frequency."""
    return vocabulary.compute_term_frequencies(read_article_terms(spark, data_dir))


def vocabulary_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of the 20,000 most frequent terms, with ids assigned by rank."""
    return vocabulary.rank_terms(term_frequencies(spark, data_dir))


def vocabulary_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary with stop words removed before stemming and very rare or very common terms pruned."""
    return corpus.build_pruned_vocabulary(
        extract_content_terms(
            articles(spark, data_dir), read_prose_lexicon(spark, data_dir)
        )
    )


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document-term matrix over the vocabulary, with one row per non-zero entry."""
    article_corpus = build_article_corpus(spark, data_dir)
    return article_corpus.vocabulary.entries(article_corpus.vectors, "doc_id").select(
        "doc_id", "term_id", "term", "tf"
    )


def saved_vocabulary_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorise newer articles with a saved vocabulary fitted on older ones, and count out-of-vocabulary terms."""
    documents = read_article_terms(spark, data_dir)
    output = new_temp_path(spark, "vocabulary")
    is_before_cutoff = (col("created_at") < VOCABULARY_CUTOFF) & isnotnull("created_at")
    save_vocabulary(documents.filter(is_before_cutoff), output)
    vectors = load_vocabulary(spark, output).vectorise(
        documents.filter(~is_before_cutoff)
    )
    return vectors.select("doc_id", "term_ids", "term_counts", "n_unknown")


def dense_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based sequential ids in ``doc_id`` order, to map matrix rows back to source documents."""
    documents = (
        read_table(spark, data_dir, "articles")
        .filter("text IS NOT NULL")
        .select("doc_id", "title")
    )
    return add_sequential_ids(documents, "doc_id", "doc_no").select(
        "doc_id", "doc_no", "title"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the corpus each candidate vocabulary size keeps."""
    return corpus.coverage(
        store_table(read_article_terms(spark, data_dir).select("terms"), "terms"),
        CANDIDATE_SIZES,
    )


def corpus_summary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise corpus and vocabulary size by language for the ``documents`` table."""
    documents = read_non_null_texts(spark, data_dir, "documents")
    return corpus.summarise(
        extract_terms(documents, read_prose_lexicon(spark, data_dir)), by=["lang"]
    )


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's five most distinctive vocabulary terms as keywords."""
    return extract_keywords(build_article_corpus(spark, data_dir), "doc_id")


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count per subject and for the whole corpus."""
    return sketches.estimate_distinct_terms(
        read_article_terms(spark, data_dir), "subject"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms account for at least 0.1% of all occurrences, as additional stop-word candidates."""
    return sketches.estimate_frequent_terms(read_article_terms(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate article length quantiles per subject, to detect unusually short or long articles."""
    return sketches.estimate_length_quantiles(
        read_article_terms(spark, data_dir), "subject"
    )
