"""Reports that relate topic models of wiki pages to the wiki's categories, redirects and edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from topicmill.functions.links import extract_category_names
from topicmill.operators.categories import build_subcorpora
from topicmill.operators.documents import document_terms
from topicmill.operators.redirects import resolve_redirects, propagate_to_redirects
from topicmill.plans.scoring import (
    warm_start_on_pages,
    build_page_corpus,
    train_on_pages,
)
from topicmill.queries.edits import page_snapshot_merge
from topicmill.queries.inputs import wiki_pages
from topicmill.sources.lexicon import read_lexicon
from topicmill.sources.storage import repartition_evenly, new_temp_path
from topicmill.sources.tables import flatten_revision, read_table
from topicmill.topics.carry_over import compare_topics
from topicmill.topics.model import TopicModel
from topicmill.topics.per_group import top_terms_per_group
from topicmill.topics.settings import FAST_LEARNING
from topicmill.topics.summaries import mean_topic_shares


def _fit_and_score(pages: DataFrame, data_dir: str) -> DataFrame:
    corpus = build_page_corpus(pages, read_lexicon(pages.sparkSession, data_dir))
    return TopicModel.fit(corpus, FAST_LEARNING).score(corpus.vectors)


def category_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average topic shares over each category's direct members, to compare learned topics with curated categories."""
    pages = wiki_pages(spark, data_dir).select(
        "page_id", extract_category_names(col("text")).alias("categories"), "text"
    )
    return mean_topic_shares(
        _fit_and_score(pages, data_dir).withColumn("category", explode("categories")),
        ["category"],
    )


def title_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic mixture for each page title. Redirects inherit the mixture of their final target."""
    pages = flatten_revision(read_table(spark, data_dir, "page_snapshot"))
    scored = _fit_and_score(
        wiki_pages(spark, data_dir).select("page_id", "text"), data_dir
    ).dropna(subset="mixture")
    with_redirects = propagate_to_redirects(
        scored.select("page_id", "mixture", "top_topic"), resolve_redirects(pages)
    )
    return pages.select("page_id", "title").join(with_redirects, "page_id")


def category_topic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model on all pages under each root category and return each topic's top terms."""
    pages = wiki_pages(spark, data_dir)
    documents = document_terms(
        pages.select("page_id", "text"), read_lexicon(spark, data_dir)
    )
    category_documents = documents.hint("merge").join(
        build_subcorpora(pages), "page_id"
    )
    return top_terms_per_group(
        category_documents, "root_category", "page_id", FAST_LEARNING
    )


def topic_model_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the snapshot, warm-start from it on the updated wiki and compare topic weights."""
    model_output = new_temp_path(spark, "models")
    baseline = train_on_pages(
        wiki_pages(spark, data_dir),
        model_output,
        read_lexicon(spark, data_dir),
        FAST_LEARNING,
    )
    updated = warm_start_on_pages(
        repartition_evenly(page_snapshot_merge(spark, data_dir)),
        model_output,
        model_output,
    )
    return compare_topics(baseline.model.matrix, updated.model.matrix)
