"""Reports that train, evaluate and apply topic models on the articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, trunc, when

from topicmill.operators.corpus import Corpus
from topicmill.operators.documents import extract_words_and_terms
from topicmill.operators.revisions import utc_date
from topicmill.operators.term_statistics import (
    build_stem_dictionary_from_tokens,
    select_display_forms,
)
from topicmill.queries.inputs import build_article_corpus, articles, read_prose_lexicon
from topicmill.sources.storage import store_table
from topicmill.sources.tables import read_table
from topicmill.topics import browsing, evaluation, summaries
from topicmill.topics.labelled import predict_labels, fit_labelled_topics
from topicmill.topics.model import TopicModel
from topicmill.topics.neighbours import find_related_documents
from topicmill.topics.sampling import sample_minibatches
from topicmill.topics.semantic_space import compute_lsa_coordinates
from topicmill.topics.settings import FAST_LEARNING, TopicSettings

# Documents whose id is divisible by the given value are held out of training for evaluation.
TOPIC_HOLDOUT = 10
CLASSIFIER_HOLDOUT = 5


def _fit_and_score(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[TopicModel, DataFrame]:
    corpus = build_article_corpus(spark, data_dir, *extra_columns)
    model = TopicModel.fit(corpus, FAST_LEARNING)
    return model, model.score(corpus.vectors)


def minibatch_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten reproducible mini-batches of the size used in online training."""
    return sample_minibatches(
        read_table(spark, data_dir, "articles").filter("text IS NOT NULL"), "doc_id"
    )


def topics_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an online model with the default settings and return its full topic-term matrix."""
    return TopicModel.fit(
        build_article_corpus(spark, data_dir), TopicSettings()
    ).matrix.long_table()


def topics_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with expectation-maximisation and return each topic's top terms."""
    return TopicModel.fit(
        build_article_corpus(spark, data_dir), TopicSettings(optimizer="em")
    ).matrix.top_terms_table()


def document_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's topic mixture and dominant topic."""
    _, scored = _fit_and_score(spark, data_dir)
    return scored.select("doc_id", "n_known", "mixture", "top_topic")


def term_topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the most likely topic to each article-term pair, for colouring text by topic."""
    model, scored = _fit_and_score(spark, data_dir)
    return browsing.assign_terms_to_topics(model.matrix, scored, "doc_id")


def topic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's size, inter-topic distances and 2D coordinates, for a topic browser."""
    model, scored = _fit_and_score(spark, data_dir)
    return browsing.build_topic_map(model.matrix, scored)


def latent_semantic_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each article onto the top ten LSA components of the weighted document-term matrix."""
    return compute_lsa_coordinates(build_article_corpus(spark, data_dir), "doc_id")


def topic_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's five most representative articles and its top terms, for manual labelling."""
    model, scored = _fit_and_score(spark, data_dir, "title")
    top_documents = summaries.top_documents_per_topic(
        scored.select("doc_id", "title", "mixture"), "doc_id"
    )
    with_top_terms = top_documents.join(
        evaluation.summarize_top_terms(model.matrix), "topic"
    )
    return with_top_terms.select(
        "topic", "doc_rank", "doc_id", "title", "topic_share", "top_terms"
    )


def topic_readable_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top terms with the most frequent surface form of each stem, for readability."""
    texts = articles(spark, data_dir).select("doc_id", "text")
    documents = store_table(
        extract_words_and_terms(texts, read_prose_lexicon(spark, data_dir)), "words"
    )
    matrix = TopicModel.fit(
        Corpus.of(documents.drop("words"), ["doc_id"]), FAST_LEARNING
    ).matrix
    display_forms = select_display_forms(
        build_stem_dictionary_from_tokens(documents, col("words")), stop_words=()
    )
    # Safe to broadcast: the top terms table has ten rows per topic regardless of corpus size.
    top_terms = display_forms.join(broadcast(matrix.top_terms_table()), "term")
    return top_terms.select("topic", "term_rank", "term", "display_word", "weight")


def topic_subject_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dominant topics with editor-assigned subjects, to validate and label the topics.

    The subjects are not used in training.
    """
    _, scored = _fit_and_score(spark, data_dir, "subject")
    return summaries.label_agreement(scored, "subject")


def topic_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models with 5, 10 and 20 topics on held-out articles."""
    is_heldout = col("doc_id") % TOPIC_HOLDOUT == 0
    return evaluation.compare_topic_counts(
        build_article_corpus(spark, data_dir), is_heldout, FAST_LEARNING
    )


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's coherence from the co-occurrence of its top terms within articles."""
    corpus = build_article_corpus(spark, data_dir)
    return evaluation.coherence(TopicModel.fit(corpus, FAST_LEARNING).matrix, corpus)


def topic_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which topics are stable when the model is refitted with a different random seed."""
    return evaluation.evaluate_seed_stability(
        build_article_corpus(spark, data_dir), FAST_LEARNING
    )


def topic_monthly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean topic shares by article creation month (UTC), using one model for all months."""
    _, scored = _fit_and_score(spark, data_dir, "created_at")
    month_start = trunc(utc_date(col("created_at")), "month")
    with_month = scored.filter("created_at IS NOT NULL").withColumn(
        "month_start", month_start
    )
    return summaries.mean_topic_shares(with_month, ["month_start"])


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article's five nearest neighbours by topic mixture."""
    _, scored = _fit_and_score(spark, data_dir)
    return find_related_documents(scored, "doc_id")


def subject_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a subject for each unlabelled article, and for held-out articles to measure accuracy."""
    is_training = col("doc_id") % CLASSIFIER_HOLDOUT != 0
    predictions = predict_labels(
        build_article_corpus(spark, data_dir, "subject"),
        "doc_id",
        "subject",
        is_training,
    )
    doc_role = (
        when(isnull("subject"), "unlabelled").otherwise("heldout").alias("doc_role")
    )
    return predictions.select(
        "doc_id", doc_role, col("predicted").alias("predicted_subject"), "confidence"
    )


def subject_topics_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one named topic per subject, initialised from its labelled articles and refined on the full corpus."""
    corpus = build_article_corpus(spark, data_dir, "subject")
    return fit_labelled_topics(corpus, "subject").refined(corpus).table()


def subject_mixture_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each article's mixture over the fixed topics defined by the subject labels."""
    corpus = build_article_corpus(spark, data_dir, "subject")
    return fit_labelled_topics(corpus, "subject").infer_shares(corpus.vectors, "doc_id")
