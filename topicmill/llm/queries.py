"""Queries that run each operator on its full table with production settings. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from topicmill.llm import (
    cross_entropy,
    mixing,
    packing,
    pseudonyms,
    quality_rules,
    simhash,
    warc,
)
from topicmill.llm.main_text import Extractor
from topicmill.llm.quality_classifier import QualityModel
from topicmill.llm.skew import broadcast_if_small
from topicmill.llm.vector_search import VectorIndex
from topicmill.sources.storage import repartition_if_skewed, new_temp_path
from topicmill.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
QUERY_STRIDE, N_NEIGHBOURS = 20, 20
SIMHASH_SETTINGS = simhash.SimHashSettings(shingle_words=3, max_distance=2)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_ID = 2

# Spark redacts configs with "secret" in their names. The fallback key is public, so use it only for testing.
KEY_SETTING = "spark.topicmill.pseudonyms.secret"
TRIAL_KEY = "public trial key"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_skewed(_read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the classifier on 75% of the quality labels, holding out the rest for evaluation."""
    labels = _read_table(documents.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return QualityModel.fit(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the session config, falling back to ``TRIAL_KEY``."""
    return spark.conf.get(KEY_SETTING, TRIAL_KEY)


def plan_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    return mixing.mix_sources(
        documents, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def encode_chunks(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents as chunks of token ids. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenise_into_pieces(
        documents, tokenizer_file, SEQUENCE_LENGTH, END_ID
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(_read_documents(spark, data_dir)).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its prediction, and whether its label was held out from training."""
    documents = _read_documents(spark, data_dir)
    scored = fit_quality_model(documents, data_dir).classify(
        documents, QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = _read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return VectorIndex.build(vectors).search(query_vectors, N_NEIGHBOURS).neighbours


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = encode_chunks(_read_documents(spark, data_dir))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, along with a report of the replacements."""
    return pseudonyms.build_pseudonym_report(
        _read_documents(spark, data_dir), get_pseudonym_key(spark)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), SIMHASH_SETTINGS
    )


# DuckDB reference query that independently computes the expected output of ``archived_pages``.
PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, if(payload_bytes >= 1000, nullif(max(page_id) OVER copies, page_id), NULL) AS refers_to
    FROM payloads
    WINDOW copies AS (PARTITION BY payload_digest)
)
SELECT
    page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, NULL::VARCHAR AS problem
FROM linked
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read back and return each page's record."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(_read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source thresholds."""
    return quality_rules.evaluate_documents(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy under a model of those labelled good minus that under a full-corpus model."""
    good_labels = (
        _read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id", "quality")
        .distinct()
    )
    good_labels = broadcast_if_small(good_labels, good_labels.count())
    documents = (
        _read_documents(spark, data_dir)
        .select("doc_id", "text")
        .join(good_labels, "doc_id", "left")
    )
    return cross_entropy.cross_entropy_difference(documents, col("quality") == 1)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = _read_table(spark, data_dir, "pages")
    return Extractor.fit(pages).extract(repartition_if_skewed(pages))
