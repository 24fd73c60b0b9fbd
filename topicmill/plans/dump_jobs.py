"""Jobs over XML page dumps, from ingestion to the topic report. ``dump_path`` is a file, directory or glob.

Each job parses and cleans the dump in one pass without a shuffle, and quarantines invalid records instead
of failing on them. Downstream steps read the stored documents.
"""

import json
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from topicmill.operators.corpus import Corpus, summarise
from topicmill.operators.documents import (
    document_terms,
    is_document,
    split_terms,
    stem_pages,
)
from topicmill.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    VOCABULARY_SIZE,
    Vocabulary,
    vector_entries,
)
from topicmill.plans.scoring import SavedModel
from topicmill.sources import storage
from topicmill.sources.commits import Commit, Output
from topicmill.sources.dumps import parse_records, read_records
from topicmill.sources.lexicon import Lexicon
from topicmill.topics.matrix import TOP_TERMS
from topicmill.topics.model import TopicModel
from topicmill.topics.sampling import batch_fraction
from topicmill.topics.settings import TopicSettings

_RECORD_SCHEMA = (
    "file_name string, block_start bigint, page_id bigint, ns int, title string, text string, "
    "problem string, record string"
)
_VECTOR_SCHEMA = (
    StructType()
    .add("page_id", "long")
    .add("title", "string")
    .add("features", VectorUDT())
)


def store_records(commit: Commit, records: DataFrame) -> None:
    """Write valid records to ``records/status=accepted`` and invalid ones to ``records/status=quarantined``."""
    status = when(isnull("problem"), "accepted").otherwise("quarantined")
    records.withColumn("status", status).write.partitionBy("status").parquet(
        commit.path("records")
    )


def clean_records(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Parse raw records and stem their text, keeping only documents and invalid records."""
    stemmed = stem_pages(parse_records(records), lexicon)
    return stemmed.filter(isnotnull("problem") | is_document(col("text")))


def _read_accepted_records(
    output: Output, commits: list[Commit] | None = None
) -> DataFrame:
    return (
        output.read("records", _RECORD_SCHEMA, commits)
        .filter("problem IS NULL")
        .drop("problem", "record")
    )


def read_pages(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the pages or documents written by a dump job as ``(file_name, page_id, ns, title, text)``."""
    return _read_accepted_records(Output(spark, output_path)).drop("block_start")


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the records quarantined by a dump job as ``(file_name, block_start, reason, record)``."""
    quarantined = (
        Output(spark, output_path)
        .read("records", _RECORD_SCHEMA)
        .filter("problem IS NOT NULL")
    )
    return quarantined.selectExpr(
        "file_name", "block_start", "problem AS reason", "record"
    )


def ingest(spark: SparkSession, dump_path: str, output_path: str) -> DataFrame:
    """Write the dump's valid pages with their raw wikitext to a table, and return it."""
    with Output(spark, output_path).commit(full=True) as commit:
        store_records(commit, parse_records(read_records(spark, dump_path)))
    return read_pages(spark, output_path)


def clean_documents(
    spark: SparkSession, dump_path: str, output_path: str, lexicon: Lexicon
) -> DataFrame:
    """Write and return the dump's stemmed pages, excluding redirects and pages without text."""
    with Output(spark, output_path).commit(full=True) as commit:
        store_records(commit, clean_records(read_records(spark, dump_path), lexicon))
    return read_pages(spark, output_path)


def summarise_corpus(
    spark: SparkSession,
    dump_path: str,
    lexicon: Lexicon,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return one row with the counts from ``summarise`` and the ``minibatch_fraction`` that training would use."""
    documents = document_terms(parse_records(read_records(spark, dump_path)), lexicon)
    summary = summarise(documents, vocabulary_size=vocabulary_size).drop(
        "n_distinct_terms"
    )
    return summary.withColumn("minibatch_fraction", batch_fraction(col("corpus_size")))


def _store_corpus(
    output: Output,
    commit: Commit,
    dump_path: str,
    lexicon: Lexicon,
    vocabulary_size: int,
) -> Corpus:
    store_records(commit, clean_records(read_records(output.spark, dump_path), lexicon))
    accepted_records = _read_accepted_records(output, [commit])
    documents = split_terms(accepted_records, lexicon)
    vocabulary = Vocabulary.fit(documents, vocabulary_size)
    return Corpus(vocabulary.vectorise(documents), vocabulary, accepted_records.count())


def _get_corpus_stats(corpus: Corpus) -> dict[str, int]:
    vocabulary = corpus.vocabulary
    return {
        "corpus_size": corpus.size,
        "vocabulary_size": len(vocabulary),
        "total_tokens": vocabulary.total_tokens,
    }


def count_vectors(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    lexicon: Lexicon,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Store the tables ``vocabulary`` and ``vectors``, the lexicon and ``summary.json``; return the vectors."""
    target = Output(spark, output_path)
    with target.commit(full=True) as commit:
        corpus = _store_corpus(target, commit, dump_path, lexicon, vocabulary_size)
        target.write(commit, "vocabulary", corpus.vocabulary.table().coalesce(1))
        storage.write_text(
            spark, commit.path("summary.json"), json.dumps(_get_corpus_stats(corpus))
        )
        lexicon.save(spark, commit.folder)
        target.write(commit, "vectors", corpus.vectors.select(_VECTOR_SCHEMA.names))
    return read_vectors(spark, output_path)


def read_vectors(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the vectors written by ``count_vectors`` as ``(page_id, title, term_ids, term_counts)``."""
    return (
        Output(spark, output_path)
        .read("vectors", _VECTOR_SCHEMA)
        .select("page_id", "title", *vector_entries())
    )


@dataclass(frozen=True)
class TopicReport:
    """A fitted model with the ``corpus_size``, ``vocabulary_size`` and ``total_tokens`` of its corpus."""

    model: TopicModel
    counts: dict[str, int]
    top_terms: int

    def table(self) -> DataFrame:
        """Return ``(topic, term_rank, term_id, term, weight)`` with the corpus statistics on every row."""
        count_cols = [
            lit(count).cast("bigint").alias(name) for name, count in self.counts.items()
        ]
        return self.model.matrix.top_terms_table(self.top_terms).select(
            "*", *count_cols
        )

    def text(self) -> str:
        """Format the report as text: terms and weights for each topic, followed by the corpus statistics."""
        lines = []
        for topic, rows in groupby(
            self.model.matrix.top_terms(self.top_terms).to_pylist(),
            lambda row: row["topic"],
        ):
            lines += [
                f"Topic {topic}:",
                *(f"{row['term']} {row['weight']}" for row in rows),
                "",
            ]
        lines += [
            f"Training Corpus Size : {self.counts['corpus_size']}",
            f"Vocabulary Size : {self.counts['vocabulary_size']}",
            f"Total Tokens: {self.counts['total_tokens']}",
        ]
        return "\n".join(lines) + "\n"


def _fit_and_report(
    corpus: Corpus, commit: Commit, settings: TopicSettings, top_terms: int
) -> TopicReport:
    report = TopicReport(
        TopicModel.fit(corpus, settings), _get_corpus_stats(corpus), top_terms
    )
    storage.write_text(
        corpus.vocabulary.spark, commit.path("report.txt"), report.text()
    )
    return report


def topic_report(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    lexicon: Lexicon,
    settings: TopicSettings = TopicSettings(),
    vocabulary_size: int = VOCABULARY_SIZE,
    top_terms: int = TOP_TERMS,
    save_model: bool = False,
) -> TopicReport:
    """Run the main job: fit a topic model on a dump, write ``report.txt`` and optionally save the ``model``."""
    target = Output(spark, output_path)
    with target.commit(full=True) as commit:
        corpus = _store_corpus(target, commit, dump_path, lexicon, vocabulary_size)
        report = _fit_and_report(corpus, commit, settings, top_terms)
        if save_model:
            SavedModel(report.model, lexicon).save(commit.path("model"))
    return report


def fit_stored_vectors(
    spark: SparkSession,
    vectors_path: str,
    output_path: str,
    settings: TopicSettings = TopicSettings(),
    top_terms: int = TOP_TERMS,
) -> TopicReport:
    """Fit topics on the output of ``count_vectors``, without the dump; write ``report.txt`` and the ``model``."""
    source = Output(spark, vectors_path)
    if not (latest_commit := source.newest()):
        raise FileNotFoundError(f"no finished count vectors in {vectors_path}")
    vocabulary = Vocabulary.from_table(
        source.read("vocabulary", VOCABULARY_SCHEMA, [latest_commit])
    )
    corpus_size = json.loads(
        storage.read_text(spark, latest_commit.path("summary.json"))
    )["corpus_size"]
    corpus = Corpus(
        source.read("vectors", _VECTOR_SCHEMA, [latest_commit]), vocabulary, corpus_size
    )
    with Output(spark, output_path).commit(full=True) as commit:
        report = _fit_and_report(corpus, commit, settings, top_terms)
        SavedModel(report.model, Lexicon.load(spark, latest_commit.folder)).save(
            commit.path("model")
        )
    return report
