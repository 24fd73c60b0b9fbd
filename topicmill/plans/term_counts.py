"""Maintain term counts incrementally from the edit feed.

Per-page terms are stored alongside the totals. A refresh converts only the changed pages, subtracts their
old counts from the totals and adds the new ones. Pages, totals and vocabulary are updated in a single commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from topicmill.operators.documents import page_terms
from topicmill.operators.revisions import (
    VERSION_COLUMNS,
    select_latest_edits,
    nullify_deleted_text,
)
from topicmill.operators.vocabulary import (
    FREQUENCY_SCHEMA,
    VOCABULARY_SCHEMA,
    VOCABULARY_SIZE,
    merge_frequencies,
    rank_terms,
    compute_term_frequencies,
)
from topicmill.sources.commits import KeyedTable, Output
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.storage import repartition_evenly

_PAGE_SCHEMA = "page_id bigint, edited_at timestamp, rev_id bigint, terms array<string>"


class TermCountStore:
    """A wiki's term counts and vocabulary, stored at ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        vocabulary_size: int = VOCABULARY_SIZE,
    ):
        self._output = Output(spark, output)
        self._pages = KeyedTable(self._output, "pages", "page_id", _PAGE_SCHEMA)
        self._totals = KeyedTable(self._output, "totals", "term", FREQUENCY_SCHEMA)
        self._lexicon = lexicon
        self._vocabulary_size = vocabulary_size

    def frequencies(self) -> DataFrame:
        """Return a snapshot of ``(term, corpus_freq, doc_freq)`` that is unaffected by a later refresh."""
        return self._totals.read()

    def vocabulary(self) -> DataFrame:
        """Return the current ranked vocabulary."""
        return self._output.read_latest("vocabulary", VOCABULARY_SCHEMA)

    def _with_terms(self, pages: DataFrame) -> DataFrame:
        return page_terms(
            pages.select("page_id", *VERSION_COLUMNS, "text"), self._lexicon
        )

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Rebuild the store from a full page snapshot."""
        with self._output.commit(full=True) as commit:
            pages = self._output.write(
                commit, self._pages.name, self._with_terms(snapshot)
            )
            totals = self._output.write(
                commit, self._totals.name, compute_term_frequencies(pages)
            )
            self._output.write(
                commit, "vocabulary", rank_terms(totals, self._vocabulary_size)
            )

    def refresh(self, edits: DataFrame) -> None:
        """Apply the edits that are newer than the stored pages. The refresh is idempotent."""
        pages = self._pages.read()
        totals = self._totals.read()
        latest_edits = select_latest_edits(
            nullify_deleted_text(edits), pages.drop("terms")
        )
        with self._output.commit(full=self._output.is_due_for_compaction()) as commit:
            upserted_pages = self._pages.upsert(
                commit, self._with_terms(repartition_evenly(latest_edits))
            )
            old_counts = compute_term_frequencies(
                pages.join(upserted_pages, "page_id", "left_semi")
            )
            negated_counts = old_counts.selectExpr(
                "term", "-corpus_freq AS corpus_freq", "-doc_freq AS doc_freq"
            )
            deltas = merge_frequencies(
                compute_term_frequencies(upserted_pages).unionByName(negated_counts)
            )

            changed_totals = self._totals.upsert(
                commit, _apply_changes(totals, deltas), delete=col("corpus_freq") == 0
            )
            merged_totals = totals.join(
                changed_totals, "term", "left_anti"
            ).unionByName(changed_totals.filter("corpus_freq > 0"))
            self._output.write(
                commit, "vocabulary", rank_terms(merged_totals, self._vocabulary_size)
            )


def _apply_changes(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated totals for only the terms with a non-zero delta."""
    nonzero_deltas = deltas.filter("corpus_freq != 0 OR doc_freq != 0")
    joined = nonzero_deltas.join(
        totals.toDF("term", "old_corpus_freq", "old_doc_freq"), "term", "left"
    ).fillna(0)
    return joined.selectExpr(
        "term",
        "old_corpus_freq + corpus_freq AS corpus_freq",
        "old_doc_freq + doc_freq AS doc_freq",
    )


def refresh_and_compare(store: TermCountStore, edits: DataFrame) -> DataFrame:
    """Refresh the store and return each term's counts and vocabulary id before and after the refresh."""
    snapshots_before = [
        store.frequencies().selectExpr("term", "corpus_freq AS freq_before"),
        store.vocabulary().selectExpr("term", "term_id AS term_id_before"),
    ]
    store.refresh(edits)
    combined = store.frequencies().selectExpr(
        "term", "corpus_freq AS freq_after", "doc_freq AS doc_freq_after"
    )
    for snapshot in (
        *snapshots_before,
        store.vocabulary().selectExpr("term", "term_id AS term_id_after"),
    ):
        combined = combined.unionByName(snapshot, allowMissingColumns=True)
    return combined.groupBy("term").agg(
        *(
            coalesce(F.max(name), lit(0)).alias(name)
            for name in ("freq_before", "freq_after", "doc_freq_after")
        ),
        *(F.max(name).alias(name) for name in ("term_id_before", "term_id_after")),
    )
