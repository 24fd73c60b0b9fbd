"""A vectorised corpus for modelling, and corpus summary statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    try_divide,
)

from topicmill.operators.ranking import top_per_group
from topicmill.operators.vocabulary import (
    VOCABULARY_SIZE,
    Vocabulary,
    frequency_sort_order,
    rank_terms,
    compute_term_frequencies,
)
from topicmill.sources.storage import materialise

# Appended once to every document, so its doc_freq is the document count. Real terms are never empty.
_DOC_COUNT_SENTINEL = ""


@dataclass(frozen=True)
class Corpus:
    """Documents as count vectors (see ``Vocabulary.vectorise``), with their vocabulary and the document count.

    ``key`` lists the columns that identify a document, if any; they determine how work is partitioned.
    """

    vectors: DataFrame
    vocabulary: Vocabulary
    size: int
    key: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        key: Sequence[str],
        vocabulary_size: int = VOCABULARY_SIZE,
    ) -> "Corpus":
        """Fit a vocabulary and vectorise the documents. The input is read several times, so materialise it first."""
        vocabulary = Vocabulary.fit(documents, vocabulary_size)
        return cls(
            vocabulary.vectorise(documents), vocabulary, documents.count(), tuple(key)
        )


def _count_terms_and_documents(
    documents: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute term frequencies and ``corpus_size`` per group in a single pass over the documents."""
    with_sentinel = documents.withColumn(
        "terms", array_append("terms", _DOC_COUNT_SENTINEL)
    )
    counts = materialise(compute_term_frequencies(with_sentinel, by))
    is_sentinel = col("term") == _DOC_COUNT_SENTINEL
    return counts.filter(~is_sentinel), counts.filter(is_sentinel).select(
        *by, col("doc_freq").alias("corpus_size")
    )


def summarise(
    documents: DataFrame, by: Sequence[str] = (), vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute summary statistics for the corpus, or for each group using its own vocabulary.

    ``total_tokens`` is the number of non-zero entries in the count vectors and ``token_occurrences`` is their
    sum. Both are derived from the vocabulary's frequencies, so no vectors are built.
    """
    frequencies, sizes = _count_terms_and_documents(documents, by)
    if by:
        vocabulary = top_per_group(
            frequencies, by, frequency_sort_order(), vocabulary_size, "term_rank"
        )
    else:
        vocabulary = rank_terms(frequencies, vocabulary_size)
    term_stats = frequencies.select(*by, lit(1).alias("n_distinct_terms"))
    vocab_stats = vocabulary.select(
        *by,
        lit(1).alias("vocabulary_size"),
        col("doc_freq").alias("total_tokens"),
        col("corpus_freq").alias("token_occurrences"),
    )
    stats = sizes.unionByName(term_stats, allowMissingColumns=True).unionByName(
        vocab_stats, allowMissingColumns=True
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in stats.columns
        if name not in by
    ]
    return stats.groupBy(*by).agg(*totals)


def build_pruned_vocabulary(
    documents: DataFrame,
    min_doc_freq: int = 2,
    max_doc_fraction: float = 0.5,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Rank the terms that occur in at least ``min_doc_freq`` documents and at most ``max_doc_fraction`` of all."""
    frequencies, sizes = _count_terms_and_documents(documents, ())
    max_doc_freq = sizes.agg(F.max("corpus_size") * max_doc_fraction).scalar()
    return rank_terms(
        frequencies.filter(col("doc_freq").between(lit(min_doc_freq), max_doc_freq)),
        size,
    )


def coverage(documents: DataFrame, size_limits: Sequence[int]) -> DataFrame:
    """For each candidate vocabulary size, how much of the stored documents it keeps.

    Smaller vocabularies are prefixes of the largest, so one pass serves all: a document is empty under
    every limit up to its lowest term id.
    """
    vocabulary = Vocabulary.fit(documents, max(size_limits))
    min_term_id = coalesce(get("term_ids", 0), lit(max(size_limits)))
    totals = vocabulary.vectorise(documents).agg(
        F.sum(col("n_known") + col("n_unknown")).alias("occurrences"),
        array(*(count_if(min_term_id >= limit) for limit in size_limits)).alias(
            "n_empty"
        ),
    )

    def build_row(index: int, limit: int) -> Column:
        top_terms = vocabulary.rows.slice(0, limit)
        frequencies = top_terms["corpus_freq"].to_pylist()
        return struct(
            lit(limit).alias("size_limit"),
            lit(top_terms.num_rows).cast("bigint").alias("vocabulary_size"),
            lit(min(frequencies, default=None)).cast("bigint").alias("min_freq"),
            lit(sum(top_terms["doc_freq"].to_pylist()))
            .cast("bigint")
            .alias("total_tokens"),
            try_divide(lit(sum(frequencies)), "occurrences").alias("coverage"),
            col("n_empty")[index].alias("n_empty_documents"),
        )

    return totals.select(
        inline(
            array(*(build_row(index, limit) for index, limit in enumerate(size_limits)))
        )
    )
