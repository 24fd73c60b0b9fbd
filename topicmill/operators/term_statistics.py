"""Word and term statistics for a corpus: stems, collocations and keywords."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    replace,
    rint,
    size,
    split,
    struct,
    when,
)

from topicmill.functions.expressions import with_pushdown_barrier
from topicmill.functions.stemming import stem
from topicmill.functions.words import words
from topicmill.operators.corpus import Corpus
from topicmill.operators.ranking import top_per_group
from topicmill.operators.vocabulary import (
    frequency_sort_order,
    compute_term_frequencies,
)
from topicmill.sources.storage import materialise


def explode_words_with_position(documents: DataFrame, key: str) -> DataFrame:
    """Return one row per word of the prose in ``text``, with its 1-based position as ``word_no``."""
    exploded = documents.select(
        key, posexplode(words(col("text"))).alias("word_no", "word")
    )
    return exploded.withColumn("word_no", col("word_no") + 1)


def _with_stem(word_counts: DataFrame) -> DataFrame:
    return word_counts.withColumn("stem", with_pushdown_barrier(stem(col("word"))))


def build_stem_dictionary(documents: DataFrame) -> DataFrame:
    """Return ``(word, stem, occurrences)`` for the prose in ``text``, stemming each distinct word once."""
    return build_stem_dictionary_from_tokens(documents, words(col("text")))


def build_stem_dictionary_from_tokens(
    documents: DataFrame, tokens: Column
) -> DataFrame:
    """Like ``build_stem_dictionary``, but take the words from the array column ``tokens``."""
    exploded = documents.select(explode(tokens).alias("word"))
    return _with_stem(exploded.groupBy("word").count()).selectExpr(
        "word", "stem", "count AS occurrences"
    )


def compare_stop_word_order(
    documents: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Find stop words kept (``leaks``) and content words dropped (``lost``) when filtering after stemming."""
    is_stop_word, is_stop_stem = (
        col(name).isin(sorted(stop_words)) for name in ("word", "stem")
    )
    effect = when(is_stop_word, "leaks").otherwise("lost")
    counts = compute_term_frequencies(
        documents.select(with_pushdown_barrier(words(col("text"))).alias("terms"))
    )
    affected = _with_stem(counts.toDF("word", "occurrences", "doc_freq")).filter(
        is_stop_word != is_stop_stem
    )
    return affected.select(
        "word", "stem", effect.alias("effect"), "occurrences", "doc_freq"
    )


def select_display_forms(
    dictionary: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return each term's most frequent surface form, breaking ties by word, with counts over all its forms."""
    forms = dictionary.filter(~col("stem").isin(sorted(stop_words)))
    return forms.groupBy(col("stem").alias("term")).agg(
        F.min(struct(-col("occurrences"), "word"))["word"].alias("display_word"),
        F.max("occurrences").alias("display_freq"),
        count("*").alias("n_forms"),
        F.sum("occurrences").alias("corpus_freq"),
    )


def top_terms(documents: DataFrame, by: Sequence[str], limit: int = 10) -> DataFrame:
    """Return each group's most frequent terms with ``term_rank``, ``corpus_freq`` and ``doc_freq``."""
    return top_per_group(
        compute_term_frequencies(documents, by),
        by,
        frequency_sort_order(),
        limit,
        "term_rank",
    )


def _escape_spaces(term: Column) -> Column:
    return replace(replace(term, lit("%"), lit("%25")), lit(" "), lit("%20"))


def _unescape_spaces(escaped: Column) -> Column:
    return replace(replace(escaped, lit("%20"), lit(" ")), lit("%25"), lit("%"))


def _count_bigrams(documents: DataFrame) -> DataFrame:
    """Return ``(first_term, second_term, pair_freq)`` for each distinct bigram.

    The grouping key is the string "first second": one string is smaller than two, in memory and in the shuffle.
    """
    n_bigrams = greatest(size("terms") - 1, lit(0))
    bigrams = arrays_zip(F.slice("terms", 1, n_bigrams), F.slice("terms", 2, n_bigrams))
    exploded = documents.select(inline(bigrams).alias("first_term", "second_term"))
    bigram_key = concat(_escape_spaces(col("first_term")), lit(" "), "second_term")
    counts = exploded.groupBy(bigram_key.alias("phrase")).agg(
        count("*").alias("pair_freq")
    )
    parts = split("phrase", " ", 2)
    return counts.select(
        _unescape_spaces(parts[0]).alias("first_term"),
        parts[1].alias("second_term"),
        "pair_freq",
    )


def _count_bigram_marginals(documents: DataFrame) -> DataFrame:
    """Count the bigrams that each ``term`` starts (``first_total``) and ends (``second_total``).

    Every term in a document except the last starts a bigram, and every term except the first ends one.
    """
    with_last_position = documents.withColumn("last_place", size("terms") - 1)
    exploded = with_last_position.select(
        "last_place", posexplode("terms").alias("place", "term")
    )
    return exploded.groupBy("term").agg(
        count_if(col("place") < col("last_place")).alias("first_total"),
        count_if(col("place") > 0).alias("second_total"),
    )


def find_collocations(documents: DataFrame, min_freq: int = 3) -> DataFrame:
    """Return bigrams with their ``lift``: observed frequency over the frequency expected under independence.

    Marginals are computed from the documents, so they include rare bigrams even though those are filtered early.
    Bigrams and marginals are materialised before the joins. That leaves plain shuffles on both sides, so
    adaptive query execution can split skewed partitions when one term appears in a large share of all bigrams.
    """
    documents = materialise(documents.select("terms"))
    marginals = materialise(_count_bigram_marginals(documents))

    bigrams = materialise(
        _count_bigrams(documents).filter(col("pair_freq") >= min_freq)
    )
    for term_col, total_col in (
        ("first_term", "first_total"),
        ("second_term", "second_total"),
    ):
        # Safe to prefilter: a bigram is never more frequent than either of its terms.
        frequent_terms = marginals.filter(col(total_col) >= min_freq)
        bigrams = bigrams.join(
            frequent_terms.select(col("term").alias(term_col), total_col), term_col
        )
    n_bigrams = marginals.agg(F.sum("first_total").cast("double")).scalar()
    lift = (
        col("pair_freq")
        * n_bigrams
        / (col("first_total").cast("double") * col("second_total"))
    )
    return bigrams.select("first_term", "second_term", "pair_freq", lift.alias("lift"))


def extract_keywords(corpus: Corpus, key: str, limit: int = 5) -> DataFrame:
    """Return each document's top vocabulary terms by tf-idf ``score``, breaking ties (at nine decimals) by term."""
    score = col("tf") * log((corpus.size + 1) / (col("doc_freq") + 1))
    scored = corpus.vocabulary.entries(corpus.vectors, key).withColumn("score", score)
    order = [rint(col("score") * 1e9).desc(), "term"]
    return top_per_group(scored, [key], order, limit, "keyword_rank").select(
        key, "keyword_rank", "term", "tf", "score"
    )
