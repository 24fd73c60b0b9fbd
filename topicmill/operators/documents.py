"""Convert pages and prose to plain text, stems and terms, all without a shuffle.

A *stem* is a stemmed word, and a *term* is a stem that is not a stop word. Stop words are removed after stemming,
so "this was the cat" yields ``thi``, ``wa`` and ``cat``. Every transformation also supports streaming DataFrames.

The column expressions are large and slow to construct, so they are cached per word list. They all read a
column named ``text``.
"""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.ml import Pipeline
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, lit, lower, split, when

from topicmill.functions.expressions import ColumnRule, with_pushdown_barrier
from topicmill.functions.plain_text import (
    MARKUP_RULES,
    blocks_to_flat_text,
    blocks_to_text,
)
from topicmill.functions.stemming import stem
from topicmill.functions.words import (
    spaced_words,
    split_at_spaces,
    remove_stop_words,
    words,
)
from topicmill.sources.lexicon import Lexicon

# The stemmed form of the redirect placeholder.
REDIRECT_MARKER = "wtredirect"


@lru_cache(maxsize=32)
def _rule_expr(rule: ColumnRule) -> Column:
    return rule(col("text"))


@lru_cache(maxsize=8)
def _plain_text_expr(
    entities: frozenset[tuple[str, str]], wrap_column: int | None
) -> Column:
    return blocks_to_text(col("text"), dict(entities), wrap_column)


@lru_cache(maxsize=8)
def _prose_expr(entities: frozenset[tuple[str, str]]) -> Column:
    return blocks_to_flat_text(col("text"), dict(entities))


@lru_cache(maxsize=8)
def _terms_expr(stop_words: frozenset[str]) -> Column:
    return remove_stop_words(split(coalesce("text", lit("")), " "), stop_words | {""})


def apply_rules(df: DataFrame, rules: Iterable[ColumnRule]) -> DataFrame:
    """Apply each rule to ``text`` in order.

    Each rule is a separate projection. Spark collapses them later, but analyses them one at a time; as a
    single expression they would come close to its limit on nested lambdas.
    """
    for rule in rules:
        df = df.withColumn("text", _rule_expr(rule))
    return df


def convert_pages(
    pages: DataFrame, lexicon: Lexicon, wrap_column: int | None = None
) -> DataFrame:
    """Convert the wikitext in ``text`` to readable plain text."""
    blocks = apply_rules(pages, MARKUP_RULES)
    return blocks.withColumn(
        "text", with_pushdown_barrier(_plain_text_expr(lexicon.entities, wrap_column))
    )


def stem_prose(documents: DataFrame) -> DataFrame:
    """Replace the prose in ``text`` with its stems, joined by single spaces."""
    return apply_rules(documents, [spaced_words]).withColumn(
        "text", with_pushdown_barrier(_rule_expr(stem))
    )


def stem_pages(pages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the wikitext in ``text`` with the stems of its plain text, joined by single spaces."""
    return stem_prose(
        apply_rules(pages, MARKUP_RULES).withColumn(
            "text", _prose_expr(lexicon.entities)
        )
    )


def is_document(stems: Column) -> Column:
    """Check whether a stemmed page belongs in the corpus: its text is non-null and has no redirect marker."""
    return stems.isNotNull() & ~stems.contains(REDIRECT_MARKER)


def clean_pages(pages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Stem the pages, dropping redirects and pages with null text. Pages without words are kept with empty text."""
    return stem_pages(pages, lexicon).filter(is_document(col("text")))


def split_terms(stemmed: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the stems in ``text`` with a ``terms`` array, which is empty for null text."""
    return stemmed.withColumn(
        "terms", with_pushdown_barrier(_terms_expr(lexicon.stop_words))
    ).drop("text")


def extract_terms(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the prose in ``text`` with its ``terms``."""
    return split_terms(stem_prose(documents), lexicon)


def extract_words_and_terms(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Like ``extract_terms``, but also add the unstemmed ``words``. The text is tokenised once for both."""
    tokenised = documents.withColumn(
        "text", with_pushdown_barrier(_rule_expr(spaced_words))
    )
    stemmed = tokenised.withColumn("words", _rule_expr(split_at_spaces)).withColumn(
        "text", with_pushdown_barrier(_rule_expr(stem))
    )
    return split_terms(stemmed, lexicon)


def extract_content_terms(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Like ``extract_terms``, but remove stop words before stemming so that none remain in stemmed form."""
    content_words = remove_stop_words(words(col("text")), lexicon.stop_words)
    return split_terms(
        documents.withColumn("text", stem(array_join(content_words, " "))), Lexicon()
    )


def document_terms(pages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace each page's wikitext with ``terms``, dropping redirects and pages with null text."""
    return split_terms(clean_pages(pages, lexicon), lexicon)


def page_terms(pages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace each page's wikitext with ``terms``, which is empty for redirects and pages with null text."""
    stems = col("text")
    return split_terms(
        stem_pages(pages, lexicon).withColumn("text", when(is_document(stems), stems)),
        lexicon,
    )


def filter_stop_words(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with ``words`` (lower-cased, split on whitespace) and ``filtered`` (stop words removed)."""
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", toLowercase=False)
    remover = StopWordsRemover(
        inputCol="words",
        outputCol="filtered",
        stopWords=sorted(lexicon.stop_words),
        caseSensitive=True,
    )
    lowercased = documents.withColumn("text", lower(coalesce("text", lit(""))))
    return (
        Pipeline(stages=[tokenizer, remover])
        .fit(lowercased)
        .transform(lowercased)
        .drop("text")
    )
