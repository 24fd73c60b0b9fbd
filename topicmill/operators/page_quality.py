"""Per-namespace metrics on text and pages lost during conversion. Pages have ``ns`` and ``text`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    size,
    when,
)

from topicmill.functions.markup import is_redirect
from topicmill.operators.documents import (
    convert_pages,
    is_document,
    split_terms,
    stem_pages,
)
from topicmill.sources.lexicon import Lexicon

_RESIDUAL_MARKUP = {
    "n_with_braces": ("{{", "}}", "{|", "|}"),
    "n_with_brackets": ("[[", "]]"),
    "n_with_comment_marks": ("<!--", "-->"),
}
_FILTER_OUTCOMES = ("no_text", "redirects", "marker_drops", "no_terms", "with_terms")


def measure_residual_markup(pages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count characters before and after conversion, and pages left empty or with residual markup."""
    converted = convert_pages(
        pages.withColumn("wikitext_length", length("text")), lexicon
    )
    text = col("text")
    residual_counts = [
        count_if(
            greatest(*(text.contains(delimiter) for delimiter in delimiters))
        ).alias(name)
        for name, delimiters in _RESIDUAL_MARKUP.items()
    ]
    return converted.groupBy("ns").agg(
        count("*").alias("n_pages"),
        F.sum("wikitext_length").alias("wikitext_chars"),
        F.sum(length(text)).alias("plain_chars"),
        count_if((col("wikitext_length") > 0) & (text == "")).alias("n_emptied"),
        *residual_counts,
    )


def count_filter_outcomes(pages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count pages by the first filter, if any, that excludes their terms from the corpus.

    ``n_marker_drops`` counts non-redirect pages that are dropped because they contain the redirect marker.
    """
    text = col("text")
    raw_outcome = when(text.isNull(), "no_text").when(is_redirect(text), "redirects")
    stemmed = stem_pages(pages.withColumn("fate", raw_outcome), lexicon)
    cleaned_outcome = coalesce("fate", when(~is_document(text), "marker_drops"))
    outcome = coalesce(
        "fate", when(size("terms") == 0, "no_terms").otherwise("with_terms")
    )
    classified = split_terms(stemmed.withColumn("fate", cleaned_outcome), lexicon)
    return classified.groupBy("ns").agg(
        count("*").alias("n_pages"),
        *(count_if(outcome == name).alias(f"n_{name}") for name in _FILTER_OUTCOMES),
    )
