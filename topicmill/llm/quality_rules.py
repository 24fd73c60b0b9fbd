"""Quality rules with adaptive thresholds per language and source, using only DataFrame operations.

German has longer words than English, and a programming forum has more symbols than a newspaper, so no fixed cutoff
suits them all. Each signal is sketched per language and source, and a document fails if any signal falls outside
its group's interquartile range (IQR) fences. Unlike percentile cutoffs, these drop nothing from a clean group.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from topicmill.functions.expressions import ColumnRule, let, trim_whitespace
from topicmill.llm import quantile_sketch
from topicmill.llm.columns import document_key, text_or_empty, words
from topicmill.sources.storage import store_table

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A quality signal defined as the ratio of two count columns.

    ``least_spread`` is a floor on the IQR, which can collapse when, for example, most texts contain no symbols.
    Only ``two_sided`` signals have a lower bound as well as an upper bound.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False


QUALITY_SIGNALS = (
    QualitySignal("mean_word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualitySignal("symbol_share", "n_symbols", "word_chars", 0.01),
    QualitySignal("capital_share", "n_capitals", "word_chars", 0.05),
    QualitySignal("dup_line_share", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeat_word_share", "n_repeat_words", "n_words", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the global base rules and the adaptive outlier fences.

    Fences lie ``fence_width`` times the IQR below Q1 and above Q3. A (language, source) group with fewer than
    ``min_group_size`` documents falls back to the merged sketches for its language, or to those for the whole
    corpus if the language also has too few documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence_width: float = 3.0
    min_group_size: int = 50
    signals: tuple[QualitySignal, ...] = QUALITY_SIGNALS


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _filter_duplicates_by_key(values: Column, key: ColumnRule) -> Column:
    """Return the elements with a duplicate ``key``. The key must be a sort prefix so that duplicates are adjacent."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                *(key(get(ordered, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(values), keep_duplicates)


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Integers sort much faster than strings, so candidates are first found using each trigram's hash packed with
    its position. Only those candidates are then compared as strings.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [tokens[pos], tokens[pos + 1], tokens[pos + 2]]

    def to_trigram_struct(pos: Column) -> Column:
        return struct(concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at"))

    positions = sequence(lit(0), size(tokens) - 3)
    hashed = transform(
        positions, lambda pos: shiftleft(xxhash64(*get_trigram(pos)), 32) + pos
    )
    candidates = transform(
        _filter_duplicates_by_key(hashed, lambda n: shiftright(n, 32)),
        lambda n: pmod(n, 1 << 32).cast("int"),
    )
    starts = _filter_duplicates_by_key(
        transform(candidates, to_trigram_struct), lambda x: x["words"]
    )["at"]
    covered = array_distinct(
        flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
    )
    return when(size(tokens) > 3, size(covered)).otherwise(0)


def compute_document_metrics(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's ``key``, ``lang``, ``source``, the counts used by the signals, and ``base_failed``."""
    text = col("text")
    texts = documents.select(
        document_key("lang", "source", "text"), "lang", "source", text_or_empty()
    )
    lines = F.filter(split(text, "\n"), lambda line: trim_whitespace(line) != "")
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters(text, SYMBOL_PATTERN),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(col("words")),
    }
    tokenised = texts.withColumns({"words": words(text), "lines": lines})
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    metrics = tokenised.select("key", "lang", "source", *columns)
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )


def _signal_values(rules: QualityRules) -> Column:
    return array(*(try_divide(signal.count, signal.per) for signal in rules.signals))


def _group_key(depth: int) -> Column:
    """Build a null-safe group key: depth 2 is language and source, 1 is language, and 0 is the whole corpus."""
    fields = (
        when(lit(depth > i), col(name)).alias(name)
        for i, name in enumerate(("lang", "source"))
    )
    return struct(lit(depth).alias("depth"), *fields)


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build quantile sketches per ``lang``, ``source`` and ``signal`` from documents that pass the base rules.

    Sketches from separate batches can be unioned to form a sketch of the combined data.
    """
    values = metrics.filter("NOT base_failed").select(
        "lang", "source", posexplode(_signal_values(rules))
    )
    keys = ["lang", "source", "signal"]
    return quantile_sketch.sketch(values.toDF(*keys, "value"), keys, "value")


def fences(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute ``fences`` per ``lang`` and ``source``: each signal's ``name``, ``low`` and ``high``, in signal order."""
    scopes = explode(array(*map(_group_key, range(3))))
    merged = quantile_sketch.merge(
        sketches.withColumn("scope", scopes), ["scope", "signal"]
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged, ["scope", "signal"], {"lower": 0.25, "upper": 0.75}
    )

    def get_signal_attr(name: str) -> Column:
        return get(
            array(*(lit(getattr(signal, name)) for signal in rules.signals)), "signal"
        )

    margin = rules.fence_width * greatest(
        col("upper") - col("lower"), get_signal_attr("least_spread")
    )
    low = when(get_signal_attr("two_sided"), col("lower") - margin)
    high = col("upper") + margin
    fence = struct(
        "signal",
        get_signal_attr("name").alias("name"),
        low.alias("low"),
        high.alias("high"),
    )
    eligible = quartiles.filter(
        (col("n_values") >= rules.min_group_size) | (col("scope.depth") == 0)
    )
    by_scope = store_table(
        eligible.groupBy("scope").agg(sort_array(collect_list(fence)).alias("fences")),
        "fences",
    )
    candidates = (
        sketches.select("lang", "source")
        .distinct()
        .withColumn("scope", scopes)
        .join(by_scope, "scope")
    )
    return candidates.groupBy("lang", "source").agg(
        max_by("fences", "scope.depth").alias("fences")
    )


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = store_table(compute_document_metrics(documents, rules), "signals")
    bounds = fences(store_table(sketch_signals(metrics, rules), "sketches"), rules)
    # Materialise so Spark knows the size: it broadcasts a small table and otherwise splits skewed join partitions.
    bounds = store_table(
        bounds.select(_group_key(2).alias("scope"), "fences"), "limits"
    )

    def flag_outlier(value: Column, fence: Column) -> Column:
        return when((value > fence["high"]) | (value < fence["low"]), fence["name"])

    outliers = coalesce(
        array_compact(zip_with(_signal_values(rules), "fences", flag_outlier)), array()
    )
    flagged = (
        metrics.withColumn("scope", _group_key(2))
        .join(bounds, "scope", "left")
        .withColumn("outliers", outliers)
    )
    return flagged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the rules on ``documents`` (``doc_id``, ``lang``, ``source``, ``text``), scanning the texts once.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words``, ``base_failed``, ``kept`` and ``outliers`` (signals outside their fences).

    Null text is treated as empty and fails the base rules. Texts are never truncated. A null language or source
    forms its own group. Values exactly on a fence pass. Duplicate rows are each counted and returned, and null ids
    are passed through. Empty input produces empty output. Other columns are ignored.
    """
    return _apply_quality_rules(documents, rules).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, preserving all columns."""
    keyed = documents.select(
        document_key("lang", "source", "text"), struct("*").alias("document")
    )
    return keyed.join(
        _apply_quality_rules(documents, rules).filter("kept"), "key", "left_semi"
    ).select("document.*")
