"""Column expression helpers shared by the text functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    btrim,
    explode,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    url_decode,
    when,
    zeroifnull,
)

ColumnRule = Callable[[Column], Column]

ASCII_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: ColumnRule) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    A column is an expression tree, so referencing it twice evaluates it twice, and chaining such
    transformations doubles the cost at each step. Binding it to a lambda variable avoids recomputation.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive column in ``select`` or ``withColumn`` so that downstream filters don't recompute it.

    Spark pushes a filter below a projection by inlining the projected expression into the predicate.
    It cannot do so with the output of a generator, and this one generates exactly one row.
    """
    return explode(array(value))


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a typed array or map literal. ``F.lit`` makes one JVM call per element and leaves empty arrays untyped."""
    return from_json(lit(json.dumps(value)), data_type)


def unchanged(value: Column) -> Column:
    """Return the column unchanged (the identity transformation)."""
    return value


def apply_regex_replacements(text: Column, *replacements: tuple[str, str]) -> Column:
    """Apply ``(pattern, replacement)`` pairs in order, each to the result of the previous one."""
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all matches of ``pattern``, or of one of its capture groups, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def count_elements(values: Column) -> Column:
    """Count the occurrences of each distinct array element, returning ``array<struct<value, count>>``."""

    def run_length_encode(sorted_values: Column) -> Column:
        boundaries = transform(
            sorted_values,
            lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i + 1),
        )

        def encode_run(run_ends: Column, end: Column, i: Column) -> Column:
            return struct(
                sorted_values[end - 1].alias("value"),
                (end - zeroifnull(get(run_ends, i - 1))).alias("count"),
            )

        return let(
            array_compact(boundaries),
            lambda run_ends: transform(
                run_ends, lambda end, i: encode_run(run_ends, end, i)
            ),
        )

    return let(sort_array(values), run_length_encode)


def trim_whitespace(text: Column) -> Column:
    """Trim ASCII whitespace, preserving non-breaking and other Unicode spaces."""
    return btrim(text, lit(ASCII_SPACE))


def null_if_empty(text: Column) -> Column:
    """Convert an empty string to null, evaluating ``text`` only once."""
    return get(array_remove(array(text), ""), 0)


def percent_decode(uri: Column) -> Column:
    """Decode a percent-encoded URI path without converting plus signs to spaces."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
