"""Parsing of arbitrarily nested bracketed spans, which a regular expression cannot match.

Each closing bracket matches the nearest unclosed opening bracket; unmatched brackets are treated as plain text.
Matching needs no stack: after sorting by depth and position, each opening bracket is directly followed by its
closing bracket. Even a page that contains only brackets therefore costs no more than a sort.

Text is represented as an array of segments, each consisting of a bracket and the text up to the next bracket.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    concat,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    substr,
    transform,
    when,
)

from topicmill.functions.expressions import ColumnRule, let, extract_matches


def _pieces(text: Column, opener: str, closer: str) -> Column:
    """Split the text before every bracket. Prepend a closing bracket so the first segment also starts with one."""
    bracket_pattern = f"{re.escape(opener)}|{re.escape(closer)}"
    text_pattern = f"[^{re.escape(opener[0] + closer[0])}]+|(?!{bracket_pattern})."
    return extract_matches(
        concat(lit(closer), text), f"(?:{bracket_pattern})(?:{text_pattern})*+"
    )


def _pairs(
    segments: Column, opener: str, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the ``(opener, closer)`` positions of the matching bracket pairs that satisfy ``predicate``."""

    def is_opener(pos: Column) -> Column:
        return segments[pos].startswith(opener)

    def make_sort_key(depth: Column, pos: Column) -> Column:
        return struct(depth.alias("depth"), pos.alias("place"))

    def is_valid_pair(pair: Column) -> Column:
        open_pos = pair["opener"]
        close_pos = pair["closer"]
        return (
            is_opener(open_pos)
            & (open_pos < close_pos)
            & ~is_opener(close_pos)
            & predicate(open_pos, close_pos)
        )

    def zip_with_next(positions: Column) -> Column:
        return arrays_zip(
            positions.alias("opener"),
            F.slice(positions, 2, size(positions)).alias("closer"),
        )

    # The depth outside a bracket is the opener count minus the closer count; its position is their sum.
    positions = sequence(lit(0), size(segments) - 1)
    openers = transform(
        F.filter(positions, is_opener),
        lambda pos, rank: make_sort_key(2 * rank - pos, pos),
    )
    closers = transform(
        F.filter(positions, lambda pos: ~is_opener(pos)),
        lambda pos, rank: make_sort_key(pos - 2 * rank - 1, pos),
    )
    return F.filter(
        let(sort_array(concat(openers, closers))["place"], zip_with_next), is_valid_pair
    )


def _find_gap_ranges(pairs: Column, n_segments: Column) -> Column:
    """Return the ``(start, stop)`` ranges of the segments before, between and after the outermost pairs.

    If closing bracket n precedes opening bracket n + 1, the text between them is outside all pairs.
    """

    def build_candidate_ranges(matched_pairs: Column) -> Column:
        starts = concat(array(lit(0)), sort_array(matched_pairs["closer"]))
        stops = concat(sort_array(matched_pairs["opener"]), array(n_segments))
        return arrays_zip(starts.alias("start"), stops.alias("stop"))

    return F.filter(
        let(pairs, build_candidate_ranges), lambda gap: gap["start"] < gap["stop"]
    )


def _slice_range(segments: Column, start: Column, stop: Column) -> Column:
    """Return a range of segments, which must be non-empty. ``F.slice`` would copy the whole array each time."""
    return transform(sequence(start, stop - 1), lambda pos: segments[pos])


def _strip_leading_bracket(bracket: str, segment: Column) -> Column:
    return substr(segment, lit(len(bracket) + 1))


def _extract_gap_text(gap: Column, segments: Column, closer: str) -> Column:
    return _strip_leading_bracket(
        closer, array_join(_slice_range(segments, gap["start"], gap["stop"]), "")
    )


def split_at_braces(text: Column, first_char: str, last_char: str) -> Column:
    """Split on each outermost ``{...}`` whose content starts with ``first_char`` and ends with ``last_char``."""

    def extract_gaps(segments: Column) -> Column:
        def has_delimiters(open_pos: Column, close_pos: Column) -> Column:
            prefix = concat(segments[open_pos], get(segments, open_pos + 1))
            return get(segments, close_pos - 1).endswith(last_char) & prefix.startswith(
                "{" + first_char
            )

        gaps = _find_gap_ranges(_pairs(segments, "{", has_delimiters), size(segments))
        return transform(gaps, lambda gap: _extract_gap_text(gap, segments, "}"))

    return let(_pieces(text, "{", "}"), extract_gaps)


def _rewrite_span(
    segments: Column, start: Column, end: Column, opener: str, rule: ColumnRule
) -> Column:
    """Rewrite the span from ``start`` to ``end``, using a stack to accumulate the content of nested spans.

    ``F.aggregate`` copies its accumulator at every step. To avoid quadratic time on very deep nesting,
    segments are processed in chunks, each with only the top stack entries that it can access.
    """
    chunk_size = sqrt(end - start).cast("int")

    def merge_segment(stack: Column, segment: Column) -> Column:
        pushed = concat(array(_strip_leading_bracket(opener, segment)), stack)
        new_top = array(
            concat(stack[1], rule(stack[0]), _strip_leading_bracket(opener, segment))
        )
        return when(segment.startswith(opener), pushed).otherwise(
            concat(new_top, F.slice(stack, 3, size(stack)))
        )

    def merge_chunk(stack: Column, offset: Column) -> Column:
        new_top = aggregate(
            _slice_range(segments, offset, least(offset + chunk_size, end)),
            F.slice(stack, 1, chunk_size + 1),
            merge_segment,
        )
        return concat(new_top, F.slice(stack, chunk_size + 2, size(stack)))

    content = aggregate(
        sequence(start, end - 1, chunk_size), array().cast("array<string>"), merge_chunk
    )[0]
    return let(
        when(
            end == start + 1, _strip_leading_bracket(opener, segments[start])
        ).otherwise(content),
        rule,
    )


def rewrite_nested_spans(
    text: Column, opener: str, closer: str, rule: ColumnRule
) -> Column:
    """Replace each span with ``rule(content)``, innermost first. Both brackets must have the same length."""

    def rewrite_spans(segments: Column, gaps: Column) -> Column:
        def render_span_and_gap(gap: Column, gap_index: Column) -> Column:
            span = _rewrite_span(
                segments, gaps[gap_index - 1]["stop"], gap["start"], opener, rule
            )
            return concat(
                when(gap_index > 0, span).otherwise(""),
                _extract_gap_text(gap, segments, closer),
            )

        return array_join(transform(gaps, render_span_and_gap), "")

    def rewrite_segments(segments: Column) -> Column:
        gaps = _find_gap_ranges(
            _pairs(segments, opener, lambda *_: lit(True)), size(segments)
        )
        return let(gaps, lambda gap_ranges: rewrite_spans(segments, gap_ranges))

    return let(_pieces(text, opener, closer), rewrite_segments)
