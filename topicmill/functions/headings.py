"""Section heading extraction and outline numbering."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
)

from topicmill.functions.expressions import let, extract_matches, trim_whitespace

MAX_LEVEL = 6

_HEADING = rf"(?md)^(={{1,{MAX_LEVEL}}})(.+)\1[ \t\x0B\f\r]*+$"


def extract_heading_lines(text: Column) -> Column:
    """Extract lines of the form ``== Title ==`` in document order."""
    return extract_matches(text, _HEADING)


def split_section_bodies(text: Column) -> Column:
    """Split the text on headings, returning the lead section followed by one body per heading."""
    return split(text, _HEADING)


def heading_title(line: Column) -> Column:
    """Return the trimmed text between a heading line's equals signs."""
    return trim_whitespace(regexp_extract(line, _HEADING, 2))


def _compute_section_counters(levels: Column, depth: Column) -> Column:
    """Compute the outline counter at ``depth`` for the lead section and each heading.

    ``levels`` has one digit per heading. It is split wherever a lower level resets the counter, then
    at every heading of this depth. Each segment's index is the counter for all headings in it.
    """

    def compute_counters(section: Column) -> Column:
        def repeat_counter(segment: Column, index: Column) -> Column:
            return array_repeat(greatest(index, lit(1)), length(segment) + 1)

        return flatten(transform(split(section, depth.cast("string")), repeat_counter))

    return flatten(
        transform(split(levels, concat(lit("[^"), depth, lit("-9]"))), compute_counters)
    )


def extract_outline(text: Column) -> Column:
    """Extract the headings as ``array<struct<level, number, title>>``.

    Each level's counter resets at a heading with a lower level number. An outline number joins the
    counters from level 2 to the heading's own level, using 1 for skipped levels. For example,
    levels 3, 2, 3 give ``1.1.``, ``1.``, ``1.1.``.
    """

    def get_level(line: Column) -> Column:
        return length(regexp_extract(line, _HEADING, 1))

    def build_entry(line: Column, index: Column, counters: Column) -> Column:
        level_counters = F.slice(counters, 1, get_level(line) - 1)
        number = array_join(
            transform(
                level_counters, lambda counts: concat(counts[index + 1], lit("."))
            ),
            "",
        )
        return struct(
            get_level(line).alias("level"),
            number.alias("number"),
            heading_title(line).alias("title"),
        )

    def build_outline(lines: Column) -> Column:
        levels = array_join(transform(lines, get_level), "")
        depths = sequence(lit(2), lit(MAX_LEVEL))
        all_counters = let(
            levels,
            lambda digits: transform(
                depths, lambda depth: _compute_section_counters(digits, depth)
            ),
        )
        return let(
            all_counters,
            lambda counters: transform(
                lines, lambda line, i: build_entry(line, i, counters)
            ),
        )

    return let(extract_heading_lines(text), build_outline)
