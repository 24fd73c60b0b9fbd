"""Plain-text layout: blocks, underlined headings and line wrapping."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_replace,
    repeat,
    trim,
    zip_with,
)

from topicmill.functions.expressions import (
    ColumnRule,
    let,
    null_if_empty,
    apply_regex_replacements,
    trim_whitespace,
    unchanged,
)
from topicmill.functions.headings import extract_outline, split_section_bodies
from topicmill.functions.markup import LINE_BREAK_TAG

WRAP_COLUMN = 80


def normalise_line_whitespace(text: Column) -> Column:
    """Trim each line and collapse consecutive whitespace within it to a single space."""
    return trim(
        apply_regex_replacements(
            text, (r"[\t\x0B\f\r]", " "), (r"  ++", " "), (r" \n ?|\n ", "\n")
        )
    )


def wrap(text: Column, wrap_column: int = WRAP_COLUMN) -> Column:
    """Wrap each line greedily so that it ends before ``wrap_column``, never splitting a word."""
    if wrap_column < 2:
        raise ValueError(f"cannot wrap at column {wrap_column}")
    wrap_pattern = (
        rf"(?md)(?:^|\G)(?=.{{{wrap_column}}})(.{{1,{wrap_column - 1}}}|\S++) "
    )
    return regexp_replace(normalise_line_whitespace(text), wrap_pattern, "$1\n")


def _layout_body(body: Column) -> Column:
    """Format the horizontal rules, lists and paragraphs in a section body.

    The first pass removes two whitespace characters so they can be used as sentinels: a form feed ends
    a block and a carriage return ends a line. Any remaining line feeds are then inside paragraphs.
    """
    delimited = apply_regex_replacements(
        body,
        (r"[\t\x0B\f\r]", " "),
        (r"(?md)^(?:[*#].*+(?:\n[*#].*+)*+| *+$)", "\f\n$0\f"),
        (r"(?md)^-{4,}+", f"\f{'-' * WRAP_COLUMN}\f"),
        (r"\n[*#][*#:;]*+", "\r"),
        (r"\n", " "),
        (r"<[Bb][Rr](?:[ /][^<>\r\f]*+)?>", "\r"),
    )
    return trim_whitespace(
        apply_regex_replacements(
            delimited, (r"  ++", " "), (r" ?\r[ \r]*+", "\n"), (r"[ \n]?\f\s*+", "\n\n")
        )
    )


def _format_heading(heading: Column) -> Column:
    line = concat_ws(" ", heading["number"], heading["title"])
    return trim(apply_regex_replacements(line, (LINE_BREAK_TAG, " "), (r"\s+", " ")))


def _underline(line: Column) -> Column:
    return concat(line, lit("\n"), repeat(lit("-"), length(line)))


def layout_blocks(
    text: Column,
    postprocess_heading: ColumnRule = unchanged,
    postprocess_body: ColumnRule = unchanged,
) -> Column:
    """Format wikitext as numbered headings, horizontal rules, lists and paragraphs separated by blank lines.

    ``postprocess_heading`` is applied to each heading line before it is underlined, and
    ``postprocess_body`` to each formatted section body.
    """

    def format_section(heading: Column, body: Column) -> Column:
        title = let(
            postprocess_heading(null_if_empty(_format_heading(heading))), _underline
        )
        return array(postprocess_body(null_if_empty(_layout_body(body))), title)

    def format_page(page: Column) -> Column:
        return array_join(
            flatten(
                zip_with(
                    extract_outline(page), split_section_bodies(page), format_section
                )
            ),
            "\n\n",
        )

    return let(text, format_page)


def flatten_blocks(text: Column) -> Column:
    """Remove block markup in two regex passes, producing text with the same tokens as ``layout_blocks``.

    Number removal also strips the following whitespace, so tokens depend on whether punctuation separates
    two blocks, but not on which punctuation. A heading's equals signs can therefore replace its outline
    number and underline. Blank lines surround each block because a line-break tag cannot span one.
    """
    whitespace = r"[ \t\x0B\f\r]"
    line_break = rf"<[Bb][Rr](?:(?=[\s/])(?:[^<>\n]|\n(?!{whitespace}*+\n))*+)?>"
    empty_heading = (
        rf"=(?:{whitespace}|<[Bb][Rr](?:(?=[\s/])[^<>\n]*+)?>)++={whitespace}*+$"
    )
    heading = rf"(?<signs>(?<underline>=)(?<number>={{0,5}}))(?<title>.+)\k<signs>{whitespace}*+$"
    block = rf"(?md)^(?:{empty_heading}|{heading}|(?<rule>-{{4,}}+)|[*#][*#:;]*+(?<item>.*+))"
    return apply_regex_replacements(
        text,
        (block, "\n${number}${title}${rule}${item}\n\n${underline}\n"),
        (line_break, " "),
    )
