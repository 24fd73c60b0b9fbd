"""Wikitext link rendering and extraction of page, category and template references."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    char,
    concat,
    instr,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from topicmill.functions.expressions import let, extract_matches
from topicmill.functions.markup import REDIRECT, strip_comments
from topicmill.functions.nesting import rewrite_nested_spans

EXTERNAL_LINK = r"\[((?:https?:|ftp:)?//[^\[\]\n]*+)\]"

_INTERNAL_LINK = r"\[\[([^\[\]]*+)\]\]"
_CATEGORY_LINK = r"\[\[ *+(?i:category) *+:([^\[\]|]*+)[^\[\]]*+\]\]"
_TEMPLATE_USE = r"\{(?<!\{\{)\{([^{}|]++)(?:\||\}\})"
_HIDDEN_LINK_PREFIX = r"\A *+(?i:file|image|:?category) *+:"


def link_label(content: Column) -> Column:
    """Return a link's display text: everything after the first ``|``, or the whole content if there is none."""
    return substr(content, instr(content, "|") + 1)


def render_internal_links(text: Column) -> Column:
    """Replace ``[[links]]`` with their labels, innermost first, and remove file, image and category links."""

    def render(content: Column) -> Column:
        return when(
            content.contains(":") & content.rlike(_HIDDEN_LINK_PREFIX), ""
        ).otherwise(link_label(content))

    return rewrite_nested_spans(text, "[[", "]]", render)


def number_external_links(text: Column) -> Column:
    """Replace bracketed external links, including their labels, with ``[1]``, ``[2]`` and so on."""

    def prepend_link_number(segment: Column, index: Column) -> Column:
        numbered_segment = concat(lit("["), index.cast("string"), lit("]"), segment)
        return when(index == 0, segment).otherwise(numbered_segment)

    return array_join(transform(split(text, EXTERNAL_LINK), prepend_link_number), "")


def render_links(text: Column) -> Column:
    """Replace internal and external links with their display text."""
    return number_external_links(render_internal_links(text))


def normalise_title(name: Column) -> Column:
    """Convert a page name to its canonical wiki title.

    Collapse underscores and whitespace to single spaces, trim, and capitalise a leading ASCII letter.
    """

    def capitalise(title: Column) -> Column:
        first_char_code = F.ascii(title)
        upper_char = char(first_char_code - (ord("a") - ord("A")))
        return when(
            first_char_code.between(ord("a"), ord("z")), overlay(title, upper_char, 1)
        ).otherwise(title)

    return let(trim(regexp_replace(name, r"[_\s]+", " ")), capitalise)


def link_target(content: Column) -> Column:
    """Return the normalised title of a link's target, without the section anchor or label."""
    return normalise_title(substring_index(substring_index(content, "|", 1), "#", 1))


def redirect_target(text: Column) -> Column:
    """Return the normalised title of a redirect's target."""
    return link_target(regexp_extract(text, REDIRECT, 1))


def extract_link_contents(text: Column) -> Column:
    """Extract the contents of all innermost ``[[links]]`` outside comments."""
    return extract_matches(strip_comments(text), _INTERNAL_LINK, 1)


def extract_category_names(text: Column) -> Column:
    """Extract the distinct, normalised names of the categories a page belongs to."""
    names = transform(
        extract_matches(strip_comments(text), _CATEGORY_LINK, 1), normalise_title
    )
    return array_distinct(array_remove(names, ""))


def extract_template_names(text: Column) -> Column:
    """Extract the normalised name of every template invocation outside comments, excluding parser functions."""
    names = transform(
        extract_matches(strip_comments(text), _TEMPLATE_USE, 1), normalise_title
    )
    return F.filter(names, lambda name: (name != "") & ~name.startswith("#"))
