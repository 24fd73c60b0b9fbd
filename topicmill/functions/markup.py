"""Rules that remove or mask wiki markup which is not part of a page's prose."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    when,
)

from topicmill.functions.expressions import let, apply_regex_replacements
from topicmill.functions.nesting import split_at_braces

# Placeholders for blocks that have no plain-text representation.
REDIRECT_PLACEHOLDER = "<WtRedirect />"
TABLE_PLACEHOLDER = "<WtTable />"
DEFINITION_LIST_PLACEHOLDER = "<WtDefinitionList />"

# Elements that are removed together with their content.
EXTENSION_ELEMENTS = ("ref", "references", "math", "gallery", "nowiki")

REDIRECT = r"\A\s*+#(?i:redirect)\s*+:?\s*+\[\[([^\[\]]++)\]\]"
LINE_BREAK_TAG = r"<[Bb][Rr](?:[\s/][^<>]*+)?>"
TAG = r"</?[A-Za-z][^<>]*+>"

_EXTENSION_NAME = "|".join(EXTENSION_ELEMENTS)
_EXTENSION_ELEMENT = (
    rf"<(?is:({_EXTENSION_NAME})(?:\s[^<>]*+|/)?>(?:(?<=/>)|.*?</\1\s*+>))"
)
_BEHAVIOUR_SWITCH = r"__[A-Z]++__"
_ILLEGAL_CHARACTER = (
    r"[^ -~](?<=[\x00-\x08\x0B\x0C\x0E-\x1F\x7F\x{FDD0}-\x{FDEF}\x{FFFE}\x{FFFF}])"
)
_EMPHASIS = r"'{2,5}"
_DEFINITION_LIST = r"(?md)^[:;].*+(?:\n[:;].*+)*+"

# Pages that exceed both thresholds are preprocessed to avoid quadratic matching time on unclosed elements.
_LONG_PAGE_BYTES = 20_000
_BYTES_TIMES_ELEMENTS = 100_000_000


def strip_comments(text: Column) -> Column:
    """Remove ``<!-- comments -->``.

    An unclosed comment is preserved. Matching it together with the remaining text keeps the regex pass linear.
    """
    return regexp_replace(text, r"(?s)<!--.*?-->|(<!--.*+)", "$1")


def _invalidate_unclosed_tags(text: Column) -> Column:
    """On long pages, insert an illegal character into each opening tag after its element's last closing tag.

    Otherwise, each of these tags would trigger a scan of the rest of the page for a missing closing tag.
    """
    replacements = [
        (
            rf"(?is)\G(?:\A.*</{name}\s*+>)?+.*?<(?={name}(?:\s[^<>]*+)?(?<!/)>)",
            "$0\x7f",
        )
        for name in EXTENSION_ELEMENTS
    ]
    n_bytes = octet_length(text).cast("bigint")
    n_elements = regexp_count(text, lit(f"<(?i:{_EXTENSION_NAME})"))
    exceeds_thresholds = (n_bytes > _LONG_PAGE_BYTES) & (
        n_bytes * n_elements > _BYTES_TIMES_ELEMENTS
    )
    return when(
        exceeds_thresholds, apply_regex_replacements(text, *replacements)
    ).otherwise(text)


def strip_hidden(text: Column) -> Column:
    """Remove comments, extension elements such as footnotes, behaviour switches and illegal characters."""
    text = let(strip_comments(text), _invalidate_unclosed_tags)
    return apply_regex_replacements(
        text,
        (_EXTENSION_ELEMENT, ""),
        (_BEHAVIOUR_SWITCH, ""),
        (_ILLEGAL_CHARACTER, ""),
    )


def split_at_templates(text: Column) -> Column:
    """Split the text on the outermost ``{{templates}}`` and ``{{{parameters}}}``."""
    return split_at_braces(text, "{", "}")


def strip_templates(text: Column) -> Column:
    """Remove templates and parameters at any depth, without expanding them."""
    return array_join(split_at_templates(text), "")


def strip_inline(text: Column) -> Column:
    """Remove tags and bold or italic markup but keep their content; normalise line break tags to ``<br>``."""
    non_br_tag = r"<(?!br>)/?[A-Za-z][^<>]*+>"
    return apply_regex_replacements(
        text, (LINE_BREAK_TAG, "<br>"), (non_br_tag, ""), (_EMPHASIS, "")
    )


def mask_blocks(text: Column) -> Column:
    """Replace a leading redirect, tables and definition lists with their placeholders."""
    text = regexp_replace(text, REDIRECT, REDIRECT_PLACEHOLDER)
    text = array_join(split_at_braces(text, "|", "|"), TABLE_PLACEHOLDER)
    return regexp_replace(text, _DEFINITION_LIST, DEFINITION_LIST_PLACEHOLDER)


def is_redirect(text: Column) -> Column:
    """Return whether the wikitext starts with ``#REDIRECT [[target]]``."""
    return text.rlike(REDIRECT)
