"""Ordered rules for converting a whole page to plain text, applied by ``topicmill.operators.documents``."""

from collections.abc import Mapping

from pyspark.sql import Column

from topicmill.functions import layout, links, markup
from topicmill.functions.entities import decode_entities
from topicmill.functions.expressions import apply_regex_replacements, trim_whitespace

# Applied in this order to remove everything that is not visible on the rendered page.
STRIP_RULES = (
    markup.strip_hidden,
    markup.strip_templates,
    markup.strip_inline,
    markup.mask_blocks,
)
# After these rules, only block markup and entities remain to be converted.
MARKUP_RULES = (*STRIP_RULES, links.render_links)


def blocks_to_text(
    text: Column, entity_map: Mapping[str, str], wrap_column: int | None = None
) -> Column:
    """Format the output of ``MARKUP_RULES`` as plain text, wrapping all but headings at ``wrap_column`` if set.

    Entities are decoded after all markup rules have run, so ``&lt;b&gt;`` yields the literal text ``<b>``.
    """

    def decode(fragment: Column) -> Column:
        return decode_entities(fragment, entity_map)

    def format_body(body: Column) -> Column:
        return (
            decode(body)
            if wrap_column is None
            else layout.wrap(decode(body), wrap_column)
        )

    return layout.layout_blocks(text, decode, format_body)


def blocks_to_flat_text(text: Column, entity_map: Mapping[str, str]) -> Column:
    """Return text with the same words as ``blocks_to_text``, skipping the layout step for speed."""
    return decode_entities(layout.flatten_blocks(text), entity_map)


def html_to_text(html: Column, entity_map: Mapping[str, str]) -> Column:
    """Strip comments and tags from HTML, decode entities and drop empty lines."""
    stripped = apply_regex_replacements(
        markup.strip_comments(html), (markup.LINE_BREAK_TAG, "\n"), (markup.TAG, "")
    )
    normalised = layout.normalise_line_whitespace(decode_entities(stripped, entity_map))
    return trim_whitespace(apply_regex_replacements(normalised, (r"\n\n++", "\n")))
