"""Reports on converting wikitext to plain text: the full pipeline, and each rule in isolation for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from topicmill.functions import entities, layout, links, markup
from topicmill.functions.expressions import ColumnRule
from topicmill.functions.plain_text import html_to_text
from topicmill.operators.documents import convert_pages
from topicmill.queries.inputs import read_markup_lexicon, wiki_pages
from topicmill.sources.tables import read_table, read_texts

PAGE_VIEW = "wiki_pages"


def _apply_to_pages(spark: SparkSession, data_dir: str, rule: ColumnRule) -> DataFrame:
    return wiki_pages(spark, data_dir).select(
        "page_id", rule(col("text")).alias("text")
    )


def pages_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the nested page table as the temp view ``wiki_pages`` and select pages with non-null text."""
    read_table(spark, data_dir, "page_snapshot").createOrReplaceTempView(PAGE_VIEW)
    return spark.sql(
        f"SELECT page_id, title, revision.text AS text FROM {PAGE_VIEW} WHERE revision.text IS NOT NULL"
    )


def page_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each page to plain text by applying all markup rules."""
    return convert_pages(
        wiki_pages(spark, data_dir).select("page_id", "text"),
        read_markup_lexicon(spark, data_dir),
    )


def strip_hidden_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip comments, footnotes and similar elements, behaviour switches and illegal characters from each page."""
    return _apply_to_pages(spark, data_dir, markup.strip_hidden)


def strip_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip templates from each page and report the number of top-level templates as ``n_removed``."""
    split_pages = _apply_to_pages(spark, data_dir, markup.split_at_templates)
    return split_pages.select(
        "page_id",
        array_join("text", "").alias("text"),
        (size("text") - 1).alias("n_removed"),
    )


def strip_inline_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip tags and bold or italic markup from each page, and normalise line breaks."""
    return _apply_to_pages(spark, data_dir, markup.strip_inline)


def mask_unhandled_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace redirects, tables and definition lists in each page with placeholders."""
    return _apply_to_pages(spark, data_dir, markup.mask_blocks)


def render_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render internal links as labels and external links as numbers, and remove images and categories."""
    return _apply_to_pages(spark, data_dir, links.render_links)


def layout_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each page as numbered and underlined headings, horizontal rules, list items and paragraphs."""
    return _apply_to_pages(spark, data_dir, layout.layout_blocks)


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid numeric and named entities in each page."""
    glyphs = read_markup_lexicon(spark, data_dir).glyphs
    return _apply_to_pages(
        spark, data_dir, lambda text: entities.decode_entities(text, glyphs)
    )


def html_tags_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw HTML pages to plain text for use in a corpus."""
    text = html_to_text(col("html"), read_markup_lexicon(spark, data_dir).glyphs)
    return read_texts(spark, data_dir, "pages").select("page_id", text.alias("text"))


def wrap_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each article's text at column 80."""
    return read_texts(spark, data_dir, "articles").select(
        "doc_id", layout.wrap(col("text")).alias("text")
    )
