"""Extract sections, links and templates from wiki pages. Pages have ``page_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    concat,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from topicmill.functions import headings, links
from topicmill.functions.expressions import (
    let,
    extract_matches,
    null_if_empty,
    count_elements,
    trim_whitespace,
)
from topicmill.functions.markup import strip_comments
from topicmill.functions.plain_text import STRIP_RULES
from topicmill.operators.documents import apply_rules

_NON_PAGE_LINK_PATTERN = r"\A(?::?(?i:file|image|category):|\z)"


def section_outline(pages: DataFrame) -> DataFrame:
    """Return one row per heading outside comments, with its level and outline number."""
    exploded = posexplode(headings.extract_outline(strip_comments(col("text")))).alias(
        "place", "heading"
    )
    return pages.select("page_id", exploded).select(
        "page_id",
        (col("place") + 1).alias("heading_no"),
        col("heading.level").alias("heading_level"),
        col("heading.number").alias("outline_number"),
        col("heading.title").alias("heading"),
    )


def split_sections(pages: DataFrame) -> DataFrame:
    """Split pages at every heading into ``(page_id, section_no, heading, text)``; section 0 has no heading."""

    def extract_sections(text: Column) -> Column:
        titles = transform(headings.extract_heading_lines(text), headings.heading_title)
        padded_titles = concat(array(lit(None).cast("string")), titles)
        return arrays_zip(
            padded_titles.alias("heading"),
            headings.split_section_bodies(text).alias("text"),
        )

    exploded = posexplode(let(strip_comments(col("text")), extract_sections)).alias(
        "section_no", "section"
    )
    return pages.select("page_id", exploded).select(
        "page_id", "section_no", "section.*"
    )


def extract_external_links(pages: DataFrame) -> DataFrame:
    """Return each external link's ``url`` and ``label``, with the ``link_no`` shown in the page's plain text."""
    rendered = apply_rules(pages, [*STRIP_RULES, links.render_internal_links])
    exploded = posexplode(extract_matches(col("text"), links.EXTERNAL_LINK, 1)).alias(
        "place", "content"
    )
    return rendered.select("page_id", exploded).select(
        "page_id",
        (col("place") + 1).alias("link_no"),
        regexp_extract("content", r"\A\S*+", 0).alias("url"),
        null_if_empty(trim_whitespace(regexp_replace("content", r"\A\S*+", ""))).alias(
            "label"
        ),
    )


def aggregate_link_targets(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each target's link count, linking page count, most frequent label and whether it is in ``titles``.

    Each page emits its links plus one null-label marker row per distinct target. Pages and links then share
    the same partial aggregation, so a title that most pages link to shuffles one marker row per task.
    """

    def parse_link(content: Column) -> Column:
        return struct(
            links.link_target(content).alias("target"),
            links.link_label(content).alias("label"),
        )

    def add_markers(page_links: Column) -> Column:
        markers = arrays_zip(
            array_distinct(page_links["target"]).alias("target"),
            empty_labels.alias("label"),
        )
        return concat(page_links, markers)

    empty_labels = array().cast("array<string>")
    rows = pages.select(
        inline(
            let(
                transform(links.extract_link_contents(col("text")), parse_link),
                add_markers,
            )
        )
    )
    label_counts = (
        rows.filter(~col("target").rlike(_NON_PAGE_LINK_PATTERN))
        .groupBy("target", "label")
        .count()
    )
    existing_titles = titles.select(links.normalise_title(col("title")).alias("target"))

    is_link = col("label").isNotNull()
    count = col("count")
    targets = label_counts.unionByName(
        existing_titles, allowMissingColumns=True
    ).groupBy("target")
    return targets.agg(
        F.sum(when(is_link, count)).alias("n_links"),
        F.sum(when(~is_link, count)).alias("n_pages"),
        F.min(when(is_link, struct(-count, "label")))["label"].alias("top_label"),
        bool_or(count.isNull()).alias("has_page"),
    ).filter("n_links > 0")


def template_usage(pages: DataFrame) -> DataFrame:
    """Return each template's total uses, page count and maximum uses per page, without shuffling page ids."""
    per_page = pages.select(
        inline(count_elements(links.extract_template_names(col("text")))).alias(
            "template", "count"
        )
    )
    return per_page.groupBy("template").agg(
        F.sum("count").alias("n_uses"),
        F.count("*").alias("n_pages"),
        F.max("count").cast("bigint").alias("max_per_page"),
    )
