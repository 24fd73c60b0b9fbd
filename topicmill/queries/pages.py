"""Reports on wiki page structure and conversion quality."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import categories, page_quality, page_structure
from topicmill.operators.documents import convert_pages
from topicmill.operators.redirects import resolve_redirects
from topicmill.queries.inputs import read_markup_lexicon, wiki_pages
from topicmill.sources.lexicon import read_lexicon
from topicmill.sources.tables import flatten_revision, read_table, read_texts


def section_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's headings with their section numbers."""
    return page_structure.section_outline(wiki_pages(spark, data_dir))


def section_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each section to a separate plain-text document so that long pages can be modelled by section."""
    return convert_pages(
        page_structure.split_sections(wiki_pages(spark, data_dir)),
        read_markup_lexicon(spark, data_dir),
    )


def external_link_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and label for each numbered external link in a page's plain text."""
    return page_structure.extract_external_links(wiki_pages(spark, data_dir))


def internal_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each internal link target with its link count, most frequent label and whether the page exists."""
    return page_structure.aggregate_link_targets(
        wiki_pages(spark, data_dir), read_table(spark, data_dir, "page_snapshot")
    )


def template_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage per template, to show what content is lost because conversion does not expand templates."""
    return page_structure.template_usage(wiki_pages(spark, data_dir))


def markup_residue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the text retained after conversion and count the pages with residual markup, per namespace."""
    return page_quality.measure_residual_markup(
        wiki_pages(spark, data_dir), read_markup_lexicon(spark, data_dir)
    )


def page_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages dropped from the corpus at each filter step, per namespace."""
    return page_quality.count_filter_outcomes(
        read_texts(spark, data_dir, "page_snapshot"), read_lexicon(spark, data_dir)
    )


def category_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms in each category's pages."""
    return categories.top_terms_per_category(
        wiki_pages(spark, data_dir), read_lexicon(spark, data_dir)
    )


def category_subcorpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a subcorpus of all pages under each root category, for training separate models."""
    return categories.build_subcorpora(wiki_pages(spark, data_dir))


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target page, or report why it cannot be resolved."""
    return resolve_redirects(
        flatten_revision(read_table(spark, data_dir, "page_snapshot"))
    )
