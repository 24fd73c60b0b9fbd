"""Reports on incremental updates to the page snapshot from the edit feed."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.revisions import compute_term_changes
from topicmill.plans import page_table
from topicmill.plans.term_counts import TermCountStore, refresh_and_compare
from topicmill.sources.lexicon import read_lexicon
from topicmill.sources.storage import new_temp_path
from topicmill.sources.tables import flatten_revision, read_table, read_texts


def page_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot, merge the edit feed into it and return the non-deleted pages."""
    output = new_temp_path(spark, "pages")
    page_table.load_snapshot(
        flatten_revision(read_table(spark, data_dir, "page_snapshot")), output
    )
    page_table.merge_edits(
        flatten_revision(read_table(spark, data_dir, "page_revisions")), output
    )
    return page_table.read_pages(spark, output)


def term_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot's term counts, apply the edit feed and compare counts and term ids before and after."""
    store = TermCountStore(
        spark, new_temp_path(spark, "term-counts"), read_lexicon(spark, data_dir)
    )
    store.load_snapshot(read_texts(spark, data_dir, "page_snapshot"))
    return refresh_and_compare(
        store, flatten_revision(read_table(spark, data_dir, "page_revisions"))
    )


def revision_term_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct terms that each edit adds to and removes from its page."""
    return compute_term_changes(
        read_texts(spark, data_dir, "page_revisions"), read_lexicon(spark, data_dir)
    )
