"""Daily top terms, ranked by the number of edited pages that contain them.

Counting distinct pages requires tracking every (day, page, term). That state is as large as the feed itself,
so it is kept in tables rather than in the state store. Each batch commits three tables:

* ``edits``: the terms of revisions not seen in any earlier batch,
* ``counts``: the deltas to each day's totals, where a page counts only once per term and day,
* ``top``: the rankings for all days, recomputed for the days in the batch.

The first two are partitioned by day, and a batch reads only the partitions that it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    col,
    count_if,
    desc,
    explode,
    lit,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from topicmill.operators.documents import document_terms
from topicmill.operators.ranking import top_per_group
from topicmill.operators.revisions import deduplicate_within_batches, utc_date
from topicmill.sources.commits import Commit, Output
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.partitioned import PartitionedTable
from topicmill.sources.storage import repartition_if_skewed
from topicmill.streaming.runner import start_commit_stream

_EDIT_SCHEMA = "rev_id bigint, edit_day date, page_id bigint, terms array<string>"
_COUNT_SCHEMA = "edit_day date, term string, n_pages bigint, occurrences bigint"
_TOP_TERMS_SCHEMA = (
    "edit_day date, term_rank int, term string, n_pages bigint, occurrences bigint"
)


def _compute_count_deltas(new_edits: DataFrame, existing_edits: DataFrame) -> DataFrame:
    page_day_keys = ["edit_day", "page_id"]
    matching_edits = existing_edits.join(
        new_edits.select(page_day_keys).distinct(), page_day_keys, "left_semi"
    )
    existing_terms = matching_edits.withColumns(
        {"terms": array_distinct("terms"), "is_new": lit(False)}
    )
    combined = new_edits.withColumn("is_new", lit(True)).unionByName(existing_terms)
    term_occurrences = combined.select(
        *page_day_keys, "is_new", explode("terms").alias("term")
    )
    page_term_counts = term_occurrences.groupBy(*page_day_keys, "term").agg(
        count_if("is_new").alias("occurrences"), bool_and("is_new").alias("is_first")
    )
    return (
        page_term_counts.filter("occurrences > 0")
        .groupBy("edit_day", "term")
        .agg(
            count_if("is_first").alias("n_pages"),
            F.sum("occurrences").alias("occurrences"),
        )
    )


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("edit_day", "term").agg(
        *(F.sum(name).alias(name) for name in ("n_pages", "occurrences"))
    )


def start_daily_top_terms(
    edits: DataFrame,
    output: str,
    lexicon: Lexicon,
    limit: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Rank each UTC day's terms by edited page count, then occurrences. Redelivered revisions are deduplicated."""
    sink = Output(edits.sparkSession, output)
    day_partition = unix_date("edit_day")
    edits_table = PartitionedTable(sink, "edits", _EDIT_SCHEMA, day_partition)
    counts_table = PartitionedTable(
        sink, "counts", _COUNT_SCHEMA, day_partition, _totals
    )

    def update_rankings(batch: DataFrame, commit: Commit) -> None:
        affected_days = edits_table.partitions_of(batch)
        existing_edits = edits_table.read(affected_days)
        revisions = document_terms(
            repartition_if_skewed(deduplicate_within_batches(batch)), lexicon
        ).dropDuplicates(["rev_id"])
        new_edits = edits_table.append(
            commit, revisions.join(existing_edits, "rev_id", "left_anti")
        )
        totals = _totals(
            counts_table.read(affected_days).unionByName(
                counts_table.append(
                    commit, _compute_count_deltas(new_edits, existing_edits)
                )
            )
        )

        sort_order = [desc("n_pages"), desc("occurrences"), "term"]
        updated_rankings = top_per_group(
            totals, ["edit_day"], sort_order, limit, "term_rank"
        )
        unchanged_rankings = sink.read_latest("top", _TOP_TERMS_SCHEMA).filter(
            ~day_partition.isin(affected_days)
        )
        sink.write(
            commit,
            "top",
            unchanged_rankings.unionByName(updated_rankings).repartition(1),
        )

    edit_day = utc_date(col("edited_at")).alias("edit_day")
    texts = edits.filter("NOT is_deletion").select(
        "rev_id", edit_day, "page_id", "text"
    )
    return start_commit_stream(texts, sink, update_rankings, interval)


def read_daily_top_terms(spark: SparkSession, output: str) -> DataFrame:
    """Read the rankings for all days as ``(edit_day, term_rank, term, n_pages, occurrences)``."""
    return Output(spark, output).read_latest("top", _TOP_TERMS_SCHEMA)
