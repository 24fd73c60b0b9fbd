"""Summary reports for scored documents. Inputs must have the columns added by ``TopicModel.score``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, posexplode

from topicmill.operators.ranking import top_per_group
from topicmill.sources.storage import materialise


def top_documents_per_topic(
    scored_df: DataFrame, key: str, limit: int = 5
) -> DataFrame:
    """Return each topic's top documents by ``topic_share`` with their ``doc_rank``, breaking ties by ``key``."""
    shares_df = scored_df.select(
        "*", posexplode("mixture").alias("topic", "topic_share")
    ).drop("mixture")
    return top_per_group(
        shares_df, ["topic"], [desc("topic_share"), key], limit, "doc_rank"
    )


def mean_topic_shares(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the mean share and dominant-topic count per group and topic, excluding unscored documents."""
    shares_df = scored_df.select(
        *group_cols, "top_topic", posexplode("mixture").alias("topic", "share")
    )
    return shares_df.groupBy(*group_cols, "topic").agg(
        count("*").alias("n_documents"),
        avg("share").alias("mean_share"),
        count_if(col("top_topic") == col("topic")).alias("n_dominant"),
    )


def label_agreement(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Count the labelled documents by dominant ``topic`` and label.

    ``share_of_topic`` is the topic's precision for the label, and ``share_of_label`` is its recall.
    Documents without a label or a topic are excluded.
    """
    labelled_df = scored_df.select(col("top_topic").alias("topic"), label_col).dropna()
    counts_df = materialise(
        labelled_df.groupBy("topic", label_col).agg(count("*").alias("n_documents"))
    )
    result_df = counts_df
    n_documents = col("n_documents")
    for join_key, share_col in (
        ("topic", "share_of_topic"),
        (label_col, "share_of_label"),
    ):
        totals_df = counts_df.groupBy(join_key).agg(F.sum(n_documents).alias("total"))
        result_df = (
            result_df.join(totals_df, join_key)
            .withColumn(share_col, n_documents / col("total"))
            .drop("total")
        )
    return result_df.select(
        "topic", label_col, n_documents, "share_of_topic", "share_of_label"
    )
