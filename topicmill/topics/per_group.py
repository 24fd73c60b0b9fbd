"""Fit a separate vocabulary and topic model for each group of documents, in parallel.

There may be thousands of groups with heavily skewed sizes, so the models are stored as rows of one table and never
collected to the driver. In each iteration a group's mini-batch is split into shards of bounded size. Each shard is
cogrouped with a replica of its group's model, and the partial results are summed per term. The update rules are
those of ``topicmill.topics.variational``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from topicmill.operators.ranking import top_per_group
from topicmill.operators.vocabulary import VOCABULARY_SIZE, frequency_sort_order
from topicmill.sources.storage import IterationCheckpoint, store_table
from topicmill.topics import variational
from topicmill.topics.arrays import to_list_array, to_matrix
from topicmill.topics.expectation import COUNT_COLUMNS, blocks
from topicmill.topics.matrix import TOP_TERMS
from topicmill.topics.settings import TopicSettings

DOCUMENTS_PER_SHARD = 20_000
DOCUMENTS_PER_PART = 5_000

# Amounts are rounded to multiples of this step so that their sum is exact regardless of shard order.
_QUANTIZATION_STEP = 2.0**-24


def _count_terms(vocabulary: pa.Table, documents: pa.Table) -> pa.Table:
    """Build one count vector per ``place`` hash in a part of a group, dropping those with no vocabulary terms."""
    terms = vocabulary.sort_by("term_id")["term"]
    term_ids = np.asarray(
        pc.index_in(
            pc.list_flatten(documents["terms"]), terms, skip_nulls=True
        ).fill_null(-1)
    )
    _, first_rows, inverse_indices = np.unique(
        documents["place"], return_index=True, return_inverse=True
    )
    rows = np.repeat(
        first_rows[inverse_indices],
        np.asarray(pc.list_value_length(documents["terms"])),
    )
    flat_indices, counts = np.unique(
        (rows * len(terms) + term_ids)[term_ids >= 0], return_counts=True
    )
    nonempty_rows, starts = np.unique(flat_indices // len(terms), return_index=True)
    offsets = np.append(starts, len(flat_indices)).astype(np.int32)
    vectors = documents.select(["group", "shard", "place"]).take(nonempty_rows)
    for name, values in zip(
        COUNT_COLUMNS, ((flat_indices % len(terms)).astype(np.int32), counts)
    ):
        vectors = vectors.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return vectors


def _vectors(
    documents: DataFrame, sizes: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build count vectors, each with the ``place`` hash that selects its mini-batch and its ``shard`` in that batch.

    Each group is split into parts of bounded size, which are cogrouped with replicas of the group's vocabulary. This
    shuffles each document once, as a single row; a join on term would shuffle one row per term, then again to regroup.
    """
    n_parts = ceil(col("corpus_size") / DOCUMENTS_PER_PART)
    replicas_df = vocabulary.select(
        "group", explode(sequence(lit(0), n_parts - 1)).alias("part"), "term", "term_id"
    )
    salt_cols = {
        "part": pmod("place", n_parts),
        "shard": pmod(F.hash("place"), "n_shards"),
    }
    salted_df = (
        documents.filter(size("terms") > 0).join(sizes, "group").withColumns(salt_cols)
    )
    cogrouped = replicas_df.groupBy("group", "part").cogroup(
        salted_df.groupBy("group", "part")
    )
    key_schema = salted_df.select("group", "shard", "place").schema.toDDL()
    return cogrouped.applyInArrow(
        _count_terms, f"{key_schema}, term_ids array<int>, term_counts array<bigint>"
    )


def _step(
    models: DataFrame, mini_batch: DataFrame, iteration: int, settings: TopicSettings
) -> DataFrame:
    (document_prior, topic_prior), step_size = settings.priors, settings.step_size(
        iteration
    )

    def compute_partial_update(model: pa.Table, vectors: pa.Table) -> pa.Table:
        model = model.sort_by("term_id")
        old_amounts = to_matrix(model["amounts"])
        phi = variational.exp_dirichlet_expectation(old_amounts)
        stats = np.zeros(old_amounts.shape)
        for batch in vectors.sort_by("place").combine_chunks().to_batches():
            for block in blocks(batch, settings.n_topics):
                variational.accumulate_sufficient_stats(
                    stats, block, phi, document_prior
                )
        partial_update = step_size * settings.n_batches * stats
        if model["shard"][0].as_py() == 0:
            partial_update += old_amounts + step_size * (topic_prior - old_amounts)
        amounts = to_list_array(
            np.ceil(partial_update / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        )
        return model.select(["group", "n_shards", "term_id"]).append_column(
            "amounts", amounts
        )

    replicas_df = models.withColumn(
        "shard", explode(sequence(lit(0), col("n_shards") - 1))
    )
    schema = f"{models.drop('amounts').schema.toDDL()}, amounts array<double>"
    cogrouped = replicas_df.groupBy("group", "shard").cogroup(
        mini_batch.groupBy("group", "shard")
    )
    updates_df = cogrouped.applyInArrow(compute_partial_update, schema)
    sums = array(*(F.sum(col("amounts")[topic]) for topic in range(settings.n_topics)))
    return updates_df.groupBy("group", "n_shards", "term_id").agg(sums.alias("amounts"))


def top_terms_per_group(
    documents: DataFrame,
    group_col: str,
    key: str,
    settings: TopicSettings,
    vocabulary_size: int = VOCABULARY_SIZE,
    limit: int = TOP_TERMS,
) -> DataFrame:
    """Fit a model on each group's ``terms`` and return the top terms of its topics.

    ``key`` identifies a document within its group. The result has one row per group, ``topic`` and ``term_rank``,
    with ``term``, ``weight``, the term's ``corpus_freq`` in the group, and the group's ``corpus_size`` and
    ``vocabulary_size``. A group's rows depend only on its own documents and the seed.
    """
    documents_df = documents.select(group_col, xxhash64(key), "terms").toDF(
        "group", "place", "terms"
    )
    documents_df = store_table(documents_df, "group-terms")
    sizes = documents_df.groupBy("group").agg(count("*").alias("corpus_size"))
    n_shards = ceil(
        col("corpus_size") / (settings.n_batches * DOCUMENTS_PER_SHARD)
    ).cast("int")
    sizes = store_table(sizes.withColumn("n_shards", n_shards), "group-sizes")

    tokens_df = documents_df.select("group", explode("terms").alias("term"))
    frequencies_df = tokens_df.groupBy("group", "term").agg(
        count("*").alias("corpus_freq")
    )
    ranked_df = top_per_group(
        frequencies_df, ["group"], frequency_sort_order(), vocabulary_size, "term_id"
    )
    vocabulary = ranked_df.join(sizes, "group").withColumn(
        "term_id", col("term_id") - 1
    )
    vocabulary = store_table(vocabulary, "group-vocabularies")
    vectors = store_table(_vectors(documents_df, sizes, vocabulary), "group-vectors")

    hashes = (
        xxhash64(lit(settings.seed), lit(topic), "term")
        for topic in range(settings.n_topics)
    )
    noise = array(*(1 + 0.2 * value / 2.0**63 for value in hashes))
    models = vocabulary.select("group", "n_shards", "term_id", noise.alias("amounts"))
    checkpoint = IterationCheckpoint("models")
    for iteration in range(1, settings.iterations + 1):
        mini_batch = vectors.filter(
            variational.is_in_minibatch(col("place"), iteration, settings)
        )
        models = checkpoint.store(_step(models, mini_batch, iteration, settings))

    # Each window partition holds one topic of one group, so it is bounded by the vocabulary size.
    window = Window.partitionBy("group", "topic")
    exploded_df = models.join(vocabulary, ["group", "term_id"]).select(
        "*", posexplode("amounts").alias("topic", "amount")
    )
    window_cols = {
        "weight": col("amount") / F.sum("amount").over(window),
        "vocabulary_size": count("*").over(window),
    }
    sort_order = [desc("weight"), "term"]
    top_terms_df = top_per_group(
        exploded_df.withColumns(window_cols),
        ["group", "topic"],
        sort_order,
        limit,
        "term_rank",
    )
    output_cols = "term", "weight", "corpus_freq", "corpus_size", "vocabulary_size"
    return top_terms_df.select(
        col("group").alias(group_col), "topic", "term_rank", *output_cols
    )
