"""Edit feed operators: select the latest revision of each page and compute what each edit changed.

Edits have ``page_id``, ``rev_id``, ``edited_at``, ``is_deletion`` and ``text``. They may arrive out of
order and more than once; rows with the same ``rev_id`` are duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    date_from_unix_date,
    desc,
    isnotnull,
    isnull,
    lit,
    pmod,
    rint,
    size,
    struct,
    unix_micros,
    when,
)

from topicmill.operators.documents import page_terms
from topicmill.operators.ordering import with_lag
from topicmill.operators.ranking import top_per_group
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.storage import store_table

# Sort key for a page's revisions.
VERSION_COLUMNS = ("edited_at", "rev_id")

_MICROSECONDS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight = micros - pmod(micros, lit(_MICROSECONDS_PER_DAY))
    return date_from_unix_date(rint(midnight / _MICROSECONDS_PER_DAY).cast("int"))


def nullify_deleted_text(edits: DataFrame) -> DataFrame:
    """Set ``text`` to null for all deletions."""
    return edits.withColumn("text", when(~col("is_deletion"), col("text")))


def deduplicate_within_batches(edits: DataFrame) -> DataFrame:
    """Deduplicate by ``rev_id`` within each Arrow batch, without a shuffle. Also works on streams.

    Streaming ``dropDuplicates`` sends all duplicates of a revision to one task. This step shrinks a burst of
    duplicates by a factor of thousands before any work is spent on them. Only the ids are passed to Python.
    """

    @arrow_udf("boolean")
    def is_first(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[
            np.unique(ids.dictionary_encode("encode").indices, return_index=True)[1]
        ] = True
        return pa.array(mask)

    return edits.filter(is_first.asNondeterministic()("rev_id"))


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit per page. Each task shuffles one row per page, however often it is edited."""
    return top_per_group(
        edits, ["page_id"], [desc(name) for name in VERSION_COLUMNS], 1, "recency"
    ).drop("recency")


def select_latest_edits(
    edits: DataFrame, stored: DataFrame, cut_down: bool = True
) -> DataFrame:
    """Return the latest edit of each page, if it is newer than the page's row in ``stored``.

    That row is included as the struct ``stored``, which is null for a new page. ``cut_down`` first semi-joins
    the stored table to the edited pages, which avoids shuffling it when the feed is small enough to broadcast.
    This costs an extra pass over the edits; disable it if ``stored`` is shuffled by page anyway.
    """
    candidates = (
        stored.join(edits.select("page_id").distinct(), "page_id", "left_semi")
        if cut_down
        else stored
    )
    existing = candidates.select("page_id", struct(*stored.columns).alias("stored"))
    existing_version = struct(
        *(col("stored")[name].alias(name) for name in VERSION_COLUMNS)
    )
    joined = latest_edits(edits).join(existing, "page_id", "left")
    return joined.filter(
        isnull("stored") | (struct(*VERSION_COLUMNS) > existing_version)
    )


def compute_term_changes(edits: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count each revision's distinct terms, and those added and removed since the page's previous revision.

    The lag is computed without the text. Terms are then joined on the revision id, which is unique, so
    heavily edited pages cause no skew. A page's first revision joins on its own id and ignores the match,
    because a null join key would send the first revisions of all pages to one task.
    """
    versions = edits.select("page_id", *VERSION_COLUMNS).distinct()
    lagged = with_lag(versions, "page_id", VERSION_COLUMNS, "rev_id", "previous_rev_id")

    texts = nullify_deleted_text(edits).select("rev_id", "text")
    distinct_terms = page_terms(texts, lexicon).select(
        "rev_id", array_distinct("terms").alias("terms")
    )
    # Never broadcast: similar revisions compress well, so their on-disk size understates their in-memory size.
    terms = store_table(distinct_terms.dropDuplicates(["rev_id"]), "terms").hint(
        "merge"
    )
    current = lagged.join(terms, "rev_id").withColumn(
        "lookup_id", coalesce("previous_rev_id", "rev_id")
    )
    paired = current.join(terms.toDF("lookup_id", "before"), "lookup_id", "left")

    prev_terms = when(isnotnull("previous_rev_id"), col("before")).otherwise(
        array().cast("array<string>")
    )
    return paired.select(
        "rev_id",
        "page_id",
        "previous_rev_id",
        size("terms").alias("n_terms"),
        size(array_except("terms", prev_terms)).alias("n_added"),
        size(array_except(prev_terms, "terms")).alias("n_removed"),
    )
