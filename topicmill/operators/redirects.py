"""Resolve redirect chains to their final target pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, struct, when

from topicmill.functions.links import normalise_title, redirect_target
from topicmill.functions.markup import is_redirect
from topicmill.sources.storage import IterationCheckpoint, materialise


def _resolve_first_hops(pages: DataFrame) -> DataFrame:
    """Join each redirect to its direct target page; ``status`` is null if the target is also a redirect."""
    text, page_id = col("text"), col("page_id")
    target = when(is_redirect(text), redirect_target(text))
    nodes = materialise(
        pages.select(
            page_id,
            normalise_title(col("title")).alias("title"),
            target.alias("target"),
        )
    )
    title_lookup = nodes.groupBy(col("title").alias("target")).agg(
        F.min(page_id).alias("reached"),
        min_by(isnull("target"), page_id).alias("is_final"),
    )
    hops = nodes.filter("target IS NOT NULL").join(
        materialise(title_lookup), "target", "left"
    )
    status = when(isnull("reached"), "broken").when(col("is_final"), "resolved")
    return hops.select(
        page_id,
        "target",
        status.alias("status"),
        "reached",
        lit(1).cast("bigint").alias("hops"),
    )


def _double_chains(chains: DataFrame) -> DataFrame:
    """Run one pointer-jumping step: extend each pending chain by the chain of the redirect it has reached."""
    successors = chains.select(
        col("page_id").alias("reached"),
        struct("status", "reached", "hops").alias("ahead"),
    )
    joined = chains.filter("status IS NULL").join(successors, "reached")
    extended = joined.selectExpr(
        "page_id",
        "target",
        "ahead.status",
        "ahead.reached",
        "hops + ahead.hops AS hops",
    )
    return chains.filter("status IS NOT NULL").unionByName(extended)


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Resolve each redirect in ``(page_id, title, text)`` to its final target.

    ``status`` is ``resolved``, ``broken`` (missing page) or ``loop``. Chains double in length with each
    iteration. At least one chain terminates per iteration while any acyclic chain is pending, so once none
    terminates, the rest are loops. Both sides of every join are materialised, which lets adaptive query
    execution (AQE) split the skewed partition when many redirects lead to the same page.
    """
    is_pending = isnull("status")
    checkpoint = IterationCheckpoint("redirects")
    chains, n_pending = checkpoint.store_counting(
        _resolve_first_hops(pages), is_pending
    )
    prev_n_pending = None
    while n_pending not in (0, prev_n_pending):
        prev_n_pending = n_pending
        chains, n_pending = checkpoint.store_counting(
            _double_chains(chains), is_pending
        )

    is_resolved = col("status") == "resolved"
    return chains.select(
        "page_id",
        "target",
        coalesce("status", lit("loop")).alias("status"),
        when(is_resolved, col("reached")).alias("final_page_id"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
    )


def propagate_to_redirects(page_values: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return ``page_values`` (one row per ``page_id``) plus a copy for each redirect resolving to that page.

    ``source_page_id`` identifies the page that a row's values come from.
    """
    source_rows = materialise(page_values).selectExpr("page_id AS source_page_id", "*")
    resolved = redirects.filter("status = 'resolved'").selectExpr(
        "page_id", "final_page_id AS source_page_id"
    )
    return source_rows.unionByName(
        resolved.join(source_rows.drop("page_id"), "source_page_id")
    )
