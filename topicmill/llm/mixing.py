"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled once per epoch, concatenated and split into blocks of a fixed word count.
Each schedule slot is assigned to the source whose cumulative weight interval contains the slot's van der Corput
point, and a source's n-th slot takes its n-th block. Every contiguous range of the mix therefore matches the
target proportions to within a few blocks. Only sizes and ids are shuffled, never the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    conv,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    reverse,
    row_number,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from topicmill.llm.columns import (
    document_key,
    select_documents_by_key,
    text_or_empty,
    words,
)
from topicmill.sources.storage import store_table

# The sources table is ranked in a single task and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    ``sizes``: one row per document, with ``row`` (a unique id), ``key``, ``source_rank`` and ``size`` in words.
    ``sources``: one row per source, with ``source_rank``, ``source``, ``source_size``, ``weight`` and ``target``
    in words.
    ``spans``: the mix itself, to be sorted by ``slot`` and ``offset``. Each span covers ``n_words`` words of the
    document (``row``, ``key``), starting at ``first_word``, in its source's ``epoch``. Slot numbers have gaps.
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per document."""
        words_taken = self.spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
        joined = self.sizes.join(broadcast(self.sources), "source_rank").join(
            words_taken, "row", "left"
        )
        return joined.fillna({"taken": 0}).select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self, documents: DataFrame, in_order: bool = True) -> DataFrame:
        """Return the sampled documents with all their columns, one row per occurrence, in schedule order.

        The document that crosses a source's target is included if at least half of it is sampled. If order does
        not matter, ``in_order=False`` avoids one of the two shuffles of the text.
        """
        is_taken = 2 * F.sum("n_words") >= F.max("size")
        start = F.min(struct("slot", "offset")).alias("start")
        copies = (
            self.spans.groupBy("row", "key", "epoch")
            .agg(start, is_taken.alias("is_taken"))
            .filter("is_taken")
        )
        selected = select_documents_by_key(
            documents, document_key("source", "text"), copies
        )
        return (
            selected.orderBy("start.slot", "start.offset") if in_order else selected
        ).select("document.*")


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Build a ``mix_sources`` weight expression that cycles ``weights`` over the sources in code point order."""
    return get(array(*map(lit, weights)), col("source_rank") % len(weights))


def mix_sources(
    documents: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``documents`` (``doc_id``, ``source``, ``text``) with ``total_share`` times their word count.

    ``weight`` is an expression over ``source``, ``source_rank`` (zero-based), ``source_size`` and ``n_documents``.
    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others by
    weight. Each source contributes exactly its target, rounded to a whole word. The mix is deterministic for the
    same rows and seed.

    A null source is treated as a separate source and ranked last. Null or negative weights count as 0. Null and
    empty texts have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows and rows without
    an id are treated as regular documents. Empty input produces an empty mix. Other columns are ignored.
    """
    if min(total_share, max_epochs) < 0 or block_words < 1:
        raise ValueError(
            "total_share and max_epochs must not be negative, and a block needs a word"
        )
    word_count = size(words(text_or_empty())).cast("long").alias("size")
    row_id = monotonically_increasing_id().alias("row")
    doc_sizes = store_table(
        documents.select(row_id, document_key("source", "text"), "source", word_count),
        "sizes",
    )

    sources = _with_word_targets(
        _compute_source_weights(doc_sizes, weight), total_share, max_epochs
    )
    quota = least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
        "long"
    )
    sources = store_table(sources.withColumn("quota", quota), "targets")

    ranks = broadcast(sources.select(col("source").alias("name"), "source_rank"))
    sizes = doc_sizes.join(ranks, col("source").eqNullSafe(col("name"))).select(
        "row", "key", "source_rank", "size"
    )
    spans = _build_block_spans(sizes, sources, block_words, seed).join(
        _schedule_blocks(sources, block_words), ["source_rank", "block"]
    )
    return MixPlan(sizes, sources, spans)


def _compute_source_weights(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    ranked = sources.withColumn(
        "source_rank", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    return ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))


def _with_word_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, up to each source's cap (water-filling).

    Sources saturate in order of cap / weight. Assuming all earlier sources are saturated, each source yields a
    candidate water level: the remaining words divided by the remaining weight. The actual level is their maximum.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    asc_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source_rank")
    desc_window = Window.orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("source_rank")
    )
    global_window = Window.partitionBy()
    words_left = F.sum("source_size").over(global_window) * float(total_share) - (
        F.sum(cap).over(asc_window) - cap
    )
    levels = sources.withColumn(
        "level", try_divide(words_left, F.sum(weight).over(desc_window))
    )
    level = zeroifnull(F.max("level").over(global_window))
    return levels.withColumn("target", least(cap, weight * level)).drop("level")


def _with_prefix_sum(
    df: DataFrame, order: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` per source, ordered by ``part`` and then ``order``.

    Each task processes a single part or the per-part totals, never an entire source.
    """
    part_totals = df.groupBy("source_rank", "part").agg(F.sum(amount).alias("total"))
    part_offset = F.sum("total").over(
        Window.partitionBy("source_rank").orderBy("part")
    ) - col("total")
    offsets = part_totals.select("source_rank", "part", part_offset.alias(name))
    window = (
        Window.partitionBy("source_rank", "part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_in_part = F.sum(amount).over(window) - amount
    return df.join(offsets, ["source_rank", "part"]).withColumn(
        name, col(name) + offset_in_part
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a source and one of its blocks to each ``slot``.

    In units of blocks, the first 2^n van der Corput points are the n-bit reversals of the slot numbers. They cover
    each block of the cumulative weights exactly once; slots whose point is past the last block are unused.
    """
    n_blocks = expr(f"(quota + {block_words - 1}) DIV {block_words}")
    end = F.sum(n_blocks).over(Window.orderBy("source_rank"))
    intervals = sources.filter("quota > 0").select(
        "source_rank", (end - n_blocks).alias("low"), (end - 1).alias("high")
    )
    last_point, n_sources = intervals.agg(zeroifnull(F.max("high")), count("*")).first()
    bits = max(1, last_point.bit_length())

    # Using about one bucket per source turns the range join into an equi-join with few candidates per point.
    bucket_bits = max(0, bits - n_sources.bit_length())
    bucket_ids = sequence(
        shiftright("low", bucket_bits), shiftright("high", bucket_bits)
    )
    buckets = broadcast(intervals.withColumn("cell", explode(bucket_ids)))
    point = conv(reverse(lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    slots = (
        sources.sparkSession.range(1 << bits).toDF("slot").withColumn("point", point)
    )
    slots = slots.withColumns(
        {
            "cell": shiftright("point", bucket_bits),
            "part": shiftright("slot", bits // 2),
        }
    )
    assigned = (
        slots.join(buckets, "cell")
        .filter("point BETWEEN low AND high")
        .select("slot", "source_rank", "part")
    )
    return _with_prefix_sum(assigned, ["slot"], lit(1), "block").drop("part")


def _build_block_spans(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each ``block`` of each source's shuffled stream."""
    quotas = broadcast(
        sources.filter("quota > 0").select(
            "source_rank", "source_size", "n_documents", "quota"
        )
    )
    epochs = explode(sequence(lit(0), expr("CAST((quota - 1) DIV source_size AS INT)")))
    copies = (
        sizes.filter("size > 0").join(quotas, "source_rank").withColumn("epoch", epochs)
    )

    n_parts = ceil(sqrt("n_documents"))
    shuffled = copies.withColumn("lot", xxhash64(lit(seed), "epoch", "key"))
    shuffled = shuffled.withColumn(
        "part", col("epoch") * n_parts + pmod("lot", n_parts)
    )
    stream = _with_prefix_sum(
        shuffled.drop("source_size", "n_documents"),
        ["lot", "key", "row"],
        col("size"),
        "begin",
    )
    stream = stream.filter("begin < quota").withColumn(
        "stop", least(col("begin") + col("size"), "quota")
    )

    block_ids = explode(
        expr(f"sequence(begin DIV {block_words}, (stop - 1) DIV {block_words})")
    )
    block_begin = col("block") * block_words
    span_begin = greatest("begin", block_begin)
    span_stop = least("stop", block_begin + block_words)
    return stream.withColumn("block", block_ids).select(
        *("source_rank", "block", "row", "key", "size", "epoch"),
        (span_begin - block_begin).alias("offset"),
        (span_begin - col("begin")).alias("first_word"),
        (span_stop - span_begin).alias("n_words"),
    )
