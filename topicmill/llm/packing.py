"""Best-fit packing of documents into training sequences, with a bound on the optimality gap.

Only documents longer than a sequence are split. Pieces that fill a sequence skip packing. The rest are hashed
into partitions of bounded size, each packed with best-fit decreasing and compared with a lower bound. All bounds
use the dual-feasible function that is tightest for the whole corpus, so they are additive: a partition that meets
its bound is optimal, has no spare capacity another could use, and is final. Partitions with a gap are merged into
small groups and repacked, with a different grouping in each round. The rounds process only lengths, never token
ids.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from topicmill.llm import bin_packing
from topicmill.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    positions_within_groups,
    find_run_offsets,
    split_batches_by_bytes,
)
from topicmill.llm.skew import broadcast_if_small, build_lookup_table
from topicmill.llm.token_ids import Encoder
from topicmill.sources.storage import IterationCheckpoint, store_table

PARTNER_COUNT = 4

_PLACEMENT_SCHEMA = "item long, lot long, length long, partition long, sequence_id long, offset long, gap long"


def tokenise_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise ``documents`` (``doc_id``, ``text``), append ``end_id``, and split those longer than ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, and ``ids`` as little-endian uint32. Only a document's first piece may be shorter than the capacity.

    A null or empty text yields one piece containing only the end id; texts are encoded whole regardless of length.
    Duplicate rows are encoded separately, and a null id is passed through. Empty input produces no rows. Other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for a token")
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            token_ids, offsets = encoder.value.encode(batch["text"])
            n_full, remainder = np.divmod(np.diff(offsets), capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_full + 1)
            piece_idx = positions_within_groups(lengths_to_offsets(n_full + 1))
            lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": remainder[doc_idx] + 1 + piece_idx * capacity - lengths,
                "length": lengths,
                "ids": to_binary_array(
                    np.insert(token_ids, offsets[1:], end_id),
                    lengths_to_offsets(lengths),
                ),
            }
            yield pa.record_batch(columns)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(encode_batches, schema)


def _build_placements(
    items: pa.Table, bins: np.ndarray, dual_fn: np.ndarray
) -> pa.Table:
    """Assign bins round-robin to the items' partitions and compute each partition's optimality gap.

    Each sequence takes the id of its first item.
    """
    order = np.argsort(bins, kind="stable")
    items, bins = items.take(order), bins[order]
    lengths = items["length"].to_numpy()
    partition_ids = np.unique(items["partition"].to_numpy())
    bin_starts = find_run_offsets(bins)[bins]
    offsets = lengths_to_offsets(lengths)[:-1]

    partition_idx = bins % len(partition_ids)
    n_bins = np.bincount(
        np.arange(bins[-1] + 1) % len(partition_ids), minlength=len(partition_ids)
    )
    lower_bounds = [
        bin_packing.lower_bound(lengths[partition_idx == i], dual_fn)
        for i in range(len(partition_ids))
    ]
    placements = {
        "partition": partition_ids[partition_idx],
        "sequence_id": items["item"].take(bin_starts),
        "offset": offsets - offsets[bin_starts],
        "gap": (n_bins - lower_bounds)[partition_idx],
    }
    return pa.table(
        {name: items[name] for name in ("item", "lot", "length")} | placements
    )


def _plan_packing(
    items: DataFrame, counts: np.ndarray, partition_size: int, max_rounds: int
) -> DataFrame:
    """Compute the placement of each item (``item``, ``lot``, ``length``) and its partition's optimality gap.

    ``counts`` holds the number of items of each length.
    """
    capacity = len(counts) - 1
    dual_fn = bin_packing.select_dual_feasible_function(counts)
    sort_keys = [("lot", "ascending"), ("item", "ascending")]

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by(sort_keys)
        bins = bin_packing.best_fit_decreasing(partition["length"].to_numpy(), capacity)
        return _build_placements(partition, bins, dual_fn)

    def repack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(sort_keys)
        _, first_idx, bins = np.unique(
            group["sequence_id"].to_numpy(), return_index=True, return_inverse=True
        )
        bins = np.argsort(np.argsort(first_idx))[bins]
        return _build_placements(
            group,
            bin_packing.repack(group["length"].to_numpy(), bins, capacity),
            dual_fn,
        )

    n_partitions = max(1, math.ceil(counts.sum() / partition_size))
    checkpoint = IterationCheckpoint("placements")
    partitioned = items.withColumn("partition", pmod("lot", lit(n_partitions)))
    placements = checkpoint.store(
        partitioned.groupBy("partition").applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )
    for round_idx in range(max_rounds if n_partitions > 1 else 0):
        partitions_with_gap = (
            placements.filter("gap > 0").select("partition").distinct()
        )
        n_with_gap = partitions_with_gap.count()
        if n_with_gap < 2:
            break
        # This global window ranks only one row per partition.
        rank = (
            row_number().over(Window.orderBy(xxhash64("partition", lit(round_idx)))) - 1
        )
        groups = partitions_with_gap.withColumn(
            "meeting", rank % math.ceil(n_with_gap / PARTNER_COUNT)
        )
        to_repack = placements.join(broadcast_if_small(groups, n_with_gap), "partition")
        repacked = to_repack.groupBy("meeting").applyInArrow(
            repack_group, _PLACEMENT_SCHEMA
        )
        placements = checkpoint.store(
            repacked.unionByName(placements.filter("gap = 0"))
        )
        if n_with_gap <= PARTNER_COUNT:
            break
    return placements


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_size: int = 1 << 15, max_rounds: int = 3
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``, and any other columns) a position in a sequence.

    Adds or replaces ``sequence_id``, ``offset`` (contiguous from 0) and ``gap``. The gap is an upper bound on the
    sequences that could be saved in the piece's partition of about ``partition_size`` pieces; 0 proves it optimal.
    Repacking never increases the sequence count. Ties in length are broken by a hash of the document id and piece
    number, so the packing is independent of the input partitioning. Duplicate rows are placed separately. Raises
    ValueError if a length is null or not between 1 and the capacity. Empty input produces no rows.
    """
    indexed = pieces.drop("sequence_id", "offset", "gap").select(
        monotonically_increasing_id().alias("item"),
        xxhash64("doc_id", "piece", "length").alias("lot"),
        col("length").cast("long").alias("length"),
        struct("*").alias("row"),
    )
    stored = store_table(indexed, "pieces", compression="zstd")
    histogram = dict(
        stored.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")

    short_pieces = stored.filter(col("length") < capacity)
    counts = np.array([*(histogram.get(length, 0) for length in range(capacity)), 0])
    items = _salt_hot_keys(short_pieces.drop("row"), int(counts.sum()), partition_size)
    plan = _plan_packing(items, counts, partition_size, max_rounds)
    packed = (
        short_pieces.select("item", "row")
        .join(plan, "item")
        .select("row", "sequence_id", "offset", "gap")
    )
    full_pieces = stored.filter(col("length") == capacity).select(
        "row", "item", lit(0), lit(0)
    )
    return packed.union(full_pieces).select("row.*", "sequence_id", "offset", "gap")


def _salt_hot_keys(items: DataFrame, n_items: int, partition_size: int) -> DataFrame:
    """Give each copy of a heavily duplicated piece its own ``lot`` hash to avoid partition skew."""
    max_copies = max(1, partition_size // 16)
    hot_keys = build_lookup_table(items, "lot", count("*").alias("count")).filter(
        col("count") > max_copies
    )
    flagged = items.join(
        broadcast_if_small(hot_keys, n_items // max_copies), "lot", "left"
    )
    salted_key = when(isnull("count"), col("lot")).otherwise(xxhash64("item"))
    return flagged.select("item", salted_key.alias("lot"), "length")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``ids`` per ``sequence_id`` and list their ``doc_ids`` and ``lengths`` in order."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(parts)
    metadata_cols = col("parts.doc_id").alias("doc_ids"), col("parts.length").alias(
        "lengths"
    )
    return sequences.select("sequence_id", token_ids, *metadata_cols)
