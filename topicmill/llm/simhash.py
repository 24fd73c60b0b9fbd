"""SimHash near-duplicate detection using a distributed Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into equal shards, which form the lower levels of the index.
A routing index with one node per shard sends each fingerprint to the few shards that may contain a neighbour. Each
task searches a shard and reduces its edges to star graphs before emitting them. The search is exact: no match is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    isnull,
    lower,
    lpad,
    min_by,
    size,
    spark_partition_id,
    struct,
)

from topicmill.llm.batches import as_bytes, find_run_offsets, split_batches_by_bytes
from topicmill.llm.columns import document_key, select_documents_by_key
from topicmill.llm.components import find_connected_components, stars
from topicmill.llm.gray_index import GrayIndex, gray_rank
from topicmill.llm.skew import cogroup_with_salting, build_lookup_table
from topicmill.sources.storage import store_table

HASH_SEED = 42

_PROBES_PER_MEMBER = 32
_HASHES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle, maximum Hamming distance for a match, and maximum fingerprints per shard."""

    shingle_words: int = 3
    max_distance: int = 2
    shard_size: int = 1 << 17

    def __post_init__(self):
        if min(self.shingle_words, self.shard_size) < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words and shard_size must be positive, and max_distance must not be negative"
            )


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash as 8 little-endian bytes, by strict bitwise majority of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Short texts form a single shingle; blank texts hash to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``key`` and its ``fingerprint`` as a signed 64-bit integer."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            packed = b"".join(
                fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
            )
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": np.frombuffer(packed, "<i8")}
            )

    texts = documents.select(document_key("text"), "text")
    return texts.mapInArrow(
        hash_texts, texts.select("key").schema.add("fingerprint", "long")
    )


def _assign_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Assign each distinct fingerprint a ``shard`` by range-partitioning on Gray rank."""
    ranked = (
        df.select("fingerprint")
        .distinct()
        .withColumn("rank", gray_rank(col("fingerprint")))
    )
    partitioned = ranked.repartitionByRange(n_shards, "rank").sortWithinPartitions(
        "rank"
    )
    return store_table(
        partitioned.withColumn("shard", spark_partition_id()), "gray-shards"
    )


def _build_probes(shards: DataFrame, max_distance: int) -> DataFrame:
    """Batch query ``fingerprints`` by target ``shard``. Each shard probes only itself and later shards."""
    summary = (
        shards.groupBy("shard")
        .agg(bit_and("fingerprint"), bit_or("fingerprint"))
        .toArrow()
        .sort_by("shard")
    )
    shard_ids, and_bits, or_bits = (column.to_numpy() for column in summary.columns)
    routing_nodes = shards.sparkSession.sparkContext.broadcast(
        (shard_ids, and_bits, and_bits | ~or_bits)
    )

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids, patterns, masks = routing_nodes.value
        for batch in batches:
            index = GrayIndex(patterns.view(np.uint64), masks.view(np.uint64))
            codes = batch["fingerprint"].to_numpy()
            source_shards = batch["shard"].to_numpy()
            for query_idx, leaf_idx in index.search(
                codes.view(np.uint64), max_distance
            ):
                selected = np.flatnonzero(
                    shard_ids[leaf_idx] >= source_shards[query_idx]
                )
                selected = selected[np.argsort(leaf_idx[selected], kind="stable")]
                probe_codes = codes[query_idx[selected]]
                target_shards = shard_ids[leaf_idx[selected]]
                offsets = find_run_offsets(target_shards)
                probe_lists = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), probe_codes
                )
                routing_keys = {
                    "shard": target_shards[offsets[:-1]],
                    "salt": probe_codes[offsets[:-1]],
                }
                yield pa.record_batch(routing_keys | {"fingerprints": probe_lists})

    return shards.select("fingerprint", "shard").mapInArrow(
        route_probes, "shard int, salt long, fingerprints array<long>"
    )


def _build_similarity_edges(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build edges from larger to smaller fingerprints, preserving the connected components of all matching pairs."""

    def search_shard(shard_rows: pa.Table, probes: pa.Table) -> pa.Table:
        codes = shard_rows.sort_by("rank")["fingerprint"].to_numpy()
        queries = probes["fingerprints"].combine_chunks().flatten().to_numpy()
        edges = np.empty((2, 0), np.int64)
        pending = []
        n_pending = 0
        for query_idx, match_idx in GrayIndex(codes.view(np.uint64)).search(
            queries.view(np.uint64), settings.max_distance
        ):
            pending.append(np.stack([queries[query_idx], codes[match_idx]]))
            n_pending += len(match_idx)
            if n_pending > edges.shape[1] + settings.shard_size:
                edges = stars(np.hstack([edges, *pending]))
                pending = []
                n_pending = 0
        return pa.table(list(stars(np.hstack([edges, *pending]))), ["node", "root"])

    n_shards = max(1, math.ceil(df.count() / settings.shard_size))
    shards = _assign_shards(df, n_shards)
    probes = _build_probes(shards, settings.max_distance)
    max_load = _PROBES_PER_MEMBER * settings.shard_size
    groups = cogroup_with_salting(
        shards, probes, n_shards, size("fingerprints"), max_load
    )
    return groups.applyInArrow(search_shard, "node long, root long")


def cluster_fingerprints(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``group``, the smallest ``fingerprint`` in each row's connected component, to a materialised DataFrame.

    Fingerprints are deduplicated before indexing, so exact duplicates add no search cost.
    """
    roots = find_connected_components(_build_similarity_edges(df, settings)).toDF(
        "fingerprint", "group"
    )
    return df.join(roots, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )


def _cluster_documents(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    return cluster_fingerprints(
        store_table(fingerprints(documents, settings.shingle_words), "fingerprints"),
        settings,
    )


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the document's connected component, including its own.

    Null, empty and blank texts have a zero fingerprint and are therefore grouped together. Texts are never truncated.
    Tied bits resolve to 0. Duplicate rows are preserved. Rows with null ids are clustered normally, and a group with
    only null ids has a null ``component_id``. Empty input produces empty output. Other columns are ignored.
    """
    clustered = _cluster_documents(documents, settings)
    component_ids = build_lookup_table(
        clustered, "group", F.min("key.doc_id").alias("component_id")
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clustered.join(component_ids, "group").select(
        "key.doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per ``find_near_duplicate_groups`` group, choosing the smallest id and preserving all columns."""
    min_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("key")
    canonical_keys = (
        _cluster_documents(documents, settings)
        .groupBy("group")
        .agg(min_key)
        .select("key")
    )
    return select_documents_by_key(
        documents, document_key("text"), canonical_keys
    ).select("document.*")
