"""Score documents by cross-entropy difference between two language models (Moore and Lewis, 2010).

One bigram model is trained on the target documents and a background model on all documents. To keep them
comparable, both use the target vocabulary and the same n-gram order and smoothing, and background counts are scaled
down to the target size so that neither benefits from more data. Scoring is leave-one-out for both models;
otherwise each would favour the documents it was trained on.

The vocabulary and all counts are exact and stay distributed. The corpus is materialised once as blocks, each with
its own word dictionary. Each block's partial word counts are shuffled to hash-partitioned shards, which return
global ids and counts; the same is then done for the distinct bigrams of those ids. Even the most frequent word or
bigram is therefore shuffled once per block rather than once per occurrence. All rows hold packed arrays.
"""

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, monotonically_increasing_id

from topicmill.llm.batches import (
    as_bytes,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    find_run_offsets,
    split_batches_by_bytes,
)
from topicmill.sources.storage import store_table

# Reserved ids for the document boundary token (stored as the empty word) and for out-of-vocabulary words.
BOUNDARY, UNKNOWN, _FIRST_WORD = 0, 1, 2
_MODELS = ("target", "background")

_SPACE, _PUNCTUATION, _LETTER = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION

# Odd constant for multiplicative hashing, which spreads 64-bit values evenly across hash ranges.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Longer words are replaced by their SHA-256 digest, so a huge word present in every block cannot skew its shard.
_MAX_TOKEN_BYTES = 100


@dataclass(frozen=True)
class BigramSettings:
    """Settings shared by the target and background models.

    The vocabulary holds tokens that occur at least ``min_count`` times in the target; the rest map to ``UNKNOWN``.
    For a smaller model, ``vocabulary_size`` limits it to the most frequent words, breaking ties by byte order
    (of the digest, for words over 100 bytes). Bigram probabilities are smoothed towards the unigram distribution
    with a total pseudo-count of ``smoothing``. ``block_bytes`` is the amount of text processed per block.
    """

    vocabulary_size: int | None = None
    min_count: int = 2
    smoothing: float = 1000.0
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if (self.vocabulary_size or 0) < 0 or self.smoothing <= 0:
            raise ValueError(
                "the vocabulary's size must not be negative, and smoothing must be positive"
            )


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. A token is a run of ASCII punctuation, or a run of
    bytes that are neither ASCII punctuation nor ASCII whitespace."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_start[offsets] = True
    in_token = byte_classes != _SPACE
    starts = np.flatnonzero(np.append(is_start[:-1][in_token], True))
    return to_binary_array(data[in_token], starts), np.searchsorted(
        np.flatnonzero(is_start[:-1] & in_token), offsets
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers in the narrowest dtype that fits. Byte shuffling improves compression."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(byte_planes, axis=1).ravel().view(f"u{packed[0]}")


def _pack_parts(
    arrays: dict[str, np.ndarray], offsets: np.ndarray
) -> dict[str, list[bytes]]:
    return {
        name: [_pack(part) for part in np.split(array, offsets[1:-1])]
        for name, array in arrays.items()
    }


def _unpack_parts(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column into its concatenated values and row offsets."""
    parts = [_unpack(packed) for packed in column.to_pylist()]
    return np.concatenate(parts, dtype=np.int64, casting="unsafe"), lengths_to_offsets(
        [len(part) for part in parts]
    )


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return _unpack_parts(column)[0]


def _pack_words(parts: list[pa.Array]) -> dict[str, list[bytes]]:
    buffers = [get_bytes_and_offsets(words) for words in parts]
    return {
        "spellings": [zstandard.compress(data.tobytes(), 1) for data, _ in buffers],
        "sizes": [_pack(np.diff(offsets)) for _, offsets in buffers],
    }


def _unpack_words(rows: pa.Table | pa.RecordBatch) -> pa.Array:
    data = b"".join(map(zstandard.decompress, rows["spellings"].to_pylist()))
    return to_binary_array(
        np.frombuffer(data, np.uint8), lengths_to_offsets(_unpack_all(rows["sizes"]))
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted non-negative keys and their original indices. A bit-packed sort is much faster than ``argsort``."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        indices = np.argsort(keys, kind="stable")
        return keys[indices], indices
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, (packed & (1 << index_bits) - 1).astype(np.uint32)


def _dictionary_encode(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index into it."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def _encode_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair of 31-bit integers as a unique composite key."""
    return first.astype(np.int64) * (int(second.max()) + 1) + second


def _partition_by_hash(
    hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition 32-bit hashes, returning the non-empty shard ids, the indices sorted by shard, and shard offsets."""
    shards, order = _sort_with_indices(hashes.astype(np.int64) * n_shards >> 32)
    offsets = find_run_offsets(shards)
    return shards[offsets[:-1]], order, offsets


@dataclass(frozen=True)
class _Block:
    """A block of tokenised documents, each ending in a boundary token. ``owners`` maps tokens to documents.

    Each token is an index into ``ids``, the sorted global ids of the block's words.
    """

    ids: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray
    in_target: np.ndarray

    @classmethod
    def of(cls, row: pa.Table, vocab: pa.Table) -> "_Block":
        tokens, lengths, in_target = (
            _unpack(row[name][0].as_py()) for name in ("tokens", "lengths", "in_target")
        )
        ids = np.full(int(tokens.max()) + 1, UNKNOWN)
        ids[_unpack_all(vocab["places"])] = _unpack_all(vocab["ids"])
        ids, inverse = np.unique(ids, return_inverse=True)
        doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        return cls(
            ids, inverse.astype(np.int32)[tokens], doc_indices, in_target.astype(bool)
        )

    @property
    def contexts(self) -> np.ndarray:
        return np.roll(self.tokens, 1)

    def sorted_bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        return _sort_with_indices(_encode_pair_keys(self.contexts, self.tokens))

    def bigram_ids(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "contexts": self.ids[self.contexts[indices]],
            "words": self.ids[self.tokens[indices]],
        }

    def bigram_hashes(self, indices: np.ndarray) -> np.ndarray:
        contexts, words = (
            ids.view(np.uint64) for ids in self.bigram_ids(indices).values()
        )
        return (contexts * _HASH_MULTIPLIER + words) * _HASH_MULTIPLIER >> 32

    def own_counts(self, keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of each token's key."""
        run_lengths = np.diff(find_run_offsets(keys, self.owners[indices]))
        counts = np.empty(len(keys), np.int32)
        counts[indices] = np.repeat(run_lengths, run_lengths)
        return counts


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace long words with their digests, prefixed with a space so they cannot collide with real tokens."""
    is_long = pc.greater(pc.binary_length(words), _MAX_TOKEN_BYTES)
    digests = [
        b" " + hashlib.sha256(word).digest() for word in as_bytes(words.filter(is_long))
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests)) if digests else words


def _encode_corpus(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Materialise the corpus as blocks with unique ids, dictionary-encoding the tokens within each block."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", block_bytes):
            tokens, offsets = tokenise(batch["text"])
            words, indices = _dictionary_encode(tokens)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "tokens": [_pack(np.insert(indices + 1, offsets[1:], BOUNDARY))],
                    "lengths": [_pack(np.diff(offsets) + 1)],
                    "in_target": [_pack(np.array(batch["in_target"], np.uint8))],
                    **_pack_words(
                        [pa.concat_arrays([pa.array([b""]), _hash_long_words(words)])]
                    ),
                }
            )

    packed_fields = "tokens binary, lengths binary, in_target binary, spellings binary, sizes binary"
    blocks = documents.mapInArrow(
        encode, f"doc_ids array<{documents.dtypes[0][1]}>, {packed_fields}"
    )
    return store_table(
        blocks.withColumn("block", monotonically_increasing_id()), "tokens"
    )


def _partition_words_by_shard(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Return a row per ``block`` and ``shard`` with its words, block-local indices (``places``) and partial counts."""

    def count_block_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            tokens, lengths, in_target = (
                _unpack_all(row[name]) for name in ("tokens", "lengths", "in_target")
            )
            words = _unpack_words(row)
            hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, as_bytes(words)), np.uint32, len(words)
            )
            shards, order, offsets = _partition_by_hash(hashes, n_shards)
            target_counts = np.bincount(
                tokens[np.repeat(in_target > 0, lengths)], minlength=len(words)
            )
            arrays = {
                "places": order,
                "target": target_counts[order],
                "background": np.bincount(tokens)[order],
            }
            packed_words = _pack_words(
                [words.take(order[start:stop]) for start, stop in pairwise(offsets)]
            )
            key_columns = {
                "block": pa.repeat(row["block"][0], len(shards)),
                "shard": shards,
            }
            yield pa.record_batch(
                key_columns | packed_words | _pack_parts(arrays, offsets)
            )

    packed_fields = "spellings binary, sizes binary, places binary, target binary, background binary"
    return blocks.drop("doc_ids").mapInArrow(
        count_block_words, f"block long, shard long, {packed_fields}"
    )


def _aggregate_word_counts(
    shard: pa.Table,
) -> tuple[pa.Array, np.ndarray, dict[str, np.ndarray]]:
    """Return a shard's distinct words, each input word's index into them, and their total counts per model."""
    words, word_indices = _dictionary_encode(_unpack_words(shard))
    counts = {name: np.zeros(len(words), np.int64) for name in _MODELS}
    for name in _MODELS:
        np.add.at(counts[name], word_indices, _unpack_all(shard[name]))
    return words, word_indices, counts


def _compute_vocabulary_cutoff(
    partial_counts: DataFrame, settings: BigramSettings
) -> tuple[int, bytes]:
    """Return the target count a word must exceed to enter the vocabulary, and the last word included on a tie."""
    threshold = max(1, settings.min_count) - 1
    if settings.vocabulary_size is None:
        return threshold, b""
    if settings.vocabulary_size == 0:
        return np.iinfo(np.int64).max, b""

    def sum_target_counts(shard: pa.Table) -> pa.Table:
        words, _, counts = _aggregate_word_counts(shard)
        return pa.table({"n": counts["target"], "word": words})

    counts = partial_counts.groupBy("shard").applyInArrow(
        sum_target_counts, "n long, word binary"
    )
    ranked = counts.filter((col("n") > threshold) & (length("word") > 0)).orderBy(
        desc("n"), "word"
    )
    cutoff = ranked.limit(settings.vocabulary_size).orderBy("n", desc("word")).first()
    return (cutoff["n"], bytes(cutoff["word"])) if cutoff else (threshold, b"")


def _build_vocabulary(
    partial_counts: DataFrame, n_shards: int, settings: BigramSettings
) -> tuple[DataFrame, Row]:
    """Materialise the ``places``, ``ids`` and global counts of in-vocabulary words per ``block`` and ``shard``.

    Returns that table and a row with the vocabulary size (``n_words``) and each model's total and unknown token counts.
    """
    cutoff_count, cutoff_word = _compute_vocabulary_cutoff(partial_counts, settings)

    def build_shard_vocab(shard: pa.Table) -> pa.Table:
        words, word_indices, counts = _aggregate_word_counts(shard)
        is_boundary = pc.binary_length(words).to_numpy() == 0
        wins_tie = pc.less_equal(words, cutoff_word).to_numpy(zero_copy_only=False)
        vocab_indices = np.flatnonzero(
            (counts["target"] + wins_tie > cutoff_count) & ~is_boundary
        )
        # Ids are interleaved across shards. Frequent words get the smallest ids, which compress best.
        ranked = vocab_indices[
            np.argsort(-counts["background"][vocab_indices], kind="stable")
        ]
        ids = np.where(is_boundary, BOUNDARY, UNKNOWN)
        ids[ranked] = (
            _FIRST_WORD + shard["shard"][0].as_py() + n_shards * np.arange(len(ranked))
        )

        local_indices, offsets = _unpack_parts(shard["places"])
        is_known = ids[word_indices] != UNKNOWN
        arrays = {
            name: array[word_indices[is_known]]
            for name, array in ({"ids": ids} | counts).items()
        }
        columns = _pack_parts(
            {"places": local_indices[is_known]} | arrays,
            lengths_to_offsets(is_known)[offsets],
        )
        totals = [
            len(ranked),
            *(
                part.sum()
                for freqs in counts.values()
                for part in (freqs, freqs[ids == UNKNOWN])
            ),
        ]
        columns |= {
            name: np.full(len(shard), total)
            for name, total in zip(total_columns, totals)
        }
        return pa.table({name: shard[name] for name in ("block", "shard")} | columns)

    total_columns = [
        "n_words",
        *(f"{name}_{kind}" for name in _MODELS for kind in ("tokens", "unknown")),
    ]
    schema = "block long, shard long, places binary, ids binary, target binary, background binary"
    schema += "".join(f", {name} long" for name in total_columns)
    vocab = store_table(
        partial_counts.groupBy("shard").applyInArrow(build_shard_vocab, schema),
        "known-words",
    )
    shard_totals = vocab.select("shard", *total_columns).distinct()
    return (
        vocab.drop(*total_columns),
        shard_totals.agg(*(F.sum(name).alias(name) for name in total_columns)).first(),
    )


def _count_bigrams(blocks: DataFrame, vocab: DataFrame, n_shards: int) -> DataFrame:
    """Return a row per ``block`` and ``shard`` with the global counts of its distinct bigrams, in bigram order."""

    def count_block_bigrams(row: pa.Table, block_vocab: pa.Table) -> pa.Table:
        block = _Block.of(row, block_vocab)
        keys, indices = block.sorted_bigrams()
        runs = find_run_offsets(keys)
        starts = indices[runs[:-1]]
        target_cumsum = lengths_to_offsets(block.in_target[block.owners[indices]])[runs]
        shards, order, offsets = _partition_by_hash(
            block.bigram_hashes(starts), n_shards
        )
        counts = {
            "target": np.diff(target_cumsum)[order],
            "background": np.diff(runs)[order],
        }
        key_columns = {
            "block": pa.repeat(row["block"][0], len(shards)),
            "shard": shards,
        }
        return pa.table(
            key_columns | _pack_parts(block.bigram_ids(starts[order]) | counts, offsets)
        )

    def merge_counts(shard: pa.Table) -> pa.Table:
        words, offsets = _unpack_parts(shard["words"])
        contexts = _dictionary_encode(_unpack_all(shard["contexts"]))[1]
        words = _dictionary_encode(words)[1]
        keys, indices = _sort_with_indices(_encode_pair_keys(contexts, words))
        runs = find_run_offsets(keys)
        columns = {name: shard[name] for name in ("block", "shard")}
        for name in _MODELS:
            counts = _unpack_all(shard[name])
            counts[indices] = np.repeat(
                np.add.reduceat(counts[indices], runs[:-1]), np.diff(runs)
            )
            columns |= _pack_parts({name: counts}, offsets)
        return pa.table(columns)

    key_fields = "block long, shard long"
    count_fields = "target binary, background binary"
    grouped = blocks.groupBy("block").cogroup(
        vocab.select("block", "places", "ids").groupBy("block")
    )
    partial = grouped.applyInArrow(
        count_block_bigrams,
        f"{key_fields}, contexts binary, words binary, {count_fields}",
    )
    return partial.groupBy("shard").applyInArrow(
        merge_counts, f"{key_fields}, {count_fields}"
    )


def _score_block(
    block: _Block,
    vocab: pa.Table,
    bigram_counts: pa.Table,
    n_shards: int,
    totals: Row,
    smoothing: float,
) -> dict[str, np.ndarray]:
    """Compute each document's bits per token under both models, excluding its own counts from those trained on it.

    ``scale`` is the number of occurrences in a model equivalent to one occurrence in a target-sized corpus.
    """
    keys, indices = block.sorted_bigrams()
    runs = find_run_offsets(keys)
    lengths = np.bincount(block.owners)
    _, shard_order, _ = _partition_by_hash(
        block.bigram_hashes(indices[runs[:-1]]), n_shards
    )
    known_tokens = np.searchsorted(block.ids, _unpack_all(vocab["ids"]))
    doc_bigrams = block.own_counts(keys, indices)
    doc_unigrams = block.own_counts(*_sort_with_indices(block.tokens))
    scores = {"in_target": block.in_target, "n_tokens": lengths}
    for name, doc_in_model in zip(_MODELS, (block.in_target, lengths > 0)):
        counts = np.full(len(block.ids), totals[f"{name}_unknown"])
        run_counts = np.empty(len(shard_order))
        counts[known_tokens], run_counts[shard_order] = _unpack_all(
            vocab[name]
        ), _unpack_all(bigram_counts[name])
        bigrams = np.empty(len(keys))
        token_in_model = doc_in_model[block.owners]
        bigrams[indices] = np.repeat(run_counts, np.diff(runs))
        bigrams -= doc_bigrams * token_in_model
        unigrams = counts[block.tokens] - doc_unigrams * token_in_model
        scale = max(1, totals[f"{name}_tokens"]) / max(1, totals["target_tokens"])
        unigram_totals = (
            totals[f"{name}_tokens"]
            - lengths * doc_in_model
            + scale * (_FIRST_WORD + totals["n_words"])
        )
        bigrams += scale * smoothing * (unigrams + scale) / unigram_totals[block.owners]
        # Context counts equal unigram counts, since each word occurrence is the context of exactly one bigram.
        context_counts = np.roll(unigrams, 1)
        context_counts[lengths_to_offsets(lengths)[:-1]] = (
            counts[BOUNDARY] - doc_in_model
        )
        bigrams /= context_counts + scale * smoothing
        scores[f"{name}_bits"] = (
            -np.add.reduceat(np.log2(bigrams), lengths_to_offsets(lengths)[:-1])
            / lengths
        )
    return scores


def cross_entropy_difference(
    documents: DataFrame, in_target: Column, settings: BigramSettings = BigramSettings()
) -> DataFrame:
    """Score each row of ``documents`` (``doc_id``, ``text``) against the rows where ``in_target`` is true.

    Returns ``doc_id``, ``in_target``, ``n_tokens`` (including the boundary token), per-token ``target_bits`` and
    ``background_bits``, and their difference as ``score``. Lower scores mean greater similarity to the
    target. To use an external target corpus, union it with the documents and flag its rows.

    Null text is treated as empty, so only its boundary token is scored. Texts and words are never truncated. A null
    ``in_target`` is treated as false; with no target rows, all words are unknown. Duplicate rows are each counted and
    returned, and null ids are passed through. Empty input returns no rows. Other columns are ignored.
    """
    labelled = documents.select(
        "doc_id", "text", in_target.eqNullSafe(True).alias("in_target")
    )
    encoded = _encode_corpus(labelled, settings.block_bytes)
    n_shards = max(1, encoded.count())
    vocab, totals = _build_vocabulary(
        _partition_words_by_shard(encoded, n_shards), n_shards, settings
    )
    blocks = encoded.drop("spellings", "sizes")
    counts = vocab.unionByName(
        _count_bigrams(blocks, vocab, n_shards), allowMissingColumns=True
    )

    def score(row: pa.Table, ngrams: pa.Table) -> pa.Table:
        block_vocab = ngrams.filter(ngrams["ids"].is_valid())
        bigrams = ngrams.filter(ngrams["ids"].is_null())
        block = _Block.of(row, block_vocab)
        scores = _score_block(
            block,
            block_vocab,
            bigrams.sort_by("shard"),
            n_shards,
            totals,
            settings.smoothing,
        )
        return pa.table({"doc_id": row["doc_ids"].combine_chunks().flatten()} | scores)

    score_fields = (
        "in_target boolean, n_tokens long, target_bits double, background_bits double"
    )
    schema = f"doc_id {labelled.dtypes[0][1]}, {score_fields}"
    scored = (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score, schema)
    )
    return scored.withColumn("score", col("target_bits") - col("background_bits"))
