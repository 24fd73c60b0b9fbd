import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod

from tests.llm import naive
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    create_df,
    grouped,
    collect_tuples,
)
from topicmill.llm import bin_packing, packing, queries
from topicmill.llm.token_ids import Encoder

# Synthetic text fragments that exercise edge cases in the split regex.
FRAGMENTS = [
    *"aZ9.'!_   é漢😀\x00\x1c\x85\xa0 　́﻿\n\t",
    "\r\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoders():
    return {
        name: Encoder(naive.tokenizer_file(name))
        for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
    }


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoders, texts):
    for name, encoder in encoders.items():
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        expected = [
            naive.tokenizer(name).encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def lower_bound(lengths, capacity):
    return bin_packing.lower_bound(
        lengths,
        bin_packing.select_dual_feasible_function(
            np.bincount(lengths, minlength=capacity + 1)
        ),
    )


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 24).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=8)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1], np.int64)
    bins = bin_packing.best_fit_decreasing(lengths, capacity)
    assert (np.bincount(bins, lengths) <= capacity).all()
    bound = lower_bound(lengths, capacity)
    assert (
        math.ceil(lengths.sum() / capacity)
        <= bound
        <= brute_force_min_bins(case[1], capacity)
        <= len(set(bins))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def collect_sequences(packed_df, capacity):
    sequences = grouped(
        (row["sequence_id"], row)
        for row in sorted(collect_dicts(packed_df), key=lambda row: row["offset"])
    )
    for rows in sequences.values():
        *offsets, total = accumulate((row["length"] for row in rows), initial=0)
        assert [row["offset"] for row in rows] == offsets and total <= capacity
    return list(sequences.values())


def test_packs_sample_data_near_optimally(spark, sample):
    packed_df = queries.packed_sequences(spark, sample.path)
    chunks = [
        (row["doc_id"], *chunk)
        for row in sample.rows("documents")
        for chunk in naive.pieces(row["text"], 1024)
    ]
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset", "gap"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert (
        len(collect_sequences(packed_df, 1024))
        <= 1.005 * sum(chunk[3] for chunk in chunks) / 1024
    )


@pytest.mark.parametrize(
    ("rows", "capacity"),
    [(EDGE_CASE_DOCUMENTS, 64), (EDGE_CASE_DOCUMENTS[:5], 2), ([], 8)],
)
def test_handles_edge_case_tables(spark, rows, capacity):
    df = with_clashing_columns(documents(spark, rows))
    packed_df = packing.pack_pieces(
        packing.tokenise_into_pieces(df, naive.tokenizer_file(), capacity, end_id=2),
        capacity,
    )
    expected_chunks = [
        (row[0], *chunk) for row in rows for chunk in naive.pieces(row[1], capacity)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset", "gap"), expected_chunks)
    expected_sequences = [
        (seq[0]["sequence_id"], b"".join(row["ids"] for row in seq))
        for seq in collect_sequences(packed_df, capacity)
    ]
    assert_rows_equal(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids"),
        expected_sequences,
    )


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_df(spark, rows, "doc_id bigint, piece int, length bigint")


def test_exchange_rounds_reduce_sequence_count_regardless_of_partitioning(spark):
    chunks_df = create_pieces_df(
        spark, np.random.default_rng(0).integers(1, 100, 2000).tolist()
    )

    def get_packed_doc_ids(df, max_rounds):
        packed_df = packing.pack_pieces(
            df, 100, partition_size=100, max_rounds=max_rounds
        )
        return sorted(
            [row["doc_id"] for row in sequence]
            for sequence in collect_sequences(packed_df, 100)
        )

    before = get_packed_doc_ids(chunks_df, 0)
    after = get_packed_doc_ids(chunks_df, 3)
    assert len(after) < len(before) - 10 and sorted(sum(after, [])) == list(range(2000))
    assert get_packed_doc_ids(chunks_df.repartition(3), 3) == after


def test_salting_spreads_hot_key_across_partitions(spark):
    items_df = spark.range(3000).selectExpr("id AS item", "7L AS lot", "5 AS length")
    sizes_df = (
        packing._salt_hot_keys(items_df, items_df.count(), 100)
        .groupBy(pmod("lot", lit(30)))
        .count()
    )
    assert max(size for _, size in collect_tuples(sizes_df)) < 200


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_pieces(create_pieces_df(spark, [3, length]), 10)
