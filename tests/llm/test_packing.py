"""Tests for sequence packing: token preservation, contiguous offsets and bin count bounds."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexloom.llm import packing, queries, tables
from tests.llm.support import (
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df


def compute_min_bins(lengths, capacity, free_spaces=()):
    if not lengths:
        return len(free_spaces)
    first, *rest = lengths
    candidates = {tuple(sorted([*free_spaces, capacity - first]))}
    for i, space in enumerate(free_spaces):
        if space >= first:
            candidates.add(
                tuple(sorted([*free_spaces[:i], space - first, *free_spaces[i + 1 :]]))
            )
    return min(compute_min_bins(rest, capacity, candidate) for candidate in candidates)


def validate_and_get_bin_fills(rows, capacity):
    bin_fills = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == bin_fills[row.sequence_id]
        bin_fills[row.sequence_id] += row.length
    assert max(bin_fills.values()) <= capacity
    return bin_fills


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 30), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=7))
    sizes = np.array(lengths, int)
    bin_ids, _ = packing.best_fit_decreasing(sizes, capacity)
    optimum = compute_min_bins(lengths, capacity)
    assert (
        math.ceil(sum(lengths) / capacity)
        <= packing.bin_count_lower_bound(sizes, capacity)
        <= optimum
    )
    assert optimum <= len(set(bin_ids))


@pytest.mark.parametrize(
    "lengths, bins", [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        packing.bin_count_lower_bound(np.array(lengths), 100)
        == bins
        > math.ceil(sum(lengths) / 100)
    )


def test_best_fit_selects_tightest_bin():
    bin_ids, offsets = packing.best_fit_decreasing(np.array([1, 5, 7, 4]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([1, 1, 2, 1], [9, 0, 0, 5])


def test_repacking_partitions_above_lower_bound_reduces_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(20, 52, 3000).tolist()
    pieces_df = make_df(spark, "number bigint, length bigint", list(enumerate(lengths)))
    baseline = packing.pack_sequences(
        pieces_df, 100, pieces_per_partition=40, min_gain=1
    ).collect()
    repacked = packing.pack_sequences(
        pieces_df, 100, pieces_per_partition=40, min_gain=0.01
    ).collect()
    assert sorted((row.number, row.length) for row in repacked) == list(
        enumerate(lengths)
    )
    assert any(row.bound_gap > 0 for row in baseline)
    assert len(validate_and_get_bin_fills(repacked, 100)) < len(
        validate_and_get_bin_fills(baseline, 100)
    )


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer, library_tokenizer):
    text_at_capacity = " a" * 63
    rows = [
        (1, None),
        (2, ""),
        (3, generate_prose(20_000, 0)),
        (None, "no id"),
        (4, text_at_capacity),
    ]
    rows += [(5, text_at_capacity + " a"), (6, "twice"), (6, "twice")]
    pieces_df = packing.split_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)), tokenizer, capacity=64
    )
    packed_df = packing.pack_sequences(
        pieces_df.selectExpr("*", "'x' AS item", "'x' AS offset"), capacity=64
    )
    packed_rows = packed_df.collect()
    validate_and_get_bin_fills(packed_rows, 64)
    assert {row.piece: row.length for row in packed_rows if row.doc_id == 5} == {
        0: 1,
        1: 64,
    }
    assert all(row.length == 64 for row in packed_rows if row.piece or row.doc_id == 4)

    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (row.doc_id, row.start + i, int(sequences[row.sequence_id][row.offset + i]))
        for row in packed_rows
        for i in range(row.length)
    )
    assert actual == Counter(
        (doc_id, i, token)
        for doc_id, text in rows
        for i, token in enumerate([*library_tokenizer.encode(text or "").ids, 0])
    )


def test_empty_input_returns_empty_packing_plan(spark, tokenizer):
    assert (
        packing.pack_sequences(
            packing.split_into_pieces(make_documents_df(spark, []), tokenizer)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_sequences(
            make_df(spark, "length bigint", [(5,), (length,)]), capacity=10
        )


def test_sample_documents_pack_with_high_utilization(
    spark, sample_dir, library_tokenizer
):
    docs = tables.read(spark, sample_dir, "documents").collect()
    token_ids = {
        doc.doc_id: np.array([*library_tokenizer.encode(doc.text).ids, 0], "<u4")
        for doc in docs
    }
    packed_rows = queries.packed_documents(spark, sample_dir).collect()
    bin_fills = validate_and_get_bin_fills(packed_rows, 2048)
    assert (
        sum(bin_fills.values())
        == sum(map(len, token_ids.values()))
        > 0.995 * 2048 * len(bin_fills)
    )
    for row in packed_rows:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
