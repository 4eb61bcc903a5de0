"""Tests for sequence packing, using exhaustive search on small inputs and the ``tokenizers`` library as references."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatlake.llm import queries
from flatlake.llm.bpe import BytePairCodec, tokenizer_path
from flatlake.llm.packing import cut_pieces, join_sequences, pack_pieces
from flatlake.llm.packing.bins import best_fit_decreasing, lower_bound
from tests.llm.support import (
    CORPUS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_table_rows


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(tokenizer_path(queries.TRAINING_TOKENIZER))


def expected_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TRAINING_TOKENIZER))
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def group_and_check_sequences(rows: list, capacity: int) -> dict:
    """Group rows by sequence in offset order, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


def brute_force_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return loads


def min_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(deadline=None)
@given(
    st.integers(1, 25).flatmap(
        lambda cap: st.tuples(st.just(cap), st.lists(st.integers(1, cap), max_size=8))
    )
)
def test_lower_bound_never_exceeds_optimum(case):
    capacity, lengths = case
    bound = lower_bound(np.array(lengths, int), capacity)
    assert (
        math.ceil(sum(lengths) / capacity) <= bound <= min_bin_count(lengths, capacity)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"),
    [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6), ([26] * 9, 3)],
)
def test_lower_bound_accounts_for_item_sizes(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_best_fit_decreasing_matches_brute_force(lengths):
    loads = np.bincount(best_fit_decreasing(np.array(lengths, int), 30), lengths)
    assert sorted(loads) == sorted(brute_force_bin_loads(lengths, 30))


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    pieces = spark.createDataFrame(
        [(n, rng.randint(15, 60)) for n in range(3_000)], "n long, length int"
    )
    sequence_counts = []
    for max_exchanges in (0, 2):
        packing = pack_pieces(
            pieces, 100, partition_pieces=200, max_exchanges=max_exchanges
        )
        rows = packing.pieces.collect()
        assert sorted(row.n for row in rows) == list(range(3_000))
        sequence_counts.append(len(group_and_check_sequences(rows, 100)))
    certificates = packing.certificates.collect()
    assert (
        sequence_counts[1]
        < sequence_counts[0]
        == sum(row.sequences for row in certificates if row.exchange == 0)
    )
    assert all(row.sequences >= row.lower_bound for row in certificates)


def test_partitions_at_lower_bound_are_not_repacked(spark):
    packing = pack_pieces(
        spark.createDataFrame([(34,)] * 600, "length int"), 100, partition_pieces=200
    )
    assert {
        (row.exchange, row.sequences - row.lower_bound)
        for row in packing.certificates.collect()
    } == {(0, 0)}


def test_invalid_lengths_are_unassigned_and_extra_columns_are_preserved(spark):
    lengths = spark.createDataFrame(
        [(None,), (0,), (11,), (10,), (5,), (5,)], "length int"
    )
    pieces = with_clashing_columns(lengths, "offset", "loose")
    rows = pack_pieces(pieces, 10).pieces.collect()
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 11}
    assert (
        len(
            group_and_check_sequences(
                [row for row in rows if row.sequence_id is not None], 10
            )
        )
        == 2
    )
    assert {(row.item, row.loose, row["a.b"]) for row in rows} == {
        ("item", "loose", "a.b")
    }


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, codec):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000), " a" * 63, " a" * 64]),
        (None, "no id"),
        (3, "x"),
        (3, "other"),
    ]
    pieces = cut_pieces(
        with_clashing_columns(
            spark.createDataFrame(docs, CORPUS_SCHEMA), "ids", "length"
        ),
        codec,
        64,
        2,
    )
    packed_df = pack_pieces(pieces, 64).pieces
    rows = packed_df.collect()
    assert sorted((row[:5] for row in rows), key=str) == sorted(
        expected_pieces(docs, 64), key=str
    )
    expected = {
        seq_id: b"".join(row.ids for row in seq_rows)
        for seq_id, seq_rows in group_and_check_sequences(rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in join_sequences(packed_df).collect()
    } == expected


def test_empty_input_returns_no_rows(spark, codec):
    packing = pack_pieces(cut_pieces(make_corpus(spark, []), codec, 8, 2), 8)
    assert packing.pieces.collect() == packing.certificates.collect() == []


def test_query_packs_all_pieces_as_tightly_as_global_best_fit(spark, data_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected_pieces(docs, 1_024)
    )
    assert len(group_and_check_sequences(rows, 1_024)) <= len(
        brute_force_bin_loads([row.length for row in rows], 1_024)
    )
