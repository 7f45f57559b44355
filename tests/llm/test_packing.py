from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskmatch.llm import packing
from riskmatch.llm.packing import (
    best_fit_decreasing,
    tokenize_and_split,
    pack_pieces,
    pack_lengths,
    build_sequences,
)
from riskmatch.llm.queries import WORD_TOKENIZER_FILE, get_tokenizer_path
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    in_order,
    make_edge_case_rows,
    with_colliding_columns,
)


def get_sequence_lengths(packed_rows, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit the capacity."""
    token_counts = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_packs_all_items_in_no_more_bins_than_best_fit(lengths):
    bins = pack_lengths(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in items) <= 30 for items in bins)
    assert len(bins) <= len(best_fit_decreasing(lengths, 30))


def min_bin_count(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidate_bins = {
        load: i for i, load in enumerate((*bin_loads, 0)) if load + first <= capacity
    }
    next_states = (
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for load, i in candidate_bins.items()
    )
    return min(min_bin_count(rest, capacity, state) for state in next_states)


def test_packing_is_near_optimal_on_small_inputs():
    rng = random.Random(1)
    cases = [[rng.randint(4, 18) for _ in range(9)] for _ in range(150)]
    extra_bins = [
        len(pack_lengths(lengths, 30)) - min_bin_count(lengths, 30) for lengths in cases
    ]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 0.05 * len(cases)


def test_local_search_stops_at_local_optimum():
    rng = random.Random(2)
    lengths = [rng.randint(800, 2000) for _ in range(3000)]
    assert not packing._improve_bins(pack_lengths(lengths, 4096), lengths, 4096)


def test_swaps_reduce_bin_count_below_best_fit():
    assert len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert len(pack_lengths([4, 4, 3, 3, 3, 3], 10)) == 2
    rng = random.Random(0)
    lengths = [rng.randint(800, 2000) for _ in range(3000)]
    lower_bound = math.ceil(sum(lengths) / 4096)
    assert len(pack_lengths(lengths, 4096)) - lower_bound < 0.6 * (
        len(best_fit_decreasing(lengths, 4096)) - lower_bound
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_ids_on_edge_case_rows(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            expected.append((doc_id, piece, start, len(piece_ids), piece_ids))
    pieces = tokenize_and_split(
        with_colliding_columns(create_df(spark, make_edge_case_rows())),
        get_tokenizer_path(name),
        1,
    ).collect()
    actual = [(*row[:4], np.frombuffer(row.ids, "<u4").tolist()) for row in pieces]
    assert in_order(actual) == in_order(expected)


def test_grouped_packing_is_tight_and_preserves_input_columns(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2]), rng.randint(1, 32)) for _ in range(2000)]
    pieces_df = with_colliding_columns(create_df(spark, rows, "doc_id long, n long"))
    packed_rows = pack_pieces(
        pieces_df.withColumn("length", pieces_df.n), 64, group_size=500
    ).collect()
    assert in_order(row[:2] for row in packed_rows) == in_order(rows)
    assert (
        len(get_sequence_lengths(packed_rows, 64))
        < sum(row[1] for row in rows) / 64 + 4
    )
    assert_columns_preserved(packed_rows, "length", "sequence_id", "offset")


def test_sequences_contain_pieces_at_assigned_offsets(spark):
    docs = create_df(spark, make_edge_case_rows(500))
    packed_df = pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path(WORD_TOKENIZER_FILE), 1, 256), 256
    )
    sequences_by_id = {
        row.sequence_id: row for row in build_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        sequence = sequences_by_id[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
    assert (
        pack_pieces(
            tokenize_and_split(
                docs.limit(0), get_tokenizer_path(WORD_TOKENIZER_FILE), 1
            )
        ).collect()
        == []
    )
