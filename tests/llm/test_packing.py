import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rookmill.llm.bin_search import pack_best_fit, improve_packing
from rookmill.llm.packing import tokenize_into_pieces, assemble_sequences, pack_pieces
from rookmill.llm.tokenizing import get_tokenizer_path
from rookmill.sources.tables import small_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import assert_rows

TOKENIZER = "word_bpe_49k.json"


def get_bin_totals(bins, lengths):
    return [sum(lengths[item] for item in items) for items in bins]


def gapless_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *starts, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == starts and end <= capacity
    return sequences


def test_exchange_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert get_bin_totals(pack_best_fit(lengths, 10), lengths) == [8, 9, 3]
    assert get_bin_totals(
        improve_packing(pack_best_fit(lengths, 10), lengths, 10), lengths
    ) == [10, 10]


@pytest.mark.parametrize(
    ("fuller", "emptier", "expected"),
    [
        ([90], [10], [10, 90]),
        ([55, 40], [45], [45, 55]),
        ([60, 37], [22, 18], [18, 22, 60]),
        ([50, 24, 24], [50], [50, 50]),
    ],
    ids=["move", "one for one", "two in for one", "one in for two"],
)
def test_local_search_applies_each_exchange_type(fuller, emptier, expected):
    # Bins of 51 can't be merged; they only add spare capacity so the search doesn't stop early.
    lengths = fuller + emptier + [51] * 3
    item_ids = iter(range(len(lengths)))
    initial_bins = [
        [next(item_ids) for _ in items] for items in (fuller, emptier, [51], [51], [51])
    ]
    assert (
        sorted(lengths[item] for item in improve_packing(initial_bins, lengths, 100)[0])
        == expected
    )


def test_local_search_halves_excess_bins_for_items_near_one_third_capacity():
    rng = random.Random(1)
    lengths = [rng.randint(260, 420) for _ in range(900)]
    initial_bins = pack_best_fit(lengths, 1000)
    lower_bound = sum(lengths) / 1000
    assert (
        len(improve_packing(initial_bins, lengths, 1000)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


@given(st.lists(st.integers(1, 40), max_size=40))
def test_local_search_preserves_items_and_never_lowers_squared_fill(lengths):
    before = get_bin_totals(pack_best_fit(lengths, 40), lengths)
    bins = improve_packing(pack_best_fit(lengths, 40), lengths, 40)
    after = get_bin_totals(bins, lengths)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < fill <= 40 for fill in after) and len(after) <= len(before)
    assert np.dot(after, after) >= np.dot(before, before)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_best_fit([3, length], 10)


def test_edge_case_rows_are_split_packed_and_assembled(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 500)):
            piece_tokens = token_ids[start : start + 500]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )

    pieces_df = tokenize_into_pieces(
        documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(TOKENIZER), 1, capacity=500
    )
    packed_df = pack_pieces(pieces_df, capacity=500, group_size=100)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequences = gapless_sequences(packed_df.collect(), 500)
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(row.ids for row in rows)
        for sequence_id, rows in sequences.items()
    }


def test_duplicates_spread_across_groups_and_waste_under_one_sequence_per_group(spark):
    rng = random.Random(2)
    lengths = [17] * 1000 + [rng.randint(1, 100) for _ in range(2000)]
    pieces_df = with_clashing_columns(small_table(spark, zip(lengths), "length bigint"))
    rows = pack_pieces(pieces_df, capacity=256, group_size=500).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert len(gapless_sequences(rows, 256)) < sum(lengths) / 256 + 6
    assert {row.sequence_id % 6 for row in rows if row.length == 17} == set(range(6))


def test_complementary_lengths_are_paired_across_groups_regardless_of_row_order(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, 4095) for _ in range(16_384)]
    rows = list(enumerate([*lengths, *(4096 - length for length in lengths)]))
    dfs = [
        small_table(spark, r, "doc_id bigint, length bigint")
        for r in (rows, rows[::-1])
    ]
    original_result, reversed_result = (pack_pieces(df).collect() for df in dfs)
    assert len(gapless_sequences(original_result, 4096)) <= 16_384 + 4
    assert sorted(original_result) == sorted(reversed_result)


def test_underfilled_bins_are_merged_across_groups(spark):
    pieces_df = small_table(spark, [(1,)] * 1220, "length bigint")
    assert (
        len(gapless_sequences(pack_pieces(pieces_df, 20, group_size=61).collect(), 20))
        <= 63
    )


def brute_force_min_bins(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    """Return the minimum bin count by trying every item in every bin."""
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    states = {
        (*free_space[:n], free - first, *free_space[n + 1 :])
        for n, free in enumerate((*free_space, capacity))
    }
    return min(
        brute_force_min_bins(rest, capacity, state)
        for state in states
        if min(state) >= 0
    )


def test_small_packings_are_nearly_always_optimal():
    rng = random.Random(4)
    cases = [[rng.randint(4, 14) for _ in range(8)] for _ in range(100)]
    excess_bins = [
        len(improve_packing(pack_best_fit(case, 24), case, 24))
        - brute_force_min_bins(case, 24)
        for case in cases
    ]
    assert set(excess_bins) <= {0, 1} and sum(excess_bins) <= 2


def test_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), get_tokenizer_path(TOKENIZER), 1)
        ).count()
        == 0
    )
