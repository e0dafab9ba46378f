import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rookmill.llm.batches import lengths_to_offsets
from rookmill.llm.double_array import ROOT, DoubleArray
from rookmill.llm.prefix_trie import build_prefix_trie, with_end_digests
from rookmill.llm.tables import SCHEMAS
from rookmill.llm.turn_order import number_turns
from rookmill.sources.tables import small_table
from tests.llm.samples import generate_text, with_clashing_columns
from tests.support import assert_rows, settings

COLUMNS = """
    conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256
""".split()
# Synthetic turns. One pair differs only in the role/text boundary, another only in null vs. empty.
TURNS = [
    ("user", "hi there"),
    ("assistant", " a\tb\nc "),
    ("a", ":b"),
    ("a:", "b"),
    (None, None),
]
TURNS += [("", ""), ("user", generate_text(1, 20_000))]


def brute_force_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    children = defaultdict(list)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].append(node)

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    word_counts = {
        turn: len(turn[1].encode().split())
        for turn in {n[-1] for n in ids_by_prefix if n}
    }
    nodes = []
    for node, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(key) for key in ids if len(conversations[key]) == len(node)
        )
        n_leaves = sum(not children[descendant] for descendant in get_subtree(node))
        saved_tokens = sum(
            (len(ids_by_prefix[n]) - 1) * word_counts[n[-1]]
            for n in get_subtree(node)
            if n
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = len(ids), len(children[node]), n_leaves, saved_tokens
        nodes.append(
            (
                ids[0],
                len(node),
                parent_id,
                *counts,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return nodes


def sample_conversations() -> dict[int, list[tuple]]:
    """Generate conversations with branches at every depth, one-third duplicates, long shared prefixes and empty cases."""
    rng = random.Random(5)
    weights = [9, 5, 1, 1, 1, 1, 0.2]
    conversations = [
        rng.choices(TURNS, weights, k=rng.randint(0, 7)) for _ in range(150)
    ]
    long_conv = rng.choices(TURNS[:2], k=60)
    conversations += [TURNS[:3]] * 80 + [
        long_conv,
        long_conv,
        long_conv[:30],
        long_conv[:41] + TURNS[2:5],
        long_conv[:6] + long_conv,
    ]
    rng.shuffle(conversations)
    return dict(zip(range(-50, 10**6, 7), conversations))


def make_conversations_df(spark, rows):
    return with_clashing_columns(
        small_table(spark, rows, SCHEMAS["conversations"])
    ).repartition(3)


@given(st.lists(st.lists(st.integers(0, 40), max_size=6), min_size=1, max_size=60))
def test_double_array_has_one_slot_per_prefix_and_no_extra_edges(paths):
    symbols = np.array([symbol for path in paths for symbol in path], np.int64)
    offsets = lengths_to_offsets([len(path) for path in paths])
    trie = DoubleArray.of(symbols, offsets)
    prefixes = [tuple(path[: end + 1]) for path in paths for end in range(len(path))]
    slots = {(): ROOT, **dict(zip(prefixes, trie.walk(symbols, offsets).tolist()))}
    assert len(set(slots.values())) == len(slots) and min(slots.values()) == ROOT
    for prefix, slot in slots.items():
        children = trie.step(np.full(42, slot), np.arange(42))
        assert children.tolist() == [
            slots.get((*prefix, symbol), -1) for symbol in range(42)
        ]


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_paths": 1}, {"segment_turns": 3, "shard_paths": 7}]
)
def test_nodes_match_brute_force_across_shard_and_segment_sizes(spark, sizes):
    conversations = sample_conversations()
    rows = [
        (conv_id, 10 * n or None, *turn)
        for conv_id in conversations
        for n, turn in enumerate(conversations[conv_id])
    ]
    ids_df = small_table(
        spark, [(conv_id,) for conv_id in [*conversations, None]], "conv_id bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        trie = build_prefix_trie(
            make_conversations_df(spark, [*rows, (None, 1, "user", "lost")]),
            ids_df,
            **sizes,
        )
        assert_rows(
            with_end_digests(trie).select(*COLUMNS), brute_force_trie(conversations)
        )


def test_tied_turns_are_ordered_deterministically_and_duplicates_are_counted(spark):
    tied_turns = [(0, "user", "one"), (0, "user", "two words"), (0, "user", "one")]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in sorted(tied_turns)
    ]
    nodes_df, ends_df = build_prefix_trie(make_conversations_df(spark, rows))
    assert_rows(nodes_df.select("depth", "n_convs"), [(depth, 2) for depth in range(4)])
    assert_rows(nodes_df.filter("depth = 0").select("saved_tokens"), [(4,)])
    assert_rows(ends_df, [(1, 1), (2, 1)])


def test_long_conversation_of_duplicate_turns_is_numbered_across_tasks(spark):
    rows = [(1, None, "user", "again")] * 500 + [
        (2, 9, "user", "b"),
        (2, 3, "user", "a"),
    ]
    turns_df = small_table(spark, rows, SCHEMAS["conversations"])
    numbered_df = number_turns(turns_df, ["turn"], task_turns=10).select(
        "conv_id", "text", "position"
    )
    assert_rows(
        numbered_df, [*((1, "again", n) for n in range(500)), (2, "a", 0), (2, "b", 1)]
    )


def test_empty_table_yields_no_nodes(spark):
    assert with_end_digests(
        build_prefix_trie(make_conversations_df(spark, []))
    ).isEmpty()
