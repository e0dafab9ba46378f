"""Build a conversation prefix trie to find shared prefixes and the tokens saved by sharing them.

Each turn is hashed to a 16-byte digest, so no text is shuffled. A conversation becomes a path of
digests, and identical paths are deduplicated into one row with a count. The sorted paths are split
into equal-sized shards, which spreads a hot prefix over as many tasks as needed. Each shard is
packed into a double-array trie and traversed. Only nodes on a shard's first and last path can also
appear in other shards; their partial aggregates are additive and are merged by Spark.

Very long conversations are split into segments. A segment's path begins with its stem, the hash of
all preceding turns, so the deeper parts of the trie form small independent subtries. Their totals
are computed first and propagated to their ancestor paths.
"""

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookmill.llm.batches import lengths_to_offsets, sanitize_text
from rookmill.llm.double_array import ROOT, DoubleArray, iter_level_indices
from rookmill.llm.mixing import WORD_PATTERN
from rookmill.llm.turn_order import number_turns
from rookmill.operators.joins import lookup
from rookmill.operators.ordering import with_row_number
from rookmill.operators.partitioning import get_shuffle_partitions
from rookmill.sources import scratch

# Together these cap a shard at four million turns; most shards hold about 1% of that.
TURNS_PER_SEGMENT = 1024
PATHS_PER_SHARD = 4096
DIGEST_BYTES = 16

# Additive aggregates that each shard, or the subtrie below a segment, contributes to a node.
TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
COUNT_COLUMNS = ("n_convs", *TOTAL_COLUMNS, "n_ends")
PARTIAL_NODE_SCHEMA = """
    shard bigint, depth bigint, is_stem boolean, words bigint, conv_id bigint,
    parent_conv_id bigint, first_end_id bigint, key binary, parent_key binary,
    n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, n_ends bigint
"""


class PrefixTrie(NamedTuple):
    """Trie ``nodes``, and ``ends`` mapping each ``conv_id`` to its last node's ``first_end_id``."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = TURNS_PER_SEGMENT,
    shard_paths: int = PATHS_PER_SHARD,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns is a node, whose members are the conversations with that prefix.
    The root is the empty prefix. ``conversations`` may list additional ids that have no turns. A
    node is identified by its ``depth`` and its smallest member, ``conv_id``, and has:

    - ``parent_conv_id``, null for the root; ``n_convs``, its member count; ``n_children``;
    - ``words``, the word count of its last turn, split on ASCII whitespace;
    - ``n_leaves``, the number of leaves in its subtree, including itself;
    - ``saved_tokens``, the sum of ``(n_convs - 1) * words`` over that subtree;
    - ``n_ends``, the number of members ending here, and ``first_end_id``, their minimum id or null.

    A null role or text is treated as empty. Texts are compared in full, using 128 bits of their
    SHA-256. Null ``turn`` values sort first, ties are broken by that digest, and duplicate rows
    count as separate turns. Rows with a null ``conv_id`` and other columns are ignored. With no
    conversations, the trie has no nodes. ``segment_turns`` and ``shard_paths`` do not affect the
    result.
    """
    segments = scratch.save(
        _build_segments(turns, conversations, segment_turns), "segments"
    )
    continuation_segments = segments.filter("segment > 0")
    if continuation_segments.isEmpty():
        segments = segments.withColumn("stem", F.lit(bytes(DIGEST_BYTES)))
        paths = _deduplicate_segments(segments)
    else:
        segments = scratch.save(_with_stems(segments), "segments")
        subtree_nodes = _build_nodes(
            _deduplicate_segments(segments.filter("segment > 0")),
            segment_turns,
            shard_paths,
        )
        paths = _deduplicate_segments(
            _with_subtree_totals(
                segments, subtree_nodes.filter("is_stem"), segment_turns
            )
        )
    nodes = _build_nodes(paths, segment_turns, shard_paths).filter(
        "depth = 0 OR NOT is_stem"
    )

    last_segments = segments.filter(F.size("digests") < segment_turns).select(
        "conv_id", "stem", "digests"
    )
    first_end_ids = paths.selectExpr("stem", "digests", "conv_id AS first_end_id")
    return PrefixTrie(
        nodes.select(
            "conv_id",
            "depth",
            "parent_conv_id",
            *COUNT_COLUMNS,
            "first_end_id",
            "words",
        ),
        lookup(last_segments, first_end_ids, ["stem", "digests"]).select(
            "conv_id", "first_end_id"
        ),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-joined ids ending there.

    A digest must be computed sequentially. The ids of a hot node are therefore sorted and
    serialised in parallel, and only the resulting text chunks are streamed through a single task.
    """

    def serialize_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = np.unique(batch["first_end_id"].to_numpy(), return_index=True)
            ids = batch["conv_id"].cast(pa.string())
            ids_by_node = pa.ListArray.from_arrays(np.append(starts, len(batch)), ids)
            yield batch.take(starts).append_column(
                "text", pc.binary_join(ids_by_node, ",")
            )

    def hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, hasher = None, sha256()
        for batch in batches:
            completed = []
            for key, node_chunks in groupby(
                batch.to_pylist(), itemgetter("first_end_id")
            ):
                text = ",".join(chunk["text"] for chunk in node_chunks).encode()
                if key == current_key:
                    hasher.update(b"," + text)
                    continue
                if current_key is not None:
                    completed.append(
                        {"first_end_id": current_key, "listed": hasher.hexdigest()}
                    )
                current_key, hasher = key, sha256(text)
            if completed:
                yield pa.RecordBatch.from_pylist(completed)
        if current_key is not None:
            yield pa.record_batch(
                {"first_end_id": [current_key], "listed": [hasher.hexdigest()]}
            )

    sort_cols = ["first_end_id", "conv_id"]
    ends = scratch.save(trie.ends.select(*sort_cols), "ends")
    sorted_ends = ends.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    chunks = sorted_ends.mapInArrow(
        serialize_ids, "first_end_id bigint, conv_id bigint, text string"
    )
    chunks_by_node = chunks.repartition("first_end_id").sortWithinPartitions(*sort_cols)
    digests = chunks_by_node.mapInArrow(
        hash_chunks, "first_end_id bigint, listed string"
    )
    terminal_nodes = trie.nodes.join(digests, "first_end_id").withColumnRenamed(
        "listed", "ends_sha256"
    )
    nonterminal_nodes = trie.nodes.filter("n_ends = 0").withColumn(
        "ends_sha256", F.lit(sha256().hexdigest())
    )
    return nonterminal_nodes.unionByName(terminal_nodes)


def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Collect ``digests`` and ``words`` per segment. A conversation's last segment is never full."""
    conv_id = F.col("conv_id").cast("bigint")
    role = sanitize_text("role")
    content = F.concat_ws(":", F.length(role), role, sanitize_text())
    hashed_turns = turns.select(
        conv_id,
        "turn",
        F.unhex(F.left(F.sha2(content, 256), F.lit(2 * DIGEST_BYTES))).alias("digest"),
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("words"),
    )
    hashed_turns = scratch.save(hashed_turns.filter("conv_id IS NOT NULL"), "turns")
    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(
            conversations.select(conv_id).filter("conv_id IS NOT NULL")
        )
    # Terminate each conversation with a sentinel row that has a null digest.
    terminated_df = hashed_turns.unionByName(
        conv_ids.distinct(), allowMissingColumns=True
    )
    numbered_df = number_turns(
        terminated_df, [F.isnull("digest"), "turn", "digest"], 8 * segment_turns
    )
    step_expr = "if(digest IS NULL, NULL, struct(position, digest, words))"
    return (
        numbered_df.groupBy(
            "conv_id", F.expr(f"position DIV {segment_turns} AS segment")
        )
        .agg(F.expr(f"sort_array(collect_list({step_expr})) AS steps"))
        .selectExpr(
            "conv_id", "segment", "steps.digest AS digests", "steps.words AS words"
        )
    )


def _with_stems(segments: DataFrame) -> DataFrame:
    """Add ``stem``, the hash of all preceding segments in the conversation.

    Only two hashes per segment enter the window, so even a long conversation fits in one task.
    """
    preceding_window = Window.partitionBy("conv_id").orderBy("segment")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    hashes = [
        F.xxhash64(F.lit(half), "segment", "digests").alias(half) for half in "ab"
    ]
    prefix_hashes = [
        F.coalesce(F.bit_xor(half).over(preceding_window), F.lit(0)) for half in "ab"
    ]
    stem = F.unhex(F.format_string("%016x%016x", *prefix_hashes)).alias("stem")
    stems = segments.select("conv_id", "segment", *hashes).select(
        "conv_id", "segment", stem
    )
    return segments.join(stems, ["conv_id", "segment"])


def _with_subtree_totals(
    segments: DataFrame, stems: DataFrame, segment_turns: int
) -> DataFrame:
    """Propagate each stem's subtree totals to the preceding segments of its smallest member."""
    join_keys = ["conv_id", "segment"]
    parent_segment_expr = f"depth DIV {segment_turns} - 1 AS segment"
    subtree_totals = stems.selectExpr(
        "conv_id", parent_segment_expr, *TOTAL_COLUMNS, "n_ends", "first_end_id"
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("segment"))
    suffix_sums = {
        name: F.sum(name).over(suffix_window) for name in ("n_leaves", "saved_tokens")
    }
    return segments.join(
        segments.select(*join_keys)
        .join(subtree_totals, join_keys, "left")
        .withColumns(suffix_sums),
        join_keys,
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments by stem and content, sum their subtree totals and save the result."""
    subtree_cols = (*TOTAL_COLUMNS, "n_ends", "first_end_id")
    sum_exprs = [
        f"coalesce(sum({name}), 0)" if name in segments.columns else "0L"
        for name in subtree_cols
    ]
    paths = segments.groupBy("stem", "digests", "words", "segment").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *(F.expr(expr).alias(name) for expr, name in zip(sum_exprs, subtree_cols)),
    )
    return scratch.save(paths, "paths")


def _build_nodes(paths: DataFrame, segment_turns: int, shard_paths: int) -> DataFrame:
    num_partitions = get_shuffle_partitions(paths.sparkSession)
    shard_size = min(shard_paths, 1 + paths.count() // num_partitions)
    numbered_df = with_row_number(paths, ["stem", "digests"], "number", start=0)
    # Replicate each shard's first path to the previous shard as lookahead.
    shard_ids_expr = (
        f"sequence(greatest(number - 1, 0) DIV {shard_size}, number DIV {shard_size})"
    )
    sharded_df = numbered_df.withColumn("shard", F.explode(F.expr(shard_ids_expr)))

    def traverse(shard: pa.Table) -> pa.Table:
        return _traverse_shard(
            shard.sort_by("number").combine_chunks(), shard_size, segment_turns
        )

    partial_nodes = (
        sharded_df.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(traverse, PARTIAL_NODE_SCHEMA)
    )
    partial_nodes = scratch.save(partial_nodes, "nodes")
    boundary_nodes = partial_nodes.filter("key IS NOT NULL")
    merged_nodes = boundary_nodes.groupBy(
        "key", "parent_key", "depth", "is_stem", "words"
    ).agg(
        *(F.min(name).alias(name) for name in ("shard", "conv_id", "first_end_id")),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    merged_nodes = scratch.save(merged_nodes, "upper-nodes")
    # Include the shard in the join key to avoid skew from nodes with many children.
    parents = lookup(
        boundary_nodes.select("shard", "key"),
        merged_nodes.select("key", "conv_id"),
        "key",
    )
    parents = parents.selectExpr("shard", "key AS parent_key", "conv_id AS above")
    nodes = partial_nodes.filter("key IS NULL").unionByName(
        merged_nodes, allowMissingColumns=True
    )
    nodes = nodes.join(
        scratch.save(parents, "parents"), ["shard", "parent_key"], "left"
    )
    return nodes.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))


def _traverse_shard(shard: pa.Table, shard_size: int, segment_turns: int) -> pa.Table:
    """Return a ``PARTIAL_NODE_SCHEMA`` row for each node on the first ``shard_size`` sorted paths.

    Any extra path is the lookahead, and nodes on it continue in the next shard. To avoid double
    counting, only the last shard containing a node counts it as a child and subtracts one copy of
    its words from ``saved_tokens``.
    """
    paths = shard[:shard_size]
    lookahead = shard[shard_size:]
    turns = paths["digests"].combine_chunks()
    turn_offsets = lengths_to_offsets(turns.value_lengths().to_numpy())
    offsets = turn_offsets + np.arange(len(turn_offsets))
    encoded = pa.concat_arrays(
        [paths["stem"].combine_chunks(), turns.flatten()]
    ).dictionary_encode()
    stem_ids, turn_ids = np.split(
        encoded.indices.to_numpy().astype(np.int64), [len(paths)]
    )
    symbols = np.insert(turn_ids, turn_offsets[:-1], stem_ids)

    trie = DoubleArray.of(symbols, offsets)
    visits = trie.walk(symbols, offsets)
    path_indices = np.repeat(np.arange(len(paths)), np.diff(offsets))
    nodes, first_visit = np.unique(visits, return_index=True)
    level = first_visit - offsets[path_indices[first_visit]]
    path_cols = {
        name: paths[name].to_numpy() for name in ("conv_id", "n_convs", "segment")
    }
    stats = {
        name: np.zeros(len(trie.check), np.int64)
        for name in (*COUNT_COLUMNS, "words", "first_end_id")
    }
    stats["conv_id"] = np.full(len(trie.check), np.iinfo(np.int64).max)
    stats["words"][np.delete(visits, offsets[:-1])] = pc.list_flatten(
        paths["words"]
    ).to_numpy()
    np.add.at(stats["n_convs"], visits, path_cols["n_convs"][path_indices])
    np.minimum.at(stats["conv_id"], visits, path_cols["conv_id"][path_indices])

    keys = np.full(len(trie.check), None)
    in_next_shard = np.zeros(len(trie.check), bool)
    keys[visits[: offsets[1]]] = _compute_prefix_keys(paths[:1])
    for node, key, lookahead_key in zip(
        visits[offsets[-2] :],
        _compute_prefix_keys(paths[-1:]),
        _compute_prefix_keys(lookahead),
    ):
        if key == lookahead_key:
            keys[node], in_next_shard[node] = key, True

    last_nodes = visits[offsets[1:] - 1]
    is_last_segment = np.diff(turn_offsets) < segment_turns
    for name in (*TOTAL_COLUMNS, "n_ends", "first_end_id"):
        stats[name][last_nodes] = paths[name].to_numpy()
    terminals = last_nodes[is_last_segment]
    stats["n_ends"][terminals] = path_cols["n_convs"][is_last_segment]
    stats["first_end_id"][terminals] = path_cols["conv_id"][is_last_segment]
    stats["n_leaves"][terminals] = (
        stats["n_ends"][terminals] == stats["n_convs"][terminals]
    ) & ~in_next_shard[terminals]
    np.add.at(stats["n_children"], trie.check[nodes], ~in_next_shard[nodes])
    stats["saved_tokens"] += (stats["n_convs"] - ~in_next_shard) * stats["words"]
    for level_indices in reversed(list(iter_level_indices(offsets))):
        children = np.unique(visits[level_indices])
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(stats[name], trie.check[children], stats[name][children])

    parents = trie.check[nodes]
    return pa.table(
        {
            **{name: values[nodes] for name, values in stats.items()},
            "first_end_id": pa.array(
                stats["first_end_id"][nodes], mask=stats["n_ends"][nodes] == 0
            ),
            "parent_conv_id": pa.array(stats["conv_id"][parents], mask=parents == ROOT),
            "shard": pa.repeat(paths["shard"][0], len(nodes)),
            "depth": path_cols["segment"][path_indices[first_visit]] * segment_turns
            + level,
            "is_stem": level == 0,
            "key": pa.array(keys[nodes], pa.binary()),
            "parent_key": pa.array(keys[parents], pa.binary()),
        }
    )


def _compute_prefix_keys(paths: pa.Table) -> list[bytes]:
    """Return a key for each node along a single path. Keys are consistent across shards."""
    hasher = blake2b(digest_size=DIGEST_BYTES)
    keys = []
    for path in paths.select(["stem", "digests"]).to_pylist():
        for digest in (path["stem"], *path["digests"]):
            hasher.update(digest)
            keys.append(hasher.digest())
    return keys
