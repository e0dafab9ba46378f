"""Pack tokenised documents into fixed-length training sequences, splitting only oversized ones.

Pieces are sorted by length and assigned round-robin to groups of bounded size, so every group
matches the corpus's length distribution to within one piece and is packed by a single task. The
least-filled bins of several groups are then merged and repacked, until one group remains. Packing
uses only the lengths; token ids are shuffled at most once, in the join with their placements.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    quoted,
    split_batches,
    sanitize_text,
    windows,
)
from rookmill.llm.bin_search import pack_best_fit, improve_packing
from rookmill.llm.tokenizing import TEXT_BYTES_PER_CALL, SharedTokenizer
from rookmill.operators.ordering import with_row_number
from rookmill.operators.partitioning import (
    get_shuffle_partitions,
    within_broadcast_limit,
)
from rookmill.sources import scratch

SEQUENCE_LENGTH = 4096
PIECES_PER_GROUP = 8192
# Number of groups whose least-filled bins are merged into one group in the next round.
FAN_IN = 8
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACEMENT_SCHEMA = """
    serial bigint, length bigint, turn bigint, group bigint,
    sequence_id bigint, offset bigint, is_open boolean
"""


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each piece has ``doc_id``, a zero-based ``piece`` index, its token ``start`` and ``length`` in
    the document, and the token ``ids`` as little-endian unsigned 32-bit integers. Null or empty
    text gives one piece containing only the end id. Every row is treated as a separate document,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_CALL):
            token_ids, document_offsets = tokenizer.encode(batch["text"], end_id)
            document_indices, offsets = windows(document_offsets, capacity)
            starts = offsets[:-1] - document_offsets[document_indices]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(document_indices),
                    "piece": (starts // capacity).astype(np.int32),
                    "start": starts,
                    "length": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_size: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` using best-fit packing, then local search.

    Pieces in a sequence are contiguous from offset 0, and their ``length`` values sum to at most
    ``capacity``. All input columns are preserved, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. Duplicate rows are placed individually, and empty input gives
    no sequences. A ``length`` that is null or outside 1 to ``capacity`` fails the job. Length ties
    are broken by row hash, so the result is independent of input order.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashable_cols = [
        quoted(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    indexed_df = pieces.select(
        F.monotonically_increasing_id().alias("serial"),
        F.xxhash64(*hashable_cols).alias("identity"),
        F.col("length").cast("bigint"),
        F.struct("*").alias("piece"),
    )
    indexed_df, (num_pieces,) = scratch.save_with_metrics(
        indexed_df, "pieces", "count(*)", compression="zstd"
    )
    num_groups = initial_num_groups = max(1, -(-num_pieces // group_size))
    ranked_df = with_row_number(
        indexed_df.drop("piece"), ["length", "identity", "serial"], "turn", start=0
    )
    pending_df = ranked_df.selectExpr(
        "serial", "length", "turn", f"turn % {num_groups} AS group"
    )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(
            group.sort_by("turn"), capacity, initial_num_groups, group_size // FAN_IN
        )

    completed_dfs = []
    while num_groups:
        # Rows are small but costly to process, so fix the partition count to prevent AQE coalescing.
        partitioned_df = pending_df.repartition(
            min(num_groups, get_shuffle_partitions(indexed_df.sparkSession)), "group"
        )
        packed_df = scratch.save(
            partitioned_df.groupBy("group").applyInArrow(pack, PLACEMENT_SCHEMA),
            "places",
        )
        num_groups = -(-num_groups // FAN_IN) if num_groups > 1 else 0
        completed_dfs.append(
            packed_df.filter("NOT is_open") if num_groups else packed_df
        )
        pending_df = packed_df.filter("is_open").withColumn(
            "group", F.expr(f"group DIV {FAN_IN}")
        )
    placements = reduce(DataFrame.union, completed_dfs).select(
        "serial", "sequence_id", "offset"
    )
    placements = (
        F.broadcast(placements)
        if within_broadcast_limit(placements)
        else placements.hint("shuffle_hash")
    )
    return indexed_df.join(placements, "serial").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _pack_group(
    group: pa.Table, capacity: int, id_stride: int, max_open_pieces: int
) -> pa.Table:
    """Run local search from the existing bins or best fit, and mark the least-filled bins open."""
    lengths = group["length"].to_pylist()
    if "sequence_id" in group.column_names:
        sequence_ids, piece_counts = np.unique(
            assigned_ids := group["sequence_id"].to_numpy(), return_counts=True
        )
        initial_bins = np.split(
            np.argsort(assigned_ids, kind="stable"),
            lengths_to_offsets(piece_counts)[1:-1],
        )
        initial_bins = [items.tolist() for items in initial_bins]
    else:
        initial_bins = pack_best_fit(lengths, capacity)
        sequence_ids = (
            np.arange(len(initial_bins)) * id_stride + group["group"][0].as_py()
        )
    bins = sorted(
        improve_packing(initial_bins, lengths, capacity),
        key=lambda items: sum(lengths[i] for i in items),
    )
    order = np.concatenate(bins)
    piece_counts = [len(items) for items in bins]
    bin_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(np.take(lengths, order))
    is_open = (np.diff(token_offsets[bin_offsets]) < capacity) & (
        bin_offsets[1:] <= max_open_pieces
    )
    placement_cols = {
        "sequence_id": sequence_ids[: len(bins)].repeat(piece_counts),
        "offset": token_offsets[:-1]
        - token_offsets[bin_offsets[:-1]].repeat(piece_counts),
        "is_open": is_open.repeat(piece_counts),
    }
    input_cols = {
        name: group[name].take(order) for name in ("serial", "length", "turn", "group")
    }
    return pa.table(input_cols | placement_cols)
