"""Format conversations for training with a loss mask, and verify that they round-trip.

Long conversations are split into segments that are rendered by separate tasks. Turns are
self-delimiting, so concatenating the segments in order gives the full conversation text.
"""

from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rookmill.llm.batches import split_batches, sanitize_text
from rookmill.llm.chat_template import ChatTemplate
from rookmill.operators.joins import lookup
from rookmill.sources import scratch

TURNS_PER_SEGMENT = 64
ROWS_PER_BATCH = 128
FORMATTED_SCHEMA = """
    conv_id bigint, segment bigint, part int, text string,
    loss_spans array<struct<start: bigint, end: bigint>>
"""
AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint
"""


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, escaping only where needed.

    Each output row has the ``text`` of at most ``segment_turns`` turns, and ``loss_spans``, the
    code point offsets of the messages from ``loss_roles``. Most conversations fit in one row; the
    rows of a longer one are sequenced by ``segment`` (nulls last) and ``part``.

    A null text or role is treated as empty, and text is never truncated. Rows with a null
    ``conv_id`` form one conversation. Null turns sort last, ties are broken by role and then text,
    and duplicate rows are preserved. Other columns are ignored. Empty input gives an empty result.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, segment in groupby(rows, itemgetter("conv_id", "segment")):
            messages = map(itemgetter("role", "text"), segment)
            for part, batch in enumerate(batched(messages, segment_turns)):
                text, parsed_turns = template.render(batch)
                loss_spans = [
                    (turn.start, turn.end)
                    for turn in parsed_turns
                    if turn.role in loss_roles
                ]
                yield *key, part, text, loss_spans

    segmented_df = turns.select(
        F.col("conv_id").cast("bigint"),
        _segment_index(segment_turns),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sorted_df = segmented_df.repartition("conv_id", "segment").sortWithinPartitions(
        *segmented_df.columns
    )
    return _map_partition_rows(sorted_df, render_partition, FORMATTED_SCHEMA)


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted text into per-conversation counts and checksums for source reconciliation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so all
    segments of a conversation are streamed through a single task, one at a time.
    """
    sort_keys = ["conv_id", F.asc_nulls_last("segment"), "part"]
    return _audit_sorted_partitions(
        formatted_df.repartition("conv_id").sortWithinPartitions(*sort_keys), template
    )


def format_and_audit(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Compute ``audit_conversations(format_conversations(...))`` while shuffling less data.

    Single-segment conversations are audited in the task that rendered them. Only multi-segment
    conversations are shuffled a second time.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
        "conversation"
    )
    turns = turns.select(join_key, "conv_id", "turn", "role", "text")
    segments = turns.select("conversation", _segment_index(segment_turns)).distinct()
    multi_segment_keys = (
        segments.groupBy("conversation")
        .count()
        .where("count > 1")
        .select("conversation")
    )
    multi_segment_keys = scratch.save(multi_segment_keys, "long-conversations")
    single_segment_df, multi_segment_df = (
        format_conversations(
            lookup(turns, multi_segment_keys, "conversation", how),
            template,
            loss_roles,
            segment_turns,
        )
        for how in ("left_anti", "left_semi")
    )
    return _audit_sorted_partitions(single_segment_df, template).union(
        audit_conversations(multi_segment_df, template)
    )


def _segment_index(segment_turns: int) -> Column:
    return F.expr(f"turn DIV {segment_turns}").alias("segment")


def _audit_sorted_partitions(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Audit each conversation. Its rows must be contiguous and in order within one partition."""

    def audit_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash, loss_hash = sha256(), sha256()
            num_turns = loss_chars = formatted_chars = 0
            for part in parts:
                formatted_chars += len(part["text"])
                for turn in template.parse(part["text"]):
                    num_turns += 1
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                for span in part["loss_spans"]:
                    loss_text = template.unescape(
                        part["text"][span["start"] : span["end"]]
                    )
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conv_id, num_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return _map_partition_rows(formatted_df, audit_partition, AUDIT_SCHEMA)


def _map_partition_rows(df: DataFrame, transform, schema: str) -> DataFrame:
    """Apply ``transform`` to each partition. It takes an iterator of dicts and yields tuples."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in split_batches(batches, "text")
            for record in batch.to_pylist()
        )
        for results in batched(transform(records), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, struct_type))

    return df.mapInArrow(transform_batches, schema)
