"""Deduplicate lines across documents, keeping boilerplate such as menus and footers in only one.

Lines are counted by their 128-bit hashes. Duplicate hashes are partitioned into shards, and a
minimal perfect hash indexes each shard's arrays of fingerprints, counts and owner document ids.
Documents probe those arrays; individual lines are never shuffled or joined. A unique line needs no
slot, because it fails the fingerprint check at whichever slot it maps to.

The most frequent lines, up to a fixed limit, go into resident shards that are broadcast to every
task. Any remaining duplicates stay in a table of remote shards, and packed probes are shuffled to
them. Those lines are all infrequent, so there are no hot shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rookmill.llm.batches import (
    to_binary_array,
    flat,
    lengths_to_offsets,
    quoted,
    split_batches,
    iter_slices,
    to_struct_array,
    sanitize_text,
)
from rookmill.llm.perfect_hash import PerfectHash
from rookmill.llm.selection import text_hash
from rookmill.operators.joins import lookup
from rookmill.operators.partitioning import get_shuffle_partitions
from rookmill.sources import scratch

MIN_KEY_CHARS = 10
MIN_DOCUMENTS = 2
# A line takes at most 25 bytes in a shard, so the broadcast shards take at most 52 MB.
MAX_BROADCAST_LINES = 2**21
LINES_PER_BROADCAST_SHARD = 2**18
PROBES_PER_SHARD = 2**21
TEXT_BYTES_PER_CALL = 4 * 2**20
WHITESPACE = " \t\n\x0b\x0c\r"

SHARD_SCHEMA = """
    shard int, words binary, level_words array<bigint>,
    fingerprints binary, counts binary, owners binary
"""
CLEANED_SCHEMA = "text string, n_lines bigint, n_dropped bigint"
# A shard lookup request: the line's hash, its document and its line number in that document.
PROBE_DTYPE = np.dtype(
    [
        ("hash", "<u8", 2),
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("text_hash", "<i8"),
        ("line", "<i4"),
    ]
)


@dataclass(frozen=True)
class LineIndex:
    """Duplicate line index: broadcast ``resident`` shards and an optional ``remote`` shard table."""

    min_key_chars: int
    resident: Broadcast
    resident_shards: int
    remote: DataFrame | None
    remote_shards: int


def build_line_index(
    documents_df: DataFrame,
    min_key_chars: int = MIN_KEY_CHARS,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> LineIndex:
    """Index each duplicate line key with its row count and the smallest ``doc_id`` containing it.

    Texts are split on line feeds. A key is a line with ASCII whitespace trimmed and A-Z lowercased;
    keys shorter than ``min_key_chars`` code points are skipped.
    ``max_broadcast_lines`` limits the broadcast size and does not affect results.
    """

    def count_line_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_CALL):
            lines = _Lines.of(batch["text"], min_key_chars)
            shard_keys, fingerprints = np.ascontiguousarray(lines.hashes.view("<i8").T)
            line_keys = pa.table(
                {"route": shard_keys, "check": fingerprints, "row": lines.rows}
            )
            line_keys = line_keys.group_by(
                line_keys.column_names, use_threads=False
            ).aggregate([])
            line_keys = line_keys.append_column(
                "doc_id", batch["doc_id"].take(line_keys["row"].to_numpy())
            )
            by_key = line_keys.group_by(["route", "check"], use_threads=False)
            yield from by_key.aggregate(
                [("row", "count"), ("doc_id", "min")]
            ).to_batches()

    partial_df = _select_texts(documents_df).mapInArrow(
        count_line_keys,
        "route bigint, check bigint, row_count bigint, doc_id_min bigint",
    )
    counts_df = partial_df.groupBy("route", "check").agg(
        F.sum("row_count").alias("count"), F.min("doc_id_min").alias("owner")
    )
    observation = Observation()
    counts_df = counts_df.observe(observation, F.sum("count").alias("probes"))
    duplicates_df = scratch.save(
        counts_df.filter("count > 1 AND owner IS NOT NULL"), "lines"
    )
    num_lines, occurrences = duplicates_df.agg(F.count("*"), F.sum("count")).first()

    # Fewer than n lines can each exceed 1/n of all occurrences, which bounds the broadcast size.
    count_cutoff = (
        occurrences / max(max_broadcast_lines, 1)
        if num_lines > max_broadcast_lines
        else 0
    )
    num_resident_shards = (
        1 + min(num_lines, max_broadcast_lines) // LINES_PER_BROADCAST_SHARD
    )
    resident_table = _build_shards(
        duplicates_df.filter(F.col("count") > count_cutoff), num_resident_shards
    ).toArrow()
    remote_df, num_remote_shards = None, 0
    if count_cutoff:
        min_shards = 1 + observation.get["probes"] // PROBES_PER_SHARD
        num_remote_shards = max(
            min_shards, get_shuffle_partitions(documents_df.sparkSession)
        )
        remote_df = _build_shards(
            duplicates_df.filter(F.col("count") <= count_cutoff), num_remote_shards
        )
        remote_df = scratch.save(remote_df, "line-shards")
    scratch.discard(duplicates_df)
    broadcast_shards = documents_df.sparkSession.sparkContext.broadcast(
        resident_table.to_pylist()
    )
    return LineIndex(
        min_key_chars,
        broadcast_shards,
        num_resident_shards,
        remote_df,
        num_remote_shards,
    )


def drop_repeated_lines(
    documents_df: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove lines from ``text`` whose key occurs in at least ``min_documents`` rows.

    The smallest ``doc_id`` containing a key keeps all its occurrences. Counts come from ``index``,
    which is built from ``documents_df`` by default. Every row is returned with the cleaned
    ``text``, the original line count ``n_lines``, and ``n_dropped``. Other columns pass through;
    existing ``n_lines`` and ``n_dropped`` columns are replaced.

    A null or empty text counts as one empty line. Texts and lines are never truncated. Duplicate
    rows are counted separately, but all rows that share the smallest id keep the line. Null ids
    sort last. Empty input gives empty output. Keys are compared by hash, with a false positive
    probability of 2^-64 per line.
    """
    if min_documents < 2:
        raise ValueError("a line is repeated only if it is in two documents or more")
    index = index or build_line_index(documents_df)
    broadcast_shards = index.resident
    num_shards = index.resident_shards
    min_key_chars = index.min_key_chars

    @F.arrow_udf(CLEANED_SCHEMA)
    def deduplicate_lines(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        shards = {
            packed["shard"]: _Shard.unpack(packed) for packed in broadcast_shards.value
        }

        def deduplicate_slice(
            doc_ids: pa.Array, texts: pa.Array, remote_drops: pa.Array
        ) -> pa.Array:
            lines = _Lines.of(texts, min_key_chars)
            is_dropped = np.zeros(lines.offsets[-1], bool)
            starts = lines.offsets[:-1].repeat(
                remote_drops.value_lengths().fill_null(0).to_numpy()
            )
            is_dropped[starts + remote_drops.flatten().to_numpy()] = True
            probes = lines.probes(doc_ids)
            for shard_id, probe_indices in _group_by_shard(probes, num_shards):
                if shard_id in shards:
                    should_drop = shards[shard_id].loses_line(
                        probes[probe_indices], min_documents
                    )
                    is_dropped[lines.keyed[probe_indices[should_drop]]] = True
            return lines.without(is_dropped)

        for doc_ids, texts, remote_drops in batches:
            slices = iter_slices(texts, TEXT_BYTES_PER_CALL)
            yield pa.concat_arrays(
                [
                    deduplicate_slice(doc_ids[s], texts[s], remote_drops[s])
                    for s in slices
                ]
            )

    texts_df = _select_texts(
        documents_df, F.struct(*_get_passthrough_columns(documents_df)).alias("others")
    )
    if index.remote is None:
        texts_df = texts_df.withColumn("found", F.lit(None).cast("array<int>"))
    else:
        texts_df = texts_df.withColumn(
            "document", F.struct("doc_id", text_hash()).cast("string")
        )
        texts_df = lookup(
            texts_df,
            _probe_remote_shards(documents_df, index, min_documents),
            "document",
            "left",
        )
    cleaned_df = texts_df.select(
        "others", deduplicate_lines("doc_id", "text", "found").alias("cleaned")
    )
    passthrough_cols = [
        F.col(f"others.{name}") for name in _get_passthrough_columns(documents_df)
    ]
    return cleaned_df.select(*passthrough_cols, "cleaned.*")


class _Lines(NamedTuple):
    """The flattened lines of a batch, with the position, row and hash of each line that has a key."""

    values: pa.Array
    offsets: np.ndarray
    keyed: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_key_chars: int) -> "_Lines":
        line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
        values = line_lists.flatten()
        offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
        keys = pc.ascii_lower(pc.ascii_trim(values, WHITESPACE))
        key_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_key_chars)
        key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)[key_indices]
        hashes = np.frombuffer(
            b"".join(map(xxh3_128_digest, key_bytes)), "<u8"
        ).reshape(-1, 2)
        return cls(
            values,
            offsets,
            key_indices,
            np.searchsorted(offsets, key_indices, "right") - 1,
            hashes,
        )

    def probes(self, doc_ids: pa.Array) -> np.ndarray:
        probes = np.zeros(len(self.keyed), PROBE_DTYPE)
        probes["hash"], probes["line"] = (
            self.hashes,
            self.keyed - self.offsets[self.rows],
        )
        probes["doc_id"] = doc_ids.fill_null(0).to_numpy()[self.rows]
        probes["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)[self.rows]
        return probes

    def without(self, is_dropped: np.ndarray) -> pa.StructArray:
        new_offsets = lengths_to_offsets(~is_dropped)[self.offsets]
        retained_lines = pa.ListArray.from_arrays(
            new_offsets, self.values.filter(~is_dropped)
        )
        n_lines = np.diff(self.offsets)
        text = pc.binary_join(retained_lines, "\n")
        return to_struct_array(
            text=text, n_lines=n_lines, n_dropped=n_lines - np.diff(new_offsets)
        )


class _Shard(NamedTuple):
    """One slot per line key. Half of the hash is the shard key, the other half the fingerprint."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def unpack(cls, packed: dict) -> "_Shard":
        perfect_hash = PerfectHash(
            np.frombuffer(packed["words"], "<u8"), packed["level_words"]
        )
        fingerprints = np.frombuffer(packed["fingerprints"], "<u8")
        counts = np.frombuffer(
            packed["counts"], f"<u{len(packed['counts']) // len(fingerprints)}"
        )
        return cls(
            perfect_hash, fingerprints, counts, np.frombuffer(packed["owners"], "<i8")
        )

    def loses_line(self, probes: np.ndarray, min_documents: int) -> np.ndarray:
        slots = self.function.slots(probes["hash"])
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == probes["hash"][:, 1])
        is_owner = probes["has_id"] & (probes["doc_id"] == self.owners[slots])
        return is_indexed & (self.counts[slots] >= min_documents) & ~is_owner


def _build_shards(lines_df: DataFrame, num_shards: int) -> DataFrame:
    def pack_shard(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        hashes = np.column_stack(
            [group["route"].to_numpy(), group["check"].to_numpy()]
        ).view("<u8")
        perfect_hash = PerfectHash.of(hashes)
        slot_order = np.argsort(perfect_hash.slots(hashes))
        counts = group["count"].to_numpy()
        return pa.table(
            {
                "shard": pa.repeat(key[0], 1),
                "words": [perfect_hash.words.tobytes()],
                "level_words": [perfect_hash.level_words],
                "fingerprints": [hashes[slot_order, 1].tobytes()],
                "counts": [
                    counts[slot_order]
                    .astype(np.min_scalar_type(counts.max()))
                    .tobytes()
                ],
                "owners": [group["owner"].to_numpy()[slot_order].tobytes()],
            }
        )

    sharded_df = lines_df.withColumn(
        "shard", F.pmod("route", F.lit(num_shards)).cast("int")
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, SHARD_SCHEMA)


def _probe_remote_shards(
    documents_df: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Probe remote shards for the line numbers to drop (``found``) per affected ``document``."""
    num_shards = index.remote_shards
    min_key_chars = index.min_key_chars

    def build_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_CALL):
            lines = _Lines.of(batch["text"], min_key_chars)
            probes = lines.probes(batch["doc_id"])
            probes["text_hash"] = batch["text_hash"].to_numpy()[lines.rows]
            order, shard_ids, offsets = _argsort_by_shard(probes, num_shards)
            yield pa.record_batch(
                {"shard": shard_ids, "probes": to_binary_array(probes[order], offsets)}
            )

    def probe_shard(shard_table: pa.Table, probe_table: pa.Table) -> pa.Table:
        probes = np.zeros(0, PROBE_DTYPE)
        if len(shard_table) and len(probe_table):
            probes, _ = flat(probe_table["probes"].combine_chunks(), PROBE_DTYPE)
            probes = probes[
                _Shard.unpack(*shard_table.to_pylist()).loses_line(
                    probes, min_documents
                )
            ]
        doc_ids = pa.array(probes["doc_id"].copy(), mask=~probes["has_id"])
        return pa.table(
            {"doc_id": doc_ids, **{n: probes[n].copy() for n in ("text_hash", "line")}}
        )

    probes_df = _select_texts(documents_df, text_hash()).mapInArrow(
        build_probes, "shard int, probes binary"
    )
    cogrouped = index.remote.groupBy("shard").cogroup(probes_df.groupBy("shard"))
    drops_df = cogrouped.applyInArrow(
        probe_shard, "doc_id bigint, text_hash bigint, line int"
    )
    join_key = F.struct("doc_id", "text_hash").cast("string").alias("document")
    return scratch.save(
        drops_df.groupBy(join_key).agg(F.collect_set("line").alias("found")), "drops"
    )


def _argsort_by_shard(
    probes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``probes`` by shard, the distinct shard ids and their offsets."""
    target_shards = (probes["hash"][:, 0].view("<i8") % num_shards).astype(np.int32)
    shard_ids, sizes = np.unique(target_shards, return_counts=True)
    return (
        np.argsort(target_shards, kind="stable"),
        shard_ids,
        lengths_to_offsets(sizes),
    )


def _group_by_shard(
    probes: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    order, shard_ids, offsets = _argsort_by_shard(probes, num_shards)
    return zip(shard_ids.tolist(), np.split(order, offsets[1:-1]))


def _select_texts(documents_df: DataFrame, *extra_cols) -> DataFrame:
    return documents_df.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_cols
    )


def _get_passthrough_columns(documents_df: DataFrame) -> list[str]:
    return list(map(quoted, documents_df.drop("text", "n_lines", "n_dropped").columns))
