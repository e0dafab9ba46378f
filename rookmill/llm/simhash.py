"""SimHash near-duplicate detection without false negatives, using covering LSH (Pagh, SODA 2016).

Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each such vector ``v``
defines a hash table whose mask selects the positions whose vector has an odd dot product with
``v``. For any ``radius`` positions, some ``v`` is orthogonal to all their vectors, so fingerprints
that differ only in those positions are equal under that mask and hash to the same bucket.

Oversized buckets are split recursively with the same scheme, over the bits not yet masked. Each
level roughly halves those bits, so buckets become small after a few levels and no pair is missed.
"""

import random
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rookmill.llm.batches import lengths_to_offsets, make_text_udf
from rookmill.llm.selection import dedup_sort_key, text_hash
from rookmill.operators.components import find_component_roots
from rookmill.operators.joins import lookup
from rookmill.sources import scratch

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
# The number of hash tables doubles with each bit of radius.
MAX_HAMMING_RADIUS = 8
BUCKET_SIZE = 1024


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` per row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the minimum id in the connected component, and ``kept`` flags that document. ``bucket_size``
    limits how many fingerprints a task compares at once and does not affect the result.

    Null, empty or blank text has fingerprint 0 and is matched like any other; text is never
    truncated. Null ids sort last, so ``component_id`` is null only if every id in the component is.
    Duplicate rows get identical results. Other columns are ignored. Empty input gives empty output.
    """
    hashed = documents.select(
        "doc_id", simhash("text", shingle_words).alias("id"), text_hash()
    )
    hashed = scratch.save(hashed, "simhashes")
    distinct = hashed.groupBy("id").agg(F.min(dedup_sort_key()).alias("first"))
    distinct = scratch.save(distinct, "distinct")

    roots = find_component_roots(
        find_spanning_edges(distinct.select("id"), radius, bucket_size)
    )
    components = distinct.join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    components = scratch.save(components, "rooted")
    representatives = components.groupBy("root").agg(F.min("first").alias("first"))
    return lookup(
        hashed, lookup(components.drop("first"), representatives, "root"), "id"
    ).select(
        "doc_id",
        F.col("id").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (dedup_sort_key() == F.col("first")).alias("kept"),
        "text_hash",
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def fingerprint_text(content: bytes) -> bytes:
        words = content.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            map(fingerprint_text, texts.cast(pa.large_binary()).to_pylist())
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return make_text_udf(fingerprint_batch, "bigint")(text)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks extending ``base_mask`` so that any ``radius`` other bits lie outside some mask."""
    unit_vectors = [1 << bit for bit in range(radius + 1)]
    other_vectors = [
        vector for vector in range(1, 2 << radius) if vector not in unit_vectors
    ]
    # Unit vectors go first so that every mask gains a bit while more than ``radius`` bits are free.
    vectors = unit_vectors + random.Random(SEED).sample(
        other_vectors, len(other_vectors)
    )
    weights = [1 << bit for bit in range(FINGERPRINT_BITS - 1)] + [
        -(1 << FINGERPRINT_BITS - 1)
    ]
    free_bits = list(
        zip((weight for weight in weights if not base_mask & weight), cycle(vectors))
    )
    return [
        base_mask
        + sum(
            weight
            for weight, vector in free_bits
            if (vector & table_vector).bit_count() % 2
        )
        for table_vector in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges linking distinct fingerprints into the same components as all pairs within ``radius``.

    Each bucket emits fewer edges than it has members, however many of them are near duplicates.
    """
    if not 0 <= radius <= MAX_HAMMING_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_HAMMING_RADIUS}")

    @F.arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined = [
            build_covering_masks(radius, mask)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_spanning_forest(batch["members"], radius) for batch in batches)

    bucket_key = ["mask", "bits"]
    is_oversized = F.col("count") > max(bucket_size, 2**radius)
    initial_masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in build_covering_masks(radius))
    )
    bucketed = _assign_buckets(fingerprints.toDF("fingerprint"), initial_masks)
    completed_levels = []
    while True:
        oversized = scratch.save(
            bucketed.groupBy(*bucket_key).count().filter(is_oversized), "crowded"
        )
        if oversized.isEmpty():
            break
        completed_levels.append(lookup(bucketed, oversized, bucket_key, "left_anti"))
        rows_to_split = lookup(bucketed, oversized, bucket_key, "left_semi")
        bucketed = scratch.save(
            _assign_buckets(rows_to_split, refine_masks("mask")).distinct(), "crowds"
        )

    bucketed = reduce(DataFrame.unionByName, completed_levels, bucketed)
    buckets = bucketed.groupBy(*bucket_key).agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidate_buckets = buckets.filter("size(members) > 1").select("members")
    return candidate_buckets.mapInArrow(build_edges, "a bigint, b bigint")


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded = df.select("fingerprint", F.explode_outer(masks).alias("mask"))
    return exploded.withColumn("bits", F.expr("fingerprint & mask"))


def _build_spanning_forest(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Run union-find within each bucket and link each member to its component's minimum."""
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = lengths_to_offsets(sizes)[1:].repeat(sizes)
    values = buckets.flatten().to_numpy()
    values = values[np.lexsort((values, bucket_ends))]
    parent = np.arange(len(values))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while (parent[nodes] != nodes).any():
            parent[nodes] = parent[parent[nodes]]
            nodes = parent[nodes]
        return nodes

    nodes = np.arange(len(values))
    for offset in range(1, sizes.max(initial=0)):
        nodes = nodes[nodes + offset < bucket_ends[nodes]]
        differing_bits = (values[nodes] ^ values[nodes + offset]).view(np.uint64)
        matched = nodes[np.bitwise_count(differing_bits) <= radius]
        left = find_roots(matched)
        right = find_roots(matched + offset)
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            left, right = find_roots(left), find_roots(right)
    roots = values[find_roots(np.arange(len(values)))]
    return pa.record_batch({"a": values[roots != values], "b": roots[roots != values]})
