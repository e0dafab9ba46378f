"""Exact deduplication by content-defined chunking, using only built-in Spark expressions.

Chunk boundaries are chosen by sentence hash. Oversized chunks, such as those from scripts without
full stops, are split further by the hash of a short sliding window. Both methods chunk identical
passages the same way regardless of their offset.

A single scan produces the chunks and each document's recipe, the ordered list of its chunk ids.
Each task's distinct chunks are shuffled once and compared byte for byte to detect hash collisions.
Later stages use only the recipes: two texts are equal if and only if their recipes are.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.llm.batches import sanitize_text
from rookmill.llm.copies import replicate_rows
from rookmill.llm.selection import dedup_sort_key, text_hash
from rookmill.operators.joins import lookup
from rookmill.sources import scratch

MEAN_CHUNK_SENTENCES = 12
MAX_CHUNK_CHARS = 8192
WINDOW_BYTES = 16
WINDOWS_PER_BOUNDARY = 512
MIN_BOUNDARY_DISTANCE = 64
FULL_DIGEST_BITS = 256
# Matches any run of ASCII whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s++|(?<! ))"


def find_exact_duplicates(
    documents: DataFrame,
    mean_chunk_sentences: int = MEAN_CHUNK_SENTENCES,
    digest_bits: int = 128,
) -> DataFrame:
    """Group documents whose text is identical after collapsing ASCII whitespace to single spaces.

    Returns one row per input row, with ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and ``text_hash``. Neither
    tuning parameter affects the result: if truncated digests collide, full digests are used.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids
    sort last. Duplicate rows count towards ``group_size``, and exactly one row per group is marked
    ``kept``. Other columns are ignored. Empty input gives an empty result.
    """
    recipes = build_chunk_recipes(
        split_chunks(documents, mean_chunk_sentences), digest_bits
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(dedup_sort_key()).alias("first"), F.sum("rows").alias("group_size")
    )
    joined_df = lookup(recipes, groups, "recipe").drop("recipe")
    return replicate_rows(joined_df, "rows", "row").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        ((dedup_sort_key() == F.col("first")) & (F.col("row") == 1)).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def split_chunks(
    documents: DataFrame, mean_chunk_sentences: int = MEAN_CHUNK_SENTENCES
) -> DataFrame:
    """Split documents into ``chunks`` that concatenate to the normalised text plus a full stop."""
    normalised_df = documents.select(
        "doc_id",
        text_hash(),
        F.regexp_replace(sanitize_text(), IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    document_cols = ["doc_id", "text_hash", "text_sha256"]
    sentences = F.col("sentences")
    sentence_chunks = _group_sentences(sentences, F.col("cuts"))
    chunks = _split_long_chunks(
        _split_long_chunks(sentence_chunks, _split_by_window_hash), _split_at_max_length
    )
    return (
        normalised_df.withColumn("text_sha256", F.sha2("text", 256))
        .withColumn("sentences", F.split("text", r"\."))
        .select(
            *document_cols,
            sentences,
            _find_chunk_boundaries(sentences, mean_chunk_sentences).alias("cuts"),
        )
        .select(*document_cols, chunks.alias("chunks"))
    )


def build_chunk_recipes(chunked_df: DataFrame, digest_bits: int = 128) -> DataFrame:
    """Build each document's verified ``recipe``, with ``rows`` counting copies with the same id.

    A chunk id is a prefix of the chunk's SHA-256. On a hash collision, the recipes are rebuilt
    from full digests.
    """
    aggregations = F.size(F.collect_set("chunk")).alias("contents"), F.count("*").alias(
        "rows"
    )
    for bits in (digest_bits, FULL_DIGEST_BITS):
        counts_df = (
            _build_dedup_entries(chunked_df, bits)
            .groupBy("key", "document")
            .agg(*aggregations)
        )
        # Keep recipes (contents = 0) and collisions (> 1). Verified chunk ids are no longer needed.
        saved_df = scratch.save(counts_df.filter("contents != 1"), "recipes")
        if saved_df.filter("contents > 1").isEmpty():
            return saved_df.selectExpr("document.*", "key AS recipe", "rows")
        scratch.discard(saved_df)
    raise ValueError("two different chunks have the same SHA-256")


def _build_dedup_entries(chunked_df: DataFrame, digest_bits: int) -> DataFrame:
    """Emit one row per ``document``, keyed by recipe, and one per ``chunk``, keyed by chunk id."""
    num_hex_digits = F.lit(2 * -(-digest_bits // 8))
    chunk_ids = F.transform(
        "chunks", lambda chunk: F.left(F.sha2(chunk, 256), num_hex_digits)
    )
    arrays_df = chunked_df.withColumn("ids", chunk_ids).selectExpr(
        "transform(concat(array(array_join(ids, '')), ids), digits -> unhex(digits)) AS key",
        "array(struct(doc_id, text_hash, text_sha256)) AS document",
        "concat(array(string(NULL)), chunks) AS chunk",
    )
    # Use inline_outer: with inline, Spark may infer a filter that recomputes the chunks.
    return arrays_df.select(F.inline_outer(F.arrays_zip(*arrays_df.columns)))


def _find_chunk_boundaries(sentences: Column, mean_chunk_sentences: int) -> Column:
    """Return chunk end offsets in sentences. The end of the text is always a boundary."""

    def is_boundary(end: Column) -> Column:
        hash_matches = F.xxhash64(F.get(sentences, end - 1)) % mean_chunk_sentences == 0
        return hash_matches | (end == F.size(sentences))

    return F.filter(F.sequence(F.lit(1), F.size(sentences)), is_boundary)


def _group_sentences(sentences: Column, boundaries: Column) -> Column:
    def join_sentences(start: Column, length: Column) -> Column:
        return F.concat(
            F.array_join(F.slice(sentences, start, length), "."), F.lit(".")
        )

    return _slice_at_boundaries(boundaries, join_sentences)


def _split_long_chunks(chunks: Column, split_fn: Callable[[Column], Column]) -> Column:
    def split_if_oversized(chunk: Column) -> Column:
        return F.when(
            F.octet_length(chunk) > MAX_CHUNK_CHARS, split_fn(chunk)
        ).otherwise(F.array(chunk))

    return F.flatten(F.transform(chunks, split_if_oversized))


def _split_by_window_hash(stretch: Column) -> Column:
    """Split at UTF-8 character boundaries selected by the hash of the preceding byte window."""

    def split_bytes(content: Column) -> Column:
        def is_boundary(end: Column) -> Column:
            window = F.substring(content, end - (WINDOW_BYTES - 1), WINDOW_BYTES)
            is_continuation_byte = F.substring(content, end + 1, 1).between(
                b"\x80", b"\xbf"
            )
            return (
                F.xxhash64(window) % WINDOWS_PER_BOUNDARY == 0
            ) & ~is_continuation_byte

        def enforce_min_distance(ends: Column) -> Column:
            return F.filter(
                ends,
                lambda end, i: end - _previous_boundary(ends, i)
                >= MIN_BOUNDARY_DISTANCE,
            )

        def extract_chunk(start: Column, length: Column) -> Column:
            return F.substring(content, start, length).cast("string")

        candidates = F.filter(
            F.sequence(F.lit(WINDOW_BYTES), F.length(content) - 1), is_boundary
        )
        boundaries = F.array_append(
            _once(candidates, enforce_min_distance), F.length(content)
        )
        return _once(boundaries, lambda ends: _slice_at_boundaries(ends, extract_chunk))

    return _once(stretch.cast("binary"), split_bytes)


def _split_at_max_length(stretch: Column) -> Column:
    """Fall back to fixed-size chunks for text too repetitive to yield a hash boundary."""
    return F.regexp_extract_all(stretch, F.lit(f"(?s).{{1,{MAX_CHUNK_CHARS}}}+"), 0)


def _slice_at_boundaries(
    boundaries: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Call ``slice_fn`` with the 1-based start and length of the span ending at each boundary."""
    return F.transform(
        boundaries,
        lambda end, i: slice_fn(
            _previous_boundary(boundaries, i) + 1,
            end - _previous_boundary(boundaries, i),
        ),
    )


def _previous_boundary(boundaries: Column, index: Column) -> Column:
    return F.coalesce(F.get(boundaries, index - 1), F.lit(0))


def _once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn``, evaluating ``value`` once. In a lambda, Spark would recompute it per use."""
    return F.transform(F.array(value), fn)[0]
