"""Pair each text with the next one in id order, using a single shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookmill.llm.batches import sanitize_text
from rookmill.llm.selection import text_hash
from rookmill.operators.partitioning import get_shuffle_partitions

SAMPLES_PER_RANGE = 100
SORT_KEY_DTYPE = np.dtype([("has_no_id", "i8"), ("id", "i8"), ("text_hash", "i8")])
# Row roles: OWN is a row in its own range, GUEST is a boundary row replicated to the previous range
# as lookahead, and COPY is a duplicate of a boundary row, which needs no neighbour.
OWN, GUEST, COPY = range(3)


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next``, the next row's text, wrapping around at the end.

    Rows are range-partitioned on boundary keys taken from the data. Each boundary row is replicated
    to the previous range, so no task has to process all texts. A hot id may span several ranges.

    Null text is treated as empty, and text is never truncated. Null ids sort last and ties are
    broken by text hash, so duplicate rows are adjacent. Other columns are ignored. Empty input
    gives an empty result.
    """
    id_fields = F.isnull("doc_id").cast("bigint"), F.coalesce("doc_id", F.lit(0)).cast(
        "bigint"
    )
    sort_key = F.struct(
        *(field.alias(name) for field, name in zip(id_fields, SORT_KEY_DTYPE.names)),
        text_hash(),
    )
    keyed_df = documents.select(
        "doc_id", sanitize_text().alias("text"), sort_key.alias("key")
    )
    boundaries = _sample_range_boundaries(
        keyed_df, get_shuffle_partitions(documents.sparkSession)
    )
    previous_range = (np.searchsorted(boundaries, boundaries) - 1) % len(boundaries)
    assignment_type = pa.list_(pa.struct({"range": pa.int32(), "role": pa.int32()}))

    @F.arrow_udf("array<struct<range: int, role: int>>")
    def assign_ranges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        boundary_counts = np.zeros(len(boundaries), int)
        for batch in batches:
            keys = np.rec.fromarrays(
                [batch.field(name).to_numpy() for name in SORT_KEY_DTYPE.names],
                SORT_KEY_DTYPE,
            )
            range_ids = np.searchsorted(boundaries, keys, side="right") - 1
            assignments = [[(range_id, OWN)] for range_id in range_ids.tolist()]
            for row in np.flatnonzero(boundaries[range_ids] == keys):
                if num_seen := boundary_counts[range_ids[row]]:
                    assignments[row] = [
                        ((range_ids[row] + num_seen) % len(boundaries), COPY)
                    ]
                else:
                    assignments[row].append((previous_range[range_ids[row]], GUEST))
                boundary_counts[range_ids[row]] += 1
            yield pa.array(assignments, assignment_type)

    partitioned_df = keyed_df.select(
        "*", F.inline_outer(assign_ranges("key"))
    ).repartitionById(len(boundaries), "range")
    lead_text = F.lead("text").over(Window.partitionBy("range").orderBy("role", "key"))
    next_text = F.when(F.col("role") == COPY, F.col("text")).otherwise(lead_text)
    paired_df = partitioned_df.withColumn("next", next_text).filter(
        F.col("role") != GUEST
    )
    return paired_df.select("doc_id", "text", "next")


def _sample_range_boundaries(df: DataFrame, num_ranges: int) -> np.ndarray:
    """Return the minimum key and sample quantiles as range boundaries. Hot keys may repeat."""
    is_sampled = F.rand(0) < SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1)
    keys_df = df.select("key", F.when(is_sampled, F.col("key")).alias("sampled"))
    min_key, sample = keys_df.agg(F.min("key"), F.collect_list("sampled")).first()
    keys = np.sort(
        np.array(
            [tuple(key) for key in (min_key or (0, 0, 0), *sample)], SORT_KEY_DTYPE
        )
    )
    return keys[np.arange(num_ranges) * len(keys) // num_ranges]
