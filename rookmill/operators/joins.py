"""Join strategies for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.operators.partitioning import (
    estimate_size_bytes,
    is_small,
    get_shuffle_partitions,
)
from rookmill.sources import scratch

TILE_SIDE = 500
MAX_SALTED_KEYS = 100_000
MAX_LISTED_KEYS = 1_000
# Maximum on-disk size of the keys that an iterative join broadcasts through the driver.
MAX_STEP_KEY_BYTES = 2**18


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions across
    tasks. It skips that optimization when an adjacent aggregate or join shares the partitioning,
    so the key's hash is added to the join keys to prevent this. The key must have the same type
    on both sides.
    """
    keys = [key] if isinstance(key, str) else list(key)
    key_hash = F.xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(table.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def prefilter_right_side(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` for use as the right side of an outer or anti join with ``rows``.

    Spark can't broadcast the left side of such a join, so even a few rows would force a full
    shuffle of a large table. In that case, a semi join drops unmatched keys during the table scan.
    """
    if is_small(table) or not is_small(keys_df := rows.select(*keys)):
        return table
    return table.join(keys_df, list(keys), "left_semi")


def anti_join(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key isn't in ``table``."""
    return rows.join(
        prefilter_right_side(table.select(*keys), rows, keys), list(keys), "left_anti"
    )


def iterative_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join one iteration's ``rows`` to a ``table`` that every iteration reads.

    A sort-merge join keeps Spark from collecting either side on the driver for a broadcast in each
    iteration. Only small key sets are broadcast, to filter the table during its scan. The rows are
    materialized first so that their size is known.
    """
    if estimate_size_bytes(table) > MAX_STEP_KEY_BYTES:
        rows = rows if scratch.is_saved(rows) else scratch.save(rows, "step")
        if estimate_size_bytes(keys_df := rows.select(key)) <= MAX_STEP_KEY_BYTES:
            table = table.join(keys_df, key, "left_semi")
    return rows.join(table.hint("merge"), key, how)


def filter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose key is in the single column of ``keys_df``.

    Bigint keys are pushed down to the Parquet scan for data skipping: as an ``IN`` list if there
    are few, and as a range predicate otherwise.
    """
    ((key, key_type),) = keys_df.dtypes
    if key_type != "bigint":
        return table.join(keys_df, key, "left_semi")
    key_literals = [
        str(value) for (value,) in keys_df.dropna().take(MAX_LISTED_KEYS + 1)
    ]
    if len(key_literals) <= MAX_LISTED_KEYS:
        return table.filter(
            f"{key} IN ({', '.join(key_literals)})" if key_literals else "false"
        )
    in_range = F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    return table.filter(in_range).join(keys_df, key, "left_semi")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys on both sides.

    Spark detects skew by input size, so a key whose output is far larger than its input would run
    in a single task. The rows of each such key are hashed into a grid of salt buckets with about
    ``tile_side ** 2`` output rows each, which are distributed across the cluster. Only the
    ``MAX_SALTED_KEYS`` most skewed keys are broadcast and salted; any other key accounts for too
    little of the work to matter.

    ``key_counts`` holds the keys and their left and right row counts. If it is omitted, both inputs
    are read again to count them, so materialize expensive inputs first.
    """
    keys = list(keys)
    if key_counts is None:
        sides = left.selectExpr(*keys, "1 AS l", "0 AS r").union(
            right.selectExpr(*keys, "0", "1")
        )
        key_counts = sides.groupBy(*keys).sum("l", "r")
    output_count = F.expr("double(l) * r")
    salt_counts = F.broadcast(
        key_counts.toDF(*keys, "l", "r")
        .filter(output_count > tile_side**2)
        .orderBy(output_count.desc(), *keys)
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            *keys,
            f"ceil(l / greatest({tile_side}, {tile_side**2} / r)) AS _rows",
            f"ceil(r / greatest({tile_side}, {tile_side**2} / l)) AS _columns",
        )
    )
    salted_keys = [*keys, "_row", "_column"]

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.expr(f"coalesce({salt_col}s, 1)"))
        replica_ids = F.expr(f"explode(sequence(0, coalesce({replica_col}s, 1) - 1))")
        return (
            df.join(salt_counts, keys, "left")
            .select(*df.columns, salt.alias(salt_col), replica_ids.alias(replica_col))
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)
        )

    joined = add_salt(left, "_row", "_column").join(
        add_salt(right, "_column", "_row"), salted_keys
    )
    return joined.drop("_row", "_column")
