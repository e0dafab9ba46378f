"""Helpers for DataFrame size estimation, broadcast checks and repartitioning."""

from pyspark.sql import DataFrame, SparkSession

SMALL_BELOW_BYTES = 10 * 2**20
MAX_BROADCAST_ROWS = 1_000_000
SPREAD_BELOW_BYTES_PER_CORE = 64 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file scan is the size on disk."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is small enough to broadcast."""
    return estimate_size_bytes(df) < SMALL_BELOW_BYTES


def fits_broadcast(distinct_df: DataFrame) -> bool:
    """Return whether it is safe to force a broadcast.

    Files are compressed, so the row count is limited as well as the size.
    """
    if not is_small(distinct_df):
        return False
    size_within_row_limit = estimate_size_bytes(distinct_df) <= MAX_BROADCAST_ROWS
    return size_within_row_limit or distinct_df.count() <= MAX_BROADCAST_ROWS


def within_broadcast_limit(distinct_df: DataFrame) -> bool:
    """Return whether the input meets ``fits_broadcast`` and the session's broadcast threshold."""
    sql_conf = distinct_df.sparkSession._jsparkSession.sessionState().conf()
    within_threshold = (
        estimate_size_bytes(distinct_df) <= sql_conf.autoBroadcastJoinThreshold()
    )
    return within_threshold and fits_broadcast(distinct_df)


def has_a_file_per_core(df: DataFrame) -> bool:
    return len(df._jdf.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, threshold_bytes_per_core: int | None = None) -> DataFrame:
    """Repartition a small ``df`` across all cores before expensive per-row work such as parsing.

    A large input already has enough splits and is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = cores * (threshold_bytes_per_core or SPREAD_BELOW_BYTES_PER_CORE)
    return df.repartition(cores) if estimate_size_bytes(df) < threshold_bytes else df
