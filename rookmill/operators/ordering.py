"""Row numbering, ranking and top-k selection without sorting a large table in a single task.

The table is range-partitioned and each partition is processed by its own task. Only one summary
row per partition is collected to compute the partition offsets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookmill.operators.joins import lookup
from rookmill.sources import scratch
from rookmill.sources.tables import small_table

SortOrder = Sequence[Column | str]

ROWS_PER_RANGE = 100_000
SCORE_DECIMALS = 9
# Allows for score rounding, so that a row that might tie is never pruned.
SCORE_MARGIN = 1e-8


def order_by_score_desc(score: str, tie_breaker: str) -> SortOrder:
    """Return a descending sort order on ``score``, rounded so summation order can't break ties."""
    return [F.round(score, SCORE_DECIMALS).desc(), F.col(tie_breaker)]


def with_row_number(
    df: DataFrame,
    order: SortOrder,
    name: str,
    start: int = 1,
    at_most: float = math.inf,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as column ``name``. ``order`` must be unique.

    ``at_most`` is a known upper bound on the row count. If it doesn't exceed ``ROWS_PER_RANGE``,
    the input is neither sampled nor materialized.
    """
    if at_most <= ROWS_PER_RANGE:
        # The limit lets Spark merge any number of partitions without sampling for range boundaries.
        sorted_df = (
            df.orderBy(*order).limit(at_most).coalesce(1).sortWithinPartitions(*order)
        )
        return sorted_df.withColumn(name, F.monotonically_increasing_id() + start)
    partitioned = save_range_partitions(df, order)
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = []
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets.append((partition_id, start - first_position))
        start += row_count
    offsets_df = small_table(df.sparkSession, offsets, "_range int, _shift bigint")
    return partitioned.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, F.expr("_position + _shift").alias(name)
    )


def with_rank(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the rank by descending ``value`` as column ``name``, handling ties like SQL ``RANK``."""
    order = [F.desc("_value"), *df.columns]
    numbered = with_row_number(df.withColumn("_value", value), order, "_number")
    return _with_min_row_number(numbered, "_value", name).drop("_value", "_number")


def top_k(
    df: DataFrame, group_col: str, order: SortOrder, k: int, name: str
) -> DataFrame:
    """Keep the first ``k`` rows of each group and add their 1-based row number as column ``name``.

    For ``k`` up to ``get_window_group_limit``, Spark limits each group to ``k`` rows per task
    before the shuffle, so skewed groups stay small. A larger ``k`` uses distributed row numbering.
    """
    if k <= get_window_group_limit(df):
        row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
        return df.withColumn(name, row_number).filter(F.col(name) <= k)
    numbered = with_row_number(df, [group_col, *order], "_number")
    row_number = F.expr("_number - _first + 1")
    top_df = _with_min_row_number(numbered, group_col, "_first").filter(row_number <= k)
    return top_df.select(*df.columns, row_number.cast("int").alias(name))


def get_window_group_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def save_range_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order``, adding partition id ``_range`` and an increasing ``_position``.

    The boundaries are sampled, so the result is materialized before anything relies on them.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return scratch.save(sorted_df.withColumns(position_cols), "ranges")


def _with_min_row_number(df: DataFrame, group_col: str, name: str) -> DataFrame:
    return lookup(
        df, df.groupBy(group_col).agg(F.min("_number").alias(name)), group_col
    )
