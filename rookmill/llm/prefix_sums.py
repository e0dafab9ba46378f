"""Distributed prefix sums that avoid shuffling an entire group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    block: str,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows in the group.

    The ``block`` column must split each group into contiguous ranges of ``order``. Blocks are
    summed independently, and only their totals are combined. ``df`` is scanned twice. Neither
    ``block`` nor ``group_cols`` may contain nulls.
    """
    keys = [*group_cols, block]
    block_totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    block_offset = _exclusive_prefix_sum(
        F.col("_total"), Window.partitionBy(*group_cols).orderBy(block)
    )
    sum_within_block = _exclusive_prefix_sum(
        value, Window.partitionBy(*keys).orderBy(*order)
    )
    joined_df = df.join(
        block_totals.select(*keys, block_offset.alias("_earlier")), keys
    )
    return joined_df.select(
        *df.columns, (F.col("_earlier") + sum_within_block).alias(output_col)
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
