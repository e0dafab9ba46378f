"""Replicate rows by a count column, with support for large, skewed counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.operators.partitioning import get_shuffle_partitions

COPIES_PER_BLOCK = 10_000


def replicate_rows(df: DataFrame, count: str, name: str) -> DataFrame:
    """Repeat each row by its positive ``count`` column, adding a 1-based index column ``name``.

    A single row may account for much of the output. To avoid skew, blocks after the first are
    repartitioned across tasks before they are exploded. ``df`` is scanned twice.
    """
    block_size = F.lit(COPIES_PER_BLOCK).cast("bigint")
    first_blocks = df.withColumn(name, F.lit(1).cast("bigint"))
    remaining_blocks = (
        df.filter(F.col(count) > block_size)
        .withColumn(
            name, F.explode_outer(F.sequence(block_size + 1, count, block_size))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), name)
    )
    copy_indices = F.sequence(name, F.least(F.col(name) + block_size - 1, count))
    return first_blocks.union(remaining_blocks).withColumn(
        name, F.explode_outer(copy_indices)
    )
