"""Number the turns within each conversation, handling heavily skewed conversation sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookmill.operators.joins import lookup
from rookmill.operators.ordering import SortOrder, with_row_number
from rookmill.sources import scratch

TURNS_PER_TASK = 10_000


def number_turns(
    turns: DataFrame, order: SortOrder, task_turns: int = TURNS_PER_TASK
) -> DataFrame:
    """Add a zero-based ``position`` within each ``conv_id``. ``conv_id`` must not be null.

    Conversations with more than ``task_turns`` rows are sorted across multiple tasks.
    """
    turn_counts = turns.groupBy("conv_id").count()
    skewed_ids = scratch.save(
        turn_counts.filter(F.col("count") > task_turns).select("conv_id"), "long"
    )
    window = Window.partitionBy("conv_id").orderBy(*order)
    position = F.row_number().over(window).cast("bigint") - 1
    if skewed_ids.isEmpty():
        return turns.withColumn("position", position)

    # Only identical rows tie, so a unique id can safely break ties and spread those rows across
    # range partitions.
    skewed_turns = lookup(turns, skewed_ids, "conv_id", "left_semi")
    skewed_turns = scratch.save(
        skewed_turns.withColumn("serial", F.monotonically_increasing_id()), "long"
    )
    numbered = with_row_number(skewed_turns, ["conv_id", *order, "serial"], "number")
    scratch.discard(skewed_turns)
    start_offsets = numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    skewed_with_position = lookup(numbered, start_offsets, "conv_id").selectExpr(
        *turns.columns, "number - first"
    )
    regular_turns = lookup(turns, skewed_ids, "conv_id", "left_anti")
    return (
        regular_turns.withColumn("position", position)
        .select(*turns.columns, "position")
        .union(skewed_with_position)
    )
