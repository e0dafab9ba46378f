"""Streaming aggregation of game counts from export lines or game records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookmill.functions.games import game_hour
from rookmill.operators import game_lines, upsets
from rookmill.sources import scratch
from rookmill.sources.schemas import GAMES
from rookmill.sources.store import Change, Store
from rookmill.streaming.sink import write_stream_to_store

TABLES = {
    "counters": "metric string, n bigint",
    "hours": "hour_start timestamp, "
    + ", ".join(f"{name} bigint" for name in upsets.METRICS),
    "untimed_games": GAMES,
}


def open_game_counts(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, TABLES)


def follow_export_lines(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals over all valid lines in the ``counters`` table."""
    conditions = game_lines.strict_metric_conditions()
    totals = game_lines.parse_and_validate_lines(
        game_lines.filter_data_lines(lines)
    ).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )

    def overwrite_counters(txn: Change, counts: DataFrame) -> None:
        txn.replace("counters", upsets.unpivot_metrics(counts))

    return write_stream_to_store(
        totals, store, "counters", overwrite_counters, every, output_mode="complete"
    )


def follow_games(
    games: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts in ``hours`` and quarantine games without a valid timestamp.

    Each batch is merged into the stored hourly counts, which are the only state. There is
    therefore no watermark, and a game is counted in its event-time hour however late it arrives.
    """

    def merge_hourly_counts(txn: Change, batch_df: DataFrame) -> None:
        txn.append("untimed_games", batch_df.filter(game_hour().isNull()))
        batch_counts = upsets.aggregate_by_hour(batch_df).withColumn(
            "changed", F.lit(True)
        )
        totals = (
            batch_counts.unionByName(txn.read("hours"), allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                F.expr("any(changed) AS changed"),
                *[F.sum(m).alias(m) for m in upsets.METRICS],
            )
        )
        txn.upsert(
            "hours", scratch.save(totals.filter("changed"), "hours"), "hour_start"
        )

    return write_stream_to_store(games, store, "hours", merge_hourly_counts, every)
