"""Approximate game statistics computed from samples or fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.functions.games import (
    is_time_forfeit,
    is_upset,
    select_winner_value,
    winner_deficit,
)
from rookmill.functions.sketches import distinct_sketch
from rookmill.operators.upsets import METRICS, NO_SEGMENT, count_games


def estimate_counts_from_sample(
    games: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Count the metrics in a random sample of games and extrapolate to the full table."""
    return (
        count_games(games.sample(fraction=fraction, seed=seed))
        .unpivot([], list(METRICS), "metric", "sampled")
        .withColumn("estimate", F.round(F.col("sampled") / fraction).cast("bigint"))
    )


def estimate_distinct_players(
    games: DataFrame, segment_col: str = "time_control", relative_error: float = 0.05
) -> DataFrame:
    """Return exact game counts and approximate distinct players and upset winners per segment."""
    players_sketch = F.hll_union(
        *[distinct_sketch(F.col(side), relative_error) for side in ("white", "black")]
    )
    upset_winners_sketch = distinct_sketch(
        F.when(is_upset(), select_winner_value("white", "black")), relative_error
    )
    return games.groupBy(
        F.coalesce(segment_col, F.lit(NO_SEGMENT)).alias(segment_col)
    ).agg(
        F.count("*").alias("total_games"),
        F.hll_sketch_estimate(players_sketch).alias("players"),
        F.hll_sketch_estimate(upset_winners_sketch).alias("upset_winners"),
    )


def estimate_deficit_quantiles(
    games: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of the winner's rating deficit for time forfeits and for other wins.

    The rank error of each value is at most ``1 / accuracy`` of the group size.
    """
    wins = games.select(
        is_time_forfeit().alias("is_time_forfeit"), winner_deficit().alias("deficit")
    ).filter("deficit IS NOT NULL")
    summaries = wins.groupBy("is_time_forfeit").agg(
        F.lit(list(percentiles)).alias("pct"),
        F.count("*").alias("n"),
        F.percentile_approx(
            "deficit", [pct / 100 for pct in percentiles], accuracy
        ).alias("deficit"),
    )
    quantiles = summaries.select(
        "is_time_forfeit", "n", F.inline(F.arrays_zip("pct", "deficit"))
    )
    return quantiles.select("is_time_forfeit", "pct", "n", "deficit")
