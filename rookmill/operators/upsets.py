"""Counts, rates and breakdowns comparing time forfeits in upsets with those in all games.

Every function requires the columns ``result``, ``white_elo``, ``black_elo`` and ``termination``.
Each scans once and aggregates partially before the shuffle, so hot players or segments cause no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.functions.games import (
    BLACK_WINS,
    FORFEIT_MARKER,
    UPSET_RATING_GAP,
    WHITE_WINS,
    game_date,
    game_hour,
    is_time_forfeit,
    is_upset,
    winner_deficit,
)
from rookmill.functions.numeric import divide_or_zero

METRICS = ("total_games", "total_time_forfeit", "upset_total", "upset_time_forfeit")
NO_SEGMENT = "(none)"


def metric_conditions(
    rating_gap: int = UPSET_RATING_GAP, upset_marker: str = FORFEIT_MARKER
) -> dict[str, Column]:
    """Return the filter condition for each metric. ``upset_marker`` marks forfeits among upsets."""
    upset = is_upset(rating_gap)
    conditions = (
        F.lit(True),
        is_time_forfeit(),
        upset,
        upset & is_time_forfeit(upset_marker),
    )
    return dict(zip(METRICS, conditions))


def metric_aggregates(
    rating_gap: int = UPSET_RATING_GAP, upset_marker: str = FORFEIT_MARKER
) -> list[Column]:
    return [
        F.count_if(cond).alias(name)
        for name, cond in metric_conditions(rating_gap, upset_marker).items()
    ]


def count_games(
    games: DataFrame,
    rating_gap: int = UPSET_RATING_GAP,
    upset_marker: str = FORFEIT_MARKER,
) -> DataFrame:
    """Return a single row with the four ``METRICS``."""
    return games.agg(*metric_aggregates(rating_gap, upset_marker))


def unpivot_metrics(counts: DataFrame) -> DataFrame:
    """Unpivot a row of ``METRICS`` into ``(metric, n)`` rows, dropping zero counts."""
    return counts.unpivot([], list(METRICS), "metric", "n").filter("n > 0")


def with_verdict(counts: DataFrame) -> DataFrame:
    """Add both forfeit percentages and, if there are forfeits, ``ratio`` and ``hypothesis_confirmed``."""
    upset_pct = divide_or_zero(100 * F.col("upset_time_forfeit"), "upset_total")
    total_pct = divide_or_zero(100 * F.col("total_time_forfeit"), "total_games")
    return (
        counts.withColumns(
            {"upset_percentage": upset_pct, "total_percentage": total_pct}
        )
        .withColumn("ratio", F.try_divide("upset_percentage", "total_percentage"))
        .withColumn("hypothesis_confirmed", F.col("ratio") > 1)
    )


def format_report(counts: DataFrame) -> DataFrame:
    """Return the verdict with rates rounded to two decimals and nulls filled with zero or false."""
    rate_cols = ("upset_percentage", "total_percentage", "ratio")
    return (
        with_verdict(counts)
        .fillna({"ratio": 0.0, "hypothesis_confirmed": False})
        .withColumns({name: F.bround(name, 2) for name in rate_cols})
    )


def flag_games(games: DataFrame, rating_gap: int = UPSET_RATING_GAP) -> DataFrame:
    """Add ``winner_deficit``, ``is_upset`` and ``is_time_forfeit`` to each game."""
    return games.withColumns(
        {
            "winner_deficit": winner_deficit(),
            "is_upset": is_upset(rating_gap),
            "is_time_forfeit": is_time_forfeit(),
        }
    )


def aggregate_by_segment(
    games: DataFrame, dimensions: Sequence[str] = ("event", "time_control", "eco")
) -> DataFrame:
    """Compute the metrics and forfeit ratio for each value of each dimension column."""
    segments = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.coalesce(F.nullif(F.trim(name), F.lit("")), F.lit(NO_SEGMENT)).alias(
                "segment"
            ),
        )
        for name in dimensions
    ]
    return (
        games.select("*", F.inline(F.array(*segments)))
        .groupBy("dimension", "segment")
        .agg(*metric_aggregates())
        .withColumn("ratio", _forfeit_ratio(*METRICS))
    )


def aggregate_by_rating_gap(
    games: DataFrame, gaps: Sequence[int] = range(0, 801, 50)
) -> DataFrame:
    """Compute upset counts and the forfeit ratio for each rating gap threshold."""
    outcomes = games.select(
        winner_deficit().alias("deficit"), is_time_forfeit().alias("forfeit")
    )
    gap_aggregates = [
        F.expr(
            f"struct({gap:d} AS min_gap, count_if(deficit > {gap:d}) AS upset_total,"
            f" count_if(deficit > {gap:d} AND forfeit) AS upset_time_forfeit)"
        )
        for gap in gaps
    ]
    totals = outcomes.agg(
        F.count("*").alias("total_games"),
        F.count_if("forfeit").alias("total_time_forfeit"),
        F.array(*gap_aggregates).alias("gaps"),
    )
    return totals.select("*", F.inline("gaps")).select(
        "min_gap",
        "upset_total",
        "upset_time_forfeit",
        _forfeit_ratio(*METRICS).alias("ratio"),
    )


def aggregate_by_day(games: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily metrics and the rolling forfeit ratio over the trailing ``window_days`` days."""
    daily = games.groupBy(game_date().alias("played")).agg(*metric_aggregates())
    # Explode each day's counts into every window that covers it to avoid a single-partition sort.
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    current_day_counts = [
        F.expr(f"sum({name}) FILTER (WHERE age = 0) AS {name}") for name in METRICS
    ]
    rolling_ratio = _forfeit_ratio(*map(F.sum, METRICS)).alias(f"ratio_{window_days}d")
    return (
        exploded.groupBy(F.date_add("played", "age").alias("game_date"))
        .agg(*current_day_counts, rolling_ratio)
        .dropna(subset=["game_date", "total_games"])
    )


def aggregate_by_hour(games: DataFrame) -> DataFrame:
    """Compute the metrics for each UTC hour with a game. Also supports streaming DataFrames."""
    games_with_hour = games.withColumn("hour_start", game_hour()).filter(
        "hour_start IS NOT NULL"
    )
    return games_with_hour.groupBy("hour_start").agg(*metric_aggregates())


def build_player_profiles(games: DataFrame) -> DataFrame:
    """Count each player's games, upset wins and losses, and upsets decided by time forfeit."""
    player_results = [
        F.struct(
            F.col(side).alias("player"), (F.col("result") == win_result).alias("won")
        )
        for side, win_result in (("white", WHITE_WINS), ("black", BLACK_WINS))
    ]
    return (
        flag_games(games)
        .select("is_upset", "is_time_forfeit", F.inline(F.array(*player_results)))
        .filter("player IS NOT NULL")
        .groupBy("player")
        .agg(
            F.expr("count(*) AS games_played"),
            F.expr("count_if(is_upset AND won) AS upset_wins"),
            F.expr("count_if(is_upset AND NOT won) AS upset_losses"),
            F.expr(
                "count_if(is_upset AND won AND is_time_forfeit) AS upset_wins_on_time"
            ),
            F.expr(
                "count_if(is_upset AND NOT won AND is_time_forfeit) AS upset_losses_on_time"
            ),
        )
    )


def compute_significance(games: DataFrame, stratum: str = "time_control") -> DataFrame:
    """Compute the 2x2 contingency table of upsets and forfeits, with three association measures.

    ``a`` counts upsets by time forfeit, ``b`` other upsets, ``c`` other forfeits and ``d`` the rest.
    ``z_score`` is the pooled two-proportion z-statistic, and ``adjusted_odds_ratio`` is the
    Mantel-Haenszel estimate controlling for ``stratum``.
    """
    strata = (
        flag_games(games)
        .groupBy(stratum)
        .agg(
            F.expr("count_if(is_upset AND is_time_forfeit) AS a"),
            F.expr("count_if(is_upset AND NOT is_time_forfeit) AS b"),
            F.expr("count_if(NOT is_upset AND is_time_forfeit) AS c"),
            F.expr("count_if(NOT is_upset AND NOT is_time_forfeit) AS d"),
            F.expr("count(*) AS n"),
        )
    )
    totals = strata.agg(
        *[F.expr(f"coalesce(sum({cell}), 0) AS {cell}") for cell in "abcd"],
        F.expr("try_divide(sum(a / n * d), sum(b / n * c)) AS adjusted_odds_ratio"),
    )
    a, b, c, d = (F.col(cell).cast("double") for cell in "abcd")
    pooled_rate = F.try_divide(a + c, a + b + c + d)
    variance = (
        pooled_rate * (1 - pooled_rate) * F.try_divide(a + b + c + d, (a + b) * (c + d))
    )
    rate_difference = F.try_divide(a, a + b) - F.try_divide(c, c + d)
    return totals.select(
        *"abcd",
        F.try_divide(a * d, b * c).alias("odds_ratio"),
        F.try_divide(rate_difference, F.sqrt(variance)).alias("z_score"),
        "adjusted_odds_ratio",
    )


def _forfeit_ratio(
    games: Column | str,
    forfeits: Column | str,
    upsets: Column | str,
    upset_forfeits: Column | str,
) -> Column:
    return divide_or_zero(
        F.try_divide(upset_forfeits, upsets), F.try_divide(forfeits, games)
    )
