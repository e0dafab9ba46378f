"""Regression models fitted on game-level data."""

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.functions.games import (
    BLACK_WINS,
    DRAW,
    WHITE_WINS,
    is_time_forfeit,
    is_upset,
)
from rookmill.operators.logistic import fit_logistic
from rookmill.operators.regression import INTERCEPT, fit_linear
from rookmill.sources.tables import small_table

# Time control format: base time and per-move increment, both in seconds.
TIME_CONTROL_PATTERN = r"\A([0-9]{1,6})\+([0-9]{1,6})\z"


def fit_rating_change_model(games: DataFrame) -> DataFrame:
    """Regress each side's rating change on its ``points`` and rating ``gap`` (per 100 Elo)."""
    result = F.col("result")
    side_structs = [
        F.struct(
            F.when(result == win_result, 1.0)
            .when(result == DRAW, 0.5)
            .otherwise(0.0)
            .alias("points"),
            F.expr(f"(double({opponent}_elo) - {side}_elo) / 100 AS gap"),
            F.col(f"{side}_rating_diff").alias("change"),
        )
        for side, opponent, win_result in (
            ("white", "black", WHITE_WINS),
            ("black", "white", BLACK_WINS),
        )
    ]
    finished_games = games.filter(result.isin(WHITE_WINS, BLACK_WINS, DRAW))
    model = fit_linear(
        finished_games.select(F.inline(F.array(*side_structs))),
        ["points", "gap"],
        "change",
    )
    return model.to_table(games.sparkSession).selectExpr(
        "term", "coef", "n_rows AS examples"
    )


def time_forfeit_model(games: DataFrame) -> DataFrame:
    """Fit a logistic regression of time forfeits on the upset flag, time control and mean rating.

    Returns one row per term. Coefficients are null if there are no usable games.
    """
    base, increment = (
        F.regexp_extract("time_control", TIME_CONTROL_PATTERN, group)
        for group in (1, 2)
    )
    features = {
        "upset": is_upset().cast("double"),
        "log_base": F.log1p(base.try_cast("double")),
        "log_increment": F.log1p(increment.try_cast("double")),
        "mean_rating": F.expr("(double(white_elo) + black_elo) / 2000"),
    }
    timed_games = games.filter(F.col("time_control").rlike(TIME_CONTROL_PATTERN))
    examples = timed_games.dropna(subset=["white_elo", "black_elo"]).withColumns(
        {**features, "forfeit": is_time_forfeit()}
    )
    model = fit_logistic(examples, list(features), "forfeit")
    terms = [
        (*term, model.n_rows)
        for term in zip_longest((INTERCEPT, *features), model.coefs)
    ]
    return small_table(
        games.sparkSession, terms, "term string, coef double, examples bigint"
    )
