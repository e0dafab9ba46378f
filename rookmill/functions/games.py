"""Column expressions for upsets, time forfeits and game start times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result values used in game exports.
WHITE_WINS = "1-0"
BLACK_WINS = "0-1"
DRAW = "1/2-1/2"

# A win is an upset if the winner is rated more than this many points below the loser.
UPSET_RATING_GAP = 300

# Termination substrings that mark a loss on time. The loose marker also matches "Time out".
FORFEIT_MARKER = "Time forfeit"
LOOSE_FORFEIT_MARKER = "Time"


def select_winner_value(white_col: str, black_col: str) -> Column:
    """Return the value of the winning side's column, or null if there is no winner."""
    result = F.col("result")
    return F.when(result == WHITE_WINS, F.col(white_col)).when(
        result == BLACK_WINS, F.col(black_col)
    )


def _get_winner_and_loser_ratings() -> tuple[Column, Column]:
    winner_elo = select_winner_value("white_elo", "black_elo")
    loser_elo = select_winner_value("black_elo", "white_elo")
    return winner_elo.cast("bigint"), loser_elo.cast("bigint")


def winner_deficit() -> Column:
    """Return the loser's rating minus the winner's, or null if a winner or rating is missing."""
    winner_elo, loser_elo = _get_winner_and_loser_ratings()
    return F.try_subtract(loser_elo, winner_elo)


def is_upset(rating_gap: int = UPSET_RATING_GAP) -> Column:
    """Return whether the winner was rated more than ``rating_gap`` below the loser; never null."""
    winner_elo, loser_elo = _get_winner_and_loser_ratings()
    # A difference that overflows 64 bits exceeds any gap in magnitude, so only its sign matters.
    return F.coalesce(
        F.try_subtract(loser_elo, winner_elo) > rating_gap,
        loser_elo > winner_elo,
        F.lit(False),
    )


def is_time_forfeit(marker: str = FORFEIT_MARKER) -> Column:
    """Return whether ``termination`` contains ``marker`` (case-sensitive); never null."""
    return F.coalesce(F.col("termination").contains(marker), F.lit(False))


def game_date() -> Column:
    """Parse ``utcdate``; return null unless it is a valid date in strict ``yyyy.MM.dd`` format."""
    is_well_formed = F.col("utcdate").rlike(r"\A(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z")
    return F.when(is_well_formed, F.translate("utcdate", ".", "-").try_cast("date"))


def game_hour() -> Column:
    """Return the UTC start time truncated to the hour, or null if the date or time is invalid."""
    time = F.col("utctime")
    is_well_formed = time.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    epoch_hours = F.unix_date(game_date()).cast("bigint") * 24 + time.substr(
        1, 2
    ).try_cast("int")
    return F.when(is_well_formed, F.timestamp_seconds(epoch_hours * 3600))
