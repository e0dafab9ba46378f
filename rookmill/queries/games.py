"""Queries that analyse chess games."""

from pyspark.sql import DataFrame, SparkSession

from rookmill.operators import game_estimates, game_lines, game_models, upsets
from rookmill.operators.partitioning import spread
from rookmill.plans import upset_analysis
from rookmill.sources import scratch
from rookmill.sources.tables import read_table, table_path


def upset_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize game counts, time forfeit rates and whether the rate is higher for upsets."""
    return upset_analysis.summarize_upsets(spark, table_path(data_dir, "games"))


def games_csv_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid CSV export lines and quarantine the rest with a rejection reason."""
    lines = read_table(spark, data_dir, "game_lines")
    return upset_analysis.validate_lines(
        lines, scratch.new_folder_path(spark, "lines")
    ).accepted


def games_csv_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined CSV lines with their rejection reasons, to report to the data producer."""
    lines = read_table(spark, data_dir, "game_lines")
    return upset_analysis.validate_lines(
        lines, scratch.new_folder_path(spark, "lines")
    ).rejected


def game_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each game as an upset, a time forfeit, both or neither."""
    return upsets.flag_games(read_table(spark, data_dir, "games")).select(
        *("white", "black", "utcdate", "utctime", "result"),
        *("winner_deficit", "is_upset", "is_time_forfeit"),
    )


def upset_readings_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare game counts from strict and lenient parsing for each export file."""
    return game_lines.compare_parse_modes(
        spread(read_table(spark, data_dir, "game_lines"))
    )


def upsets_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate upset metrics for each event type, time control and opening code."""
    return upsets.aggregate_by_segment(read_table(spark, data_dir, "games"))


def upsets_by_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the forfeit ratio's sensitivity to the rating gap threshold for an upset."""
    return upsets.aggregate_by_rating_gap(read_table(spark, data_dir, "games"))


def upsets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily game counts with a rolling seven-day forfeit ratio."""
    return upsets.aggregate_by_day(read_table(spark, data_dir, "games"))


def player_upset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's upset wins and losses, and how many were time forfeits."""
    return upsets.build_player_profiles(read_table(spark, data_dir, "games"))


def upset_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the upset/time forfeit association, overall and stratified by time control."""
    return upsets.compute_significance(read_table(spark, data_dir, "games"))


def upset_counts_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four game counts from a 10% random sample."""
    return game_estimates.estimate_counts_from_sample(
        read_table(spark, data_dir, "games")
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players and upset winners per time control."""
    return game_estimates.estimate_distinct_players(
        read_table(spark, data_dir, "games")
    )


def approx_rating_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the winner's rating deficit for time forfeits and other wins."""
    return game_estimates.estimate_deficit_quantiles(
        read_table(spark, data_dir, "games")
    )


def rating_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model a player's rating change as a function of the outcome and the opponent's rating."""
    return game_models.fit_rating_change_model(read_table(spark, data_dir, "games"))


def time_forfeit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the effect of upsets on time forfeits, adjusting for time control and player rating."""
    return game_models.time_forfeit_model(read_table(spark, data_dir, "games"))
