"""Run the upset analysis on games in each supported input format."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.functions.games import LOOSE_FORFEIT_MARKER, UPSET_RATING_GAP
from rookmill.operators import game_lines, upsets
from rookmill.operators.partitioning import spread
from rookmill.sources.game_exports import read_export_lines, read_games_csv
from rookmill.sources.quarantine import QuarantineResult, write_with_quarantine
from rookmill.sources.reports import read_report, write_report
from rookmill.sources.schemas import GAMES
from rookmill.sources.tables import small_table

log = logging.getLogger(__name__)


def report_upsets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    report_time: datetime | None = None,
    rating_gap: int = UPSET_RATING_GAP,
) -> DataFrame:
    """Read CSV exports permissively, write a JSON report and return its results."""
    counts = upsets.count_games(
        read_games_csv(spark, input_dir), rating_gap, LOOSE_FORFEIT_MARKER
    )
    path = write_report(
        upsets.format_report(counts), output_dir, report_time or datetime.now()
    )
    log.info("saved the report as %s", path)
    return read_report(spark, path).select("results.*")


def count_upsets(
    spark: SparkSession, path: str, rating_gap: int = UPSET_RATING_GAP
) -> DataFrame:
    """Strictly parse an export file or directory, log a summary and return the metrics."""
    counts = game_lines.count_valid_games(read_export_lines(spark, path), rating_gap)
    summary_df = upsets.with_verdict(counts)
    summary = summary_df.first()
    log.info(
        "time forfeits end %.1f%% of %d upsets and %.1f%% of %d games",
        summary.upset_percentage,
        summary.upset_total,
        summary.total_percentage,
        summary.total_games,
    )
    if summary.ratio is not None:
        outcome = "confirmed" if summary.hypothesis_confirmed else "rejected"
        log.info("the ratio is %.2f, so the hypothesis is %s", summary.ratio, outcome)
    return upsets.unpivot_metrics(
        small_table(spark, [summary], summary_df.schema.toDDL())
    )


def summarize_upsets(
    spark: SparkSession, table_path: str, rating_gap: int = UPSET_RATING_GAP
) -> DataFrame:
    """Return counts, both unrounded forfeit rates and the verdict for a Parquet table of games."""
    games = spark.read.schema(GAMES).parquet(table_path)
    return upsets.with_verdict(
        upsets.count_games(games, rating_gap, LOOSE_FORFEIT_MARKER)
    )


def validate_lines(lines: DataFrame, output_dir: str) -> QuarantineResult:
    """Write the required fields of valid lines; quarantine the rest with raw text and a reason."""
    validated = game_lines.parse_and_validate_lines(
        spread(game_lines.filter_data_lines(lines))
    )
    output_df = validated.withColumn(
        "line_text", F.when(F.isnotnull("reject_reason"), F.col("line_text"))
    )
    valid, rejected = write_with_quarantine(output_df, output_dir, "lines")
    return QuarantineResult(
        valid.select("file_path", "line_no", *game_lines.FIELD_POSITIONS),
        rejected.select("file_path", "line_no", "reject_reason", "line_text"),
    )
