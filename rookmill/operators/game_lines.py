"""Validate and audit raw game export lines, and compare strict and lenient parsing.

Strict mode drops lines with too few fields or non-integer ratings. Lenient mode matches the typed
CSV reader: it keeps every non-blank line and converts invalid values to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.functions.csv_fields import parse_strict_integer, split_fields, unquote
from rookmill.functions.games import LOOSE_FORFEIT_MARKER, UPSET_RATING_GAP
from rookmill.operators.upsets import METRICS, metric_conditions
from rookmill.sources.game_exports import EXPORT_SUFFIX

# Zero-based positions of the fields required by the analysis.
FIELD_POSITIONS = {"result": 3, "white_elo": 6, "black_elo": 7, "termination": 13}
RATING_COLUMNS = ("white_elo", "black_elo")

TOO_FEW_FIELDS = "too_few_fields"
BAD_RATING = "bad_rating"


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter ``(file_path, line_no, line_text)`` rows to the non-header lines of export files."""
    return lines.filter(
        F.col("file_path").endswith(EXPORT_SUFFIX) & (F.col("line_no") > 1)
    )


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse the four required fields of ``line_text`` and add ``reject_reason`` (null if valid)."""
    parsed = _with_fields(lines).withColumns(
        {name: _parse_strict_rating(name) for name in RATING_COLUMNS}
    )
    reason = F.when(F.isnull("termination"), TOO_FEW_FIELDS).when(
        F.isnull("white_elo") | F.isnull("black_elo"), BAD_RATING
    )
    return parsed.withColumn("reject_reason", reason)


def strict_metric_conditions(rating_gap: int = UPSET_RATING_GAP) -> dict[str, Column]:
    """Return each metric's strict-mode condition for rows from ``parse_and_validate_lines``."""
    return {
        name: F.isnull("reject_reason") & condition
        for name, condition in metric_conditions(rating_gap).items()
    }


def audit_files(file_lines: DataFrame) -> DataFrame:
    """Count the valid and rejected lines in each file read by ``read_export_lines``."""
    reason = F.col("reject_reason")
    conditions = {
        "data_lines": F.lit(True),
        "short_lines": reason.eqNullSafe(TOO_FEW_FIELDS),
        "bad_rating_lines": reason.eqNullSafe(BAD_RATING),
        "valid_lines": reason.isNull(),
    }
    counts = [
        F.count_if(condition & ~F.col("is_header")).alias(name)
        for name, condition in conditions.items()
    ]
    return parse_and_validate_lines(file_lines).groupBy("file_path").agg(*counts)


def count_valid_games(
    file_lines: DataFrame, rating_gap: int = UPSET_RATING_GAP
) -> DataFrame:
    """Aggregate the valid lines read by ``read_export_lines`` into one row of ``METRICS``."""
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in strict_metric_conditions(rating_gap).items()
    ]
    return parse_and_validate_lines(file_lines.filter("NOT is_header")).agg(*counts)


def compare_parse_modes(lines: DataFrame) -> DataFrame:
    """Compare each export file's metrics under strict and lenient parsing in a single scan."""
    strict_ratings = F.struct(
        F.lit(True).alias("strict"),
        *[_parse_strict_rating(name).alias(name) for name in RATING_COLUMNS],
    )
    lenient_ratings = F.struct(
        F.lit(False).alias("strict"),
        *[
            parse_strict_integer(F.col(name), "int").alias(name)
            for name in RATING_COLUMNS
        ],
    )
    parsed = _with_fields(
        lines.filter(F.col("file_path").endswith(EXPORT_SUFFIX))
    ).select(
        "file_path",
        "result",
        "termination",
        F.expr("line_no > 1 AND trim(line_text) != '' AS is_row"),
        F.inline(F.array(strict_ratings, lenient_ratings)),
    )
    strict_filter = F.expr(
        "is_row AND strict AND termination IS NOT NULL"
        " AND white_elo IS NOT NULL AND black_elo IS NOT NULL"
    )
    lenient_filter = F.expr("is_row AND NOT strict")
    strict_conditions = metric_conditions()
    lenient_conditions = metric_conditions(upset_marker=LOOSE_FORFEIT_MARKER)
    counts = [
        F.struct(
            F.lit(name).alias("metric"),
            F.count_if(strict_filter & strict_conditions[name]).alias("strict_n"),
            F.count_if(lenient_filter & lenient_conditions[name]).alias("lenient_n"),
        )
        for name in METRICS
    ]
    return (
        parsed.groupBy("file_path")
        .agg(F.inline(F.array(*counts)))
        .withColumn("difference", F.expr("lenient_n - strict_n"))
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add the required fields as string columns; fields missing from a short line are null."""
    fields = {
        name: unquote(F.get("_fields", position))
        for name, position in FIELD_POSITIONS.items()
    }
    split_lines = lines.withColumn("_fields", split_fields(F.col("line_text")))
    return split_lines.withColumns(fields).drop("_fields")


def _parse_strict_rating(col_name: str) -> Column:
    return parse_strict_integer(F.trim(col_name), "bigint")
