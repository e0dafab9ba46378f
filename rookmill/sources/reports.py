"""Read and write the upset report, a JSON file with a timestamp and nested results."""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.sources import filesystem

REPORT_SCHEMA = """
    timestamp string,
    results struct<
        total_games bigint, total_time_forfeit bigint, upset_total bigint,
        upset_time_forfeit bigint, upset_percentage double, total_percentage double,
        ratio double, hypothesis_confirmed boolean
    >
"""

# Report file names are timestamped to the minute.
REPORT_NAME_FORMAT = "chess_report_%Y%m%d_%H%M"


def write_report(results: DataFrame, folder: str, report_time: datetime) -> str:
    """Save the single row of ``results`` and return the file's path.

    An existing report from the same minute is kept, and the new one gets a numeric suffix.
    """
    spark = results.sparkSession
    report = F.struct(
        F.lit(report_time.isoformat()).alias("timestamp"),
        F.struct("*").alias("results"),
    )
    (report_json,) = results.select(F.to_json(report, {"pretty": "true"})).first()
    stem = f"{folder.rstrip('/')}/{report_time.strftime(REPORT_NAME_FORMAT)}"
    candidates = (
        f"{stem}_{number}.json" if number > 1 else f"{stem}.json" for number in count(1)
    )
    path = next(
        candidate for candidate in candidates if not filesystem.exists(spark, candidate)
    )
    filesystem.publish_text(spark, path, report_json.strip() + "\n")
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read one report, or a folder of them, as ``(timestamp, results)`` rows."""
    return spark.read.json(path, schema=REPORT_SCHEMA, multiLine=True, mode="FAILFAST")
