"""Write valid rows and quarantine invalid ones in a single pass."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class QuarantineResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def write_with_quarantine(
    df: DataFrame, folder: str, record_label: str
) -> QuarantineResult:
    """Write rows with a ``reject_reason`` to ``status=rejected`` and the rest to ``status=accepted``.

    ``folder`` must not exist yet. ``record_label`` describes the rows in log messages.
    """
    with_status_df = df.withColumn(
        "status", F.expr("if(reject_reason IS NULL, 'accepted', 'rejected')")
    )
    with_status_df.write.partitionBy("status").parquet(folder)
    saved_df = df.sparkSession.read.schema(with_status_df.schema).parquet(folder)
    rejected_df = saved_df.filter("status = 'rejected'").drop("status")
    log_reject_counts(rejected_df, record_label, f"{folder}/status=rejected")
    return QuarantineResult(
        saved_df.filter("status = 'accepted'").drop("status", "reject_reason"),
        rejected_df,
    )


def log_reject_counts(rejected_df: DataFrame, record_label: str, location: str) -> None:
    """Log the number of quarantined rows per reject reason. Assumes a small, fixed set of reasons."""
    for reason, count in sorted(rejected_df.groupBy("reject_reason").count().collect()):
        log.warning(
            "set aside %d %s (%s); see %s", count, record_label, reason, location
        )
