"""Hash-bucketed tables for repeated lookups of small sets of ids.

Rows are sorted by the hash bucket of their ``id``, partitioned into folders by bucket range and
written in small Parquet pages, so a lookup opens few files and decodes few rows from each.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.operators.partitioning import get_shuffle_partitions
from rookmill.sources import scratch

ROWS_PER_BUCKET = 2048
# Bounds the list of buckets collected to the driver for a set of ids.
MAX_BUCKETS = 2**16
MAX_FOLDERS = 1024
# Above this fraction of the buckets, pruning is no faster than a full scan.
PRUNING_FRACTION = 0.125


@dataclass(frozen=True)
class Buckets:
    count: int

    @classmethod
    def for_rows(cls, row_count: int) -> "Buckets":
        return cls(min(1 + row_count // ROWS_PER_BUCKET, MAX_BUCKETS))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``_bucket`` column derived from the hash of ``id``."""
        return df.withColumn(
            "_bucket", F.pmod(F.hash(F.col("id").cast("bigint")), self.count)
        )

    def are_few(self, bucket_ids: Collection[int]) -> bool:
        return len(bucket_ids) <= PRUNING_FRACTION * self.count

    def only(self, bucketed_df: DataFrame, bucket_ids: Collection[int]) -> DataFrame:
        """Filter to ``bucket_ids`` if pruning is worthwhile; otherwise return all rows."""
        return (
            bucketed_df.filter(_in_predicate("_bucket", bucket_ids))
            if self.are_few(bucket_ids)
            else bucketed_df
        )


class BucketedTable:
    """A table that is lazily materialized by bucket on the first selective lookup."""

    def __init__(self, df: DataFrame, buckets: Buckets, *split_by: str):
        self._rows = df
        self._buckets = buckets
        self._split_by = split_by
        num_folders = min(get_shuffle_partitions(df.sparkSession), MAX_FOLDERS)
        self._per_folder = -(-buckets.count // num_folders)
        self._saved: DataFrame | None = None

    def holding(self, bucket_ids: Collection[int]) -> DataFrame:
        """Return the rows in ``bucket_ids``, or all rows if pruning is not worthwhile."""
        if not self._buckets.are_few(bucket_ids):
            return self._rows
        if self._saved is None:
            self._saved = self._lay_out()
        partition_filter = _in_predicate(
            "_folder", {bucket // self._per_folder for bucket in bucket_ids}
        )
        return self._buckets.only(
            self._saved.filter(partition_filter), bucket_ids
        ).drop("_bucket", "_folder")

    def discard(self) -> None:
        if self._saved is not None:
            scratch.discard(self._saved)

    def _lay_out(self) -> DataFrame:
        """Write the table by bucket. Ranges may split a bucket, spreading a hot key across tasks."""
        bucketed_df = self._buckets.mark(self._rows)
        partitioned_df = bucketed_df.repartitionByRange(
            "_bucket", "id", *self._split_by
        )
        with_folder_df = partitioned_df.withColumn(
            "_folder", F.expr(f"int(_bucket DIV {self._per_folder})")
        )
        sorted_df = with_folder_df.sortWithinPartitions("_folder", "_bucket")
        return scratch.save(
            sorted_df, "buckets", partitionBy="_folder", **small_page_options()
        )


def small_page_options() -> dict[str, str]:
    """Return writer options that limit each Parquet page to about one bucket."""
    return {"parquet.page.row.count.limit": str(ROWS_PER_BUCKET)}


def _in_predicate(column: str, values: Collection[int]) -> str:
    return f"{column} IN ({', '.join(map(str, sorted(values)))})" if values else "false"
