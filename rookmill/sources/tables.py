"""Read input tables from a data directory, where table ``name`` is stored at ``name.parquet``."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rookmill.sources.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data at ``path`` using the schema of the named input table."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    return stream_with_schema(
        spark, re.sub(r"t$", "[t]", table_path(data_dir, name)), name
    )


def stream_with_schema(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of the named input table."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def small_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from a few local rows, with exact size statistics for the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df if records else df.limit(0)
