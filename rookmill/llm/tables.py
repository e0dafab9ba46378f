"""Input tables for the training-data jobs, and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.operators.partitioning import spread
from rookmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Spark doesn't split files any smaller than this, so small inputs would leave some cores idle.
MIN_SPLIT_BYTES = 4 * 2**20
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small to provide one input split per core."""
    return spread(df, MIN_SPLIT_BYTES)


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the fold excluded from training; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        HELD_OUT_FOLD
    )
