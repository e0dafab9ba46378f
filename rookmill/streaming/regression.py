"""Incremental least-squares regression over a stream of observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rookmill.operators.regression import MODEL_SCHEMA
from rookmill.plans.batch_regression import resolve_design
from rookmill.sources.store import Change, Store
from rookmill.streaming.sink import write_stream_to_store


def open_model_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, {"model": MODEL_SCHEMA})


def start_regression_stream(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``model`` fitted on all rows so far, using fixed-size sufficient statistics as state."""

    def refit(txn: Change, batch_df: DataFrame) -> None:
        design = resolve_design(txn, features, label)
        stats = design.merge(
            txn.notes.get("sums", design.no_rows), design.total(batch_df)
        )
        txn.notes["sums"] = stats.tolist()
        txn.replace("model", design.solve(stats).to_table(store.spark))

    return write_stream_to_store(df, store, "model", refit, every)
