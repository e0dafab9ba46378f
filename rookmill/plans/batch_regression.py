"""Incremental regression that refits as batches arrive, without rereading earlier batches."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from rookmill.operators.regression import RegressionDesign, fit_cumulative_models
from rookmill.sources.store import Change, Store

TABLES = {"batch_sums": "batch_id bigint, sums array<double>"}


def open_batch_sums_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, TABLES)


def add_delivery(
    store: Store, delivery_id: str, df: DataFrame, features: Sequence[str], label: str
) -> None:
    """Append the sufficient statistics of ``df`` per ``batch_id``, including late-arriving rows.

    Idempotent: an already processed ``delivery_id`` is skipped, so reruns don't double count.
    """
    with store.change() as change:
        processed_ids = change.notes.setdefault("deliveries", [])
        if delivery_id not in processed_ids:
            design = resolve_design(change, features, label)
            with design.sums(df, "batch_id") as sums:
                change.append("batch_sums", sums)
            processed_ids.append(delivery_id)


def fit_models_by_batch(store: Store) -> DataFrame:
    """Fit a cumulative model for each batch using only the stored sufficient statistics."""
    snapshot = store.snapshot()
    if "design" not in snapshot.notes:
        raise ValueError(f"no delivery has been added to {store.path}")
    design = RegressionDesign(**snapshot.notes["design"])
    return fit_cumulative_models(design, snapshot.read("batch_sums"), "batch_id")


def resolve_design(
    change: Change, features: Sequence[str], label: str
) -> RegressionDesign:
    """Get or create the store's shared design, raising if ``features`` or ``label`` don't match it."""
    design = RegressionDesign(
        **change.notes.setdefault("design", asdict(RegressionDesign(features, label)))
    )
    if [*design.features, design.label] != [*features, label]:
        raise ValueError(
            f"this store fits {design.label} on {', '.join(design.features)}"
        )
    return design
