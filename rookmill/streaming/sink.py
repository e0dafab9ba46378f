"""Write streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rookmill.sources import filesystem, scratch
from rookmill.sources.store import Change, Store

# A reader may lag by this many micro-batches before the folders it is reading are deleted.
RETAINED_VERSIONS = 100


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Change, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` in one ``store`` transaction per micro-batch.

    The batch id is committed with the transaction, so replays after a failure are idempotent. If
    ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running; if omitted, it
    stops after processing all available data. On restart, it resumes from its checkpoint.
    """
    checkpoint = f"{store.path}/streams/{name}"
    last_batch_key = f"last batch of {name}"
    if last_batch_key in store.snapshot().notes and not filesystem.exists(
        store.spark, checkpoint
    ):
        raise RuntimeError(f"cannot resume: the checkpoint {checkpoint} is gone")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.discarding(), store.change() as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                process_batch(txn, batch_df)
                txn.merge_small_folders()
                txn.notes[last_batch_key] = batch_id
            else:
                # A stateful query commits its state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
        store.release(RETAINED_VERSIONS)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
