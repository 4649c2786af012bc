"""Streaming sink that writes micro-batches to the warehouse with exactly-once semantics.

These jobs must not drop late rows, so a watermark could never evict state. State is therefore
stored in date-partitioned warehouse tables instead of the executors' state store. Each batch
reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swipewatch.session import empty_dataframe, short_lived_scratch
from swipewatch.storage.warehouse import WriteTransaction, Snapshot, Warehouse

BatchHandler = Callable[[WriteTransaction, DataFrame], None]


def start_batch_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed in the warehouse under ``name``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``"1 minute"``.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            on_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch and commit its writes atomically with the batch ID.

    Spark may replay the last batch after a restart. The committed batch ID is used to skip it if
    it was already applied.
    """
    last_batch_key = _last_batch_key(name)

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        with warehouse.change() as txn:
            if batch_id > txn.mark(last_batch_key, -1):
                handler(txn, batch)
                txn.set_mark(last_batch_key, batch_id)

    return start_batch_stream(stream, warehouse, name, apply_once, every)


def process_available(
    stream: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> Snapshot:
    """Process all available data, stop the query, and return the latest warehouse snapshot.

    If no batch has ever been processed, ``handler`` runs on an empty one to create its tables.
    """
    start(stream, warehouse, name, handler).awaitTermination()
    with warehouse.change() as txn:
        if txn.mark(_last_batch_key(name)) is None:
            handler(txn, empty_dataframe(warehouse.spark, stream.schema))
    return warehouse.snapshot()


def _last_batch_key(name: str) -> str:
    return f"{name}.last_batch"
