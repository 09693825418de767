"""Helpers for starting and resuming Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartspark.workspace import save, scratch_folder

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under `folder`.

    `every` sets the processing-time trigger interval. If omitted, the query processes all
    available data and stops. These jobs accept arbitrarily late data, so their state is unbounded.
    It is kept on disk in RocksDB rather than on the heap, unless the session already configures a
    state store provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and its batch ID.

    Delivery is at-least-once: a batch may be replayed after a restart. Each batch is materialized
    first, so it is computed exactly once per call, however many times the handler reads it, if at
    all.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(stream_df.sparkSession, "delivery") as scratch_dir:
            batch_handler(save(batch_df, scratch_dir), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(stream_df.sparkSession, writer, folder, every)
