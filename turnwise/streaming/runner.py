"""Helpers for starting checkpointed, resumable streaming queries."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from turnwise.storage.folders import Location
from turnwise.storage.scratch import passing_scratch
from turnwise.storage.tables import Output

# State never expires, so store it on disk instead of the heap. Explicit session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def start(writer: DataStreamWriter, out: Output, every: str | None) -> StreamingQuery:
    """Start a query that checkpoints its offsets and state to ``progress`` in the output folder."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", (out.folder / "progress").uri).trigger(
        **trigger
    )
    # A query copies the session config on start, so the original config can be restored immediately.
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONFIG if out.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                out.spark.conf.set(key, _STATE_STORE_CONFIG[key])
            return writer.start()
        finally:
            for key in unset_keys:
                out.spark.conf.unset(key)


def start_foreach_batch_query(
    updates: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    out: Output,
    every: str | None,
    cached: bool = False,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch's changed rows. A batch may be replayed after a failure.

    Set ``cached`` if ``batch_fn`` reads the batch more than once. Its scratch folders are deleted after each call.
    """

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        try:
            with passing_scratch(out.spark):
                batch_fn(batch_df.persist() if cached else batch_df)
        finally:
            batch_df.unpersist()

    return start(
        updates.writeStream.outputMode("update").foreachBatch(handle_batch), out, every
    )


def retry_pending(
    updates: DataFrame, batch_fn: Callable[[DataFrame], object], out: Output
) -> None:
    """Call ``batch_fn`` with an empty batch so that a restart retries ``pending`` rows even without new data."""
    if out.table("pending").exists():
        with passing_scratch(out.spark):
            batch_fn(out.spark.createDataFrame([], updates.schema).limit(0))


def start_upsert_query(
    updates: DataFrame,
    table_name: str,
    key: Sequence[str],
    output: Location,
    every: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed rows into a table. Replaying a batch is idempotent."""
    out = Output.at(updates.sparkSession, output)
    return start_foreach_batch_query(
        updates,
        lambda batch_df: out.table(table_name).upsert(batch_df, key),
        out,
        every,
    )
