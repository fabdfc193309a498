"""Streaming sinks that write micro-batches to the store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rookhouse.ingest.snapshots import POLL_SECONDS
from rookhouse.sources.store import CommitMetadata, Store, Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Spark may replay it after a restart; committing its :attr:`receipt` enables idempotent writes."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def receipt(self) -> CommitMetadata:
        """The commit metadata to write with the batch's rows."""
        return {f"stream {self.stream_id}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return table.notes().get(f"stream {self.stream_id}", -1) >= self.number


def start_stream(
    df: DataFrame,
    store: Store,
    name: str,
    batch_handler: Callable[[MicroBatch], None],
    keep_running: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that processes the available data, or with ``keep_running`` triggers at the polling interval."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(MicroBatch(batch_df, stream_id or name, batch_id))

    trigger = (
        {"processingTime": f"{POLL_SECONDS} seconds"}
        if keep_running
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=store.stream_checkpoint(name))


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def stream_to_model(
    df: DataFrame, store: Store, name: str, keep_running: bool, keys: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to a model's table, or upsert on ``keys`` if given, and return the table's contents."""
    table = store.model(name, keys)

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            # The batch is already committed, but it must still be evaluated for the streaming state to advance.
            batch.rows.write.save(format="noop", mode="append")
        elif keys:
            table.upsert(batch.rows, batch.receipt)
        else:
            table.append(batch.rows, batch.receipt)

    await_streams(
        start_stream(
            df, store, name, write_batch, keep_running, "update" if keys else "append"
        )
    )
    return table.read_or_empty(df.schema)
