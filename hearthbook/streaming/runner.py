"""Run streaming queries with exactly-once semantics across restarts.

Spark replays an unfinished batch after a restart. Writes are idempotent: each carries its batch's
label, and a stored table commits a label only once, so a replay performs only the missing writes.

State is kept in stored tables rather than in watermarked operators, because late rows must never
be dropped. Batches are partially aggregated first, which also mitigates skew from hot keys.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthbook.sources.scratch import temporary_steps
from hearthbook.sources.store import Store

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: whether the stream keeps running, its interval if so, and the maximum files per batch."""

    follow: bool = False
    every: timedelta = timedelta(minutes=5)
    files_per_batch: int | None = None


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    store: Store,
    name: str,
    schedule: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its label. No batch runs without new files."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_steps():
            handler(batch_df, f"{name}.{query_id}.{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.checkpoint_folder(name)
    )
    if schedule.follow:
        return writer.trigger(
            processingTime=f"{schedule.every.total_seconds():.0f} seconds"
        ).start()
    return writer.trigger(availableNow=True).start()


def run_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    store: Store,
    name: str,
    schedule: TriggerConfig,
) -> None:
    """Start a stream and block until all available input is processed or, with ``schedule.follow``, until it is stopped."""
    query = start_stream(stream_df, handler, store, name, schedule)
    try:
        query.awaitTermination()
    finally:
        query.stop()
