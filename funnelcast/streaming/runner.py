"""Run a streaming query with a micro-batch handler."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from funnelcast.sources import files
from funnelcast.sources.scratch import validate_shared_path, scratch_scope
from funnelcast.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location, and whether it keeps running after processing all available data."""

    checkpoint: str
    follow: bool = False

    def path(self, name: str) -> str:
        return files.join(self.checkpoint, name)

    def batch_name(self, spark: SparkSession, batch_id: int) -> str:
        """Return a micro-batch name that is stable across restarts and unique across checkpoints."""
        stream_id = files.read_json(spark, self.path("stream/metadata"))["id"]
        return f"{stream_id}-{batch_id:08d}"


def run_stream(
    stream: DataFrame, run: StreamConfig, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each micro-batch's new or updated rows and its batch ID until the stream ends.

    A failed batch is redelivered on restart, so handlers must be idempotent. The handler's original
    exception is raised instead of Spark's wrapper.
    """
    validate_shared_path(stream.sparkSession, run.checkpoint, "The checkpoint")
    handler_errors: list[Exception] = []

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope():
                handler(rows, batch_id)
        except Exception as exc:
            handler_errors.append(exc)
            raise

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", run.path("stream")
    )
    if not run.follow:
        writer = writer.trigger(availableNow=True)
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if handler_errors:
            raise handler_errors[0] from None
        raise
    finally:
        query.stop()


def accumulate(
    stream: DataFrame,
    run: StreamConfig,
    table: VersionedTable,
    compute_updates: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the result of ``compute_updates`` exactly once per micro-batch, so it can depend on existing rows."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        batch_name = run.batch_name(table.spark, batch_id)
        if table.notes.get("batch") != batch_name:
            table.upsert(compute_updates(rows), {"batch": batch_name})
        else:
            # This batch was already upserted, but Spark commits its state only once the batch is fully consumed.
            rows.write.format("noop").mode("append").save()

    run_stream(stream, run, process_batch)
