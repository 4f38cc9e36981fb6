"""The micro-batch loop shared by all consumers that process events in arrival order.

State is stored in a table alongside the stream's checkpoint rather than in Spark's keyed state. Keyed state sends
all of a session's events to one task, causing skew when one crawler generates much of the traffic. A state table
is just another input to the same skew-resistant operators that backfills use.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from funnelcast.errors import InvalidInput
from funnelcast.operators import running as R
from funnelcast.operators.lookup import build_key_filter, hash_bucket
from funnelcast.operators.projection import union_by_name
from funnelcast.operators.ranks import find_boundary_after
from funnelcast.plans.events import (
    get_valid_events,
    fail_on_rejects,
    parse_messages,
    get_rejected_messages,
)
from funnelcast.sources import files
from funnelcast.sources.scratch import checkpoint, count_rows, scratch_scope
from funnelcast.sources.versioned import VersionedTable
from funnelcast.streaming.runner import StreamConfig, run_stream

log = logging.getLogger(__name__)

MESSAGES_PER_STEP = 50_000_000


@dataclass(frozen=True)
class ConsumerConfig(StreamConfig):
    """Consumer settings for rejected messages, event limits and step size.

    Rejected messages go to ``quarantine``, by default under the checkpoint; with ``strict`` they fail the run.

    The run stops after exactly ``max_events`` valid events (0 means no limit), and the next run resumes from there.
    Spark logs this stop as an error, because raising is the only way to leave a micro-batch uncommitted.

    A backlog is processed and committed in steps of about ``step_messages``, so a failure loses only one step.
    """

    quarantine: str | None = None
    strict: bool = False
    max_events: int = 0
    step_messages: int = MESSAGES_PER_STEP

    def __post_init__(self) -> None:
        if self.max_events < 0:
            raise InvalidInput(
                f"The number of events to stop after cannot be negative: {self.max_events}"
            )
        if self.step_messages < 1:
            raise InvalidInput(
                f"A step must hold at least one message, not {self.step_messages}"
            )

    @property
    def quarantine_path(self) -> str:
        return self.quarantine or self.path("quarantine")

    def state_table(
        self, spark: SparkSession, name: str, schema: StructType
    ) -> VersionedTable:
        """Return a state table keyed by session and sorted by hash bucket for :meth:`ConsumerStep.stored_in`."""
        return VersionedTable(
            spark,
            self.path(name),
            ["session_id"],
            schema,
            order=hash_bucket("session_id"),
        )


@dataclass(frozen=True)
class ConsumerStep:
    """A batch of events to process. A consumer writes its outputs first, then commits its state with ``bookmark``.

    If it stops in between, the step is retried from the same state and with the same ``name``.
    """

    events: DataFrame
    n_earlier_events: int
    earlier_clock: int | None
    name: str
    bookmark: dict[str, Any]

    def stored_in(self, state: VersionedTable) -> DataFrame:
        """Read the state of the sessions that have an event in this step."""
        return state.read(keeping=build_key_filter(self.events, "session_id"))

    def resumed_from(self, state: VersionedTable) -> DataFrame:
        """Like :meth:`stored_in`, but raise if an event is at or before its session's stored ``log_offset``."""
        if not state.exists():
            return state.read()
        previous_state = checkpoint(self.stored_in(state))
        first_offsets = self.events.groupBy("session_id").agg(
            F.min("log_offset").alias("arrived")
        )
        out_of_order = previous_state.join(first_offsets, "session_id").filter(
            "arrived <= log_offset"
        )
        if first := out_of_order.agg(
            F.min(struct("arrived", "session_id", "log_offset"))
        ).first()[0]:
            raise InvalidInput(
                f"Offset {first.arrived} of session {first.session_id!r} arrived after its offset {first.log_offset}"
                " was applied. Each session's messages must reach the consumer in order"
            )
        return previous_state

    def with_clock(self) -> DataFrame:
        """Return the events with a monotonic ``clock`` column, the running maximum of ``received_at`` over all events.

        Only offsets and timestamps are sorted. An event's clock is its own ``received_at`` unless that is out of order.
        """
        arrival_cols = ["log_offset", "received_at"]
        clocks = R.running(
            self.events.select(*arrival_cols),
            [],
            ["log_offset"],
            clock=R.largest("received_at"),
        )
        is_late = ~col("clock").eqNullSafe(col("received_at"))
        late_arrivals = checkpoint(
            clocks.filter(is_late)
            .groupBy(struct(*arrival_cols).alias("_arrival"))
            .agg(F.max("clock").alias("clock"))
        )
        clock = greatest(
            "received_at", timestamp_micros(lit(self.earlier_clock).cast("long"))
        )
        if not count_rows(late_arrivals):
            return self.events.withColumn("clock", clock)
        joined = self.events.join(
            late_arrivals, struct(*arrival_cols) == col("_arrival"), "left"
        ).drop("_arrival")
        return checkpoint(joined.withColumn("clock", greatest("clock", clock)))

    def partition(self, table: str) -> str:
        return files.join(table, f"step={self.name}")

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows to a Parquet table idempotently by overwriting this step's partition."""
        rows.write.mode("overwrite").parquet(self.partition(table))


def read_appended(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read all step partitions of ``table``, or return an empty DataFrame if none have been written."""
    if not files.exists(spark, table):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(str(table))
    )


class _LimitReached(Exception):
    """Raised to stop the stream without committing the micro-batch, so the next run processes its remaining rows."""


class SideStream(NamedTuple):
    """A second stream that shares a consumer's micro-batches and checkpoint.

    After a micro-batch's events are processed, ``handle`` receives the side stream's new rows and all those events.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, DataFrame], None]


def _compute_batch_stats(
    parsed: DataFrame, earlier_clock: int | None
) -> tuple[int, int, int | None, int | None]:
    """Return the valid and rejected message counts, the maximum offset and the updated clock."""
    is_valid = col("reason").isNull()
    clock = greatest(
        F.max(when(is_valid, unix_micros("received_at"))), lit(earlier_clock)
    )
    return tuple(
        parsed.agg(
            count_if(is_valid), count("reason"), F.max("log_offset"), clock
        ).first()
    )


def _iter_cumulative_batches(parsed: DataFrame, n_steps: int) -> Iterator[DataFrame]:
    """Yield the messages up to each of ``n_steps`` offset quantiles, checkpointed in order for fast range scans."""
    sorted_messages = checkpoint(parsed.orderBy("log_offset"))
    quantiles = [step / n_steps for step in range(1, n_steps)]
    for offset in sorted_messages.agg(
        percentile_approx("log_offset", quantiles, 100 * n_steps)
    ).first()[0]:
        yield sorted_messages.filter(col("log_offset") <= offset)
    yield sorted_messages


def consume(
    messages: DataFrame,
    run: ConsumerConfig,
    state: VersionedTable,
    process_step: Callable[[ConsumerStep], None],
    side_stream: SideStream | None = None,
) -> int:
    """Decode the stream and apply each valid event once via ``process_step``. Return the count across all runs."""
    spark = messages.sparkSession
    event_limit = run.max_events and state.notes.get("n_events", 0) + run.max_events
    parsed = parse_messages(messages).withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )

    def process_pending_rows(
        rows: DataFrame, batch_id: int, *, allow_split: bool
    ) -> None:
        """Process the micro-batch ``rows`` that come after the committed bookmark."""
        bookmark = state.notes
        n_earlier_events = bookmark.get("n_events", 0)
        earlier_clock = bookmark.get("clock")
        if bookmark.get("batch_id") == batch_id:
            rows = rows.filter(col("log_offset") > bookmark["last_offset"])
        n_events, n_rejects, last_offset, clock = _compute_batch_stats(
            rows, earlier_clock
        )
        if (
            allow_split
            and (n_steps := math.ceil((n_events + n_rejects) / run.step_messages)) > 1
        ):
            for cumulative_batch in _iter_cumulative_batches(rows, n_steps):
                with scratch_scope():
                    process_pending_rows(cumulative_batch, batch_id, allow_split=False)
            return
        if event_limit and n_earlier_events + n_events > event_limit:
            rows = rows.filter(
                find_boundary_after(
                    get_valid_events(rows),
                    ["log_offset"],
                    event_limit - n_earlier_events,
                ).head
            )
            n_events, n_rejects, last_offset, clock = _compute_batch_stats(
                rows, earlier_clock
            )

        total_events = n_earlier_events + n_events
        step = ConsumerStep(
            events=get_valid_events(rows),
            n_earlier_events=n_earlier_events,
            earlier_clock=earlier_clock,
            name=f"{run.batch_name(spark, batch_id)}-after-{n_earlier_events}",
            bookmark={
                "batch_id": batch_id,
                "last_offset": last_offset,
                "n_events": total_events,
                "clock": clock,
            },
        )
        if n_rejects and run.strict:
            fail_on_rejects(get_rejected_messages(rows))
        # Overwrite any existing partition: a failed attempt may have read further, and its rejects will be redelivered.
        if n_rejects or files.exists(spark, step.partition(run.quarantine_path)):
            step.append(get_rejected_messages(rows), run.quarantine_path)
        if n_events:
            process_step(step)
        log.info(
            "Applied %d events, %d in all; rejected %d messages",
            n_events,
            total_events,
            n_rejects,
        )
        if event_limit and total_events == event_limit:
            raise _LimitReached(f"Stopping after {run.max_events} events, as asked")

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        rows = checkpoint(rows, spark)
        main_rows = rows.filter(col("_companion").isNull()) if side_stream else rows
        process_pending_rows(main_rows, batch_id, allow_split=True)
        if side_stream:
            side_stream.handle(
                rows.filter(col("_companion").isNotNull()).select("_companion.*"),
                get_valid_events(main_rows),
            )

    if side_stream:
        parsed = union_by_name(
            [parsed, side_stream.stream.select(struct("*").alias("_companion"))]
        )
    try:
        run_stream(parsed, run, process_batch)
    except _LimitReached as exc:
        log.info("%s", exc)
    return state.notes.get("n_events", 0)
