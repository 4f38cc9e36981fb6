"""Streaming session state that expires after an idle timeout to keep its size bounded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.types import StructType

from funnelcast.functions.times import to_micros
from funnelcast.operators import running as R
from funnelcast.operators.ranks import last_per_key
from funnelcast.plans.feature_views import SESSION_VIEW
from funnelcast.plans.funnel import ARRIVAL_ORDER, funnel_history
from funnelcast.schemas import IDS, IN_SESSION_FEATURES, LONG, TIMESTAMP, struct_of
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.versioned import VersionedTable
from funnelcast.streaming.consumer import ConsumerConfig, ConsumerStep, consume

# Evict expired runs from the state this many times per idle timeout, rather than on every micro-batch.
EXPIRY_SWEEPS = 12

RUN_COLUMNS = (
    "first_offset",
    *IDS,
    "n_events",
    "event_timestamp",
    *IN_SESSION_FEATURES,
)

# ``log_offset`` and ``clock`` come from the run's last event.
_STORED_RUN_SCHEMA = StructType(
    [
        *struct_of(first_offset=LONG, log_offset=LONG, clock=TIMESTAMP, n_events=LONG),
        *SESSION_VIEW.schema,
    ]
)


def _with_first_offset(
    events: DataFrame, open_runs: DataFrame, idle_timeout: timedelta
) -> DataFrame:
    """Add the ``first_offset`` of each event's run. An event with no predecessor within the timeout starts a run."""
    combined = events.withColumn("_is_new", lit(True)).unionByName(
        open_runs.select(
            "session_id",
            "log_offset",
            "clock",
            "first_offset",
            lit(False).alias("_is_new"),
        ),
        allowMissingColumns=True,
    )
    with_previous_clock = R.split_into_chunks(
        combined, ["session_id"], ["_is_new", "log_offset"]
    ).running(_before=R.previous("clock"))
    is_within_timeout = unix_micros("clock") - unix_micros("_before") <= to_micros(
        idle_timeout
    )
    start_offset = coalesce(
        "first_offset", when(is_within_timeout, None).otherwise(col("log_offset"))
    )
    return (
        with_previous_clock.running(_earlier_start=R.previous(start_offset))
        .rows.filter("_is_new")
        .select(
            *events.columns,
            coalesce(start_offset, "_earlier_start").alias("first_offset"),
        )
    )


def track_session_runs(
    messages: DataFrame,
    run: ConsumerConfig,
    output: str,
    idle_timeout: timedelta = SESSION_VIEW.time_to_live,
) -> DataFrame:
    """Maintain a table of session runs and return its rows. A gap longer than ``idle_timeout`` starts a new run.

    Gaps are measured on the consumer's clock, the maximum ``received_at`` so far. The clock is monotonic, so an
    expired run cannot resume, and the next eviction pass removes its state.
    """
    spark = messages.sparkSession
    runs_table = VersionedTable(spark, output, ["first_offset"], _STORED_RUN_SCHEMA)
    state = run.state_table(spark, "open_runs", _STORED_RUN_SCHEMA)

    def process_step(step: ConsumerStep) -> None:
        open_runs = step.resumed_from(state)
        events = checkpoint(
            _with_first_offset(step.with_clock(), open_runs, idle_timeout)
        )
        updates = funnel_history(
            events,
            ARRIVAL_ORDER,
            key="first_offset",
            resume_from=open_runs,
            keep=["clock"],
        )
        updated_runs = checkpoint(
            last_per_key(updates, ["first_offset"], ["n_events"]).select(
                *_STORED_RUN_SCHEMA.names
            )
        )
        runs_table.upsert(updated_runs)

        clock = step.bookmark["clock"]
        is_open = unix_micros("clock") >= clock - to_micros(idle_timeout)
        last_eviction = state.notes.get("swept_at", clock)
        latest_runs = last_per_key(updated_runs, ["session_id"], ["first_offset"])
        state.upsert(
            latest_runs.filter(is_open), {**step.bookmark, "swept_at": last_eviction}
        )
        if clock - last_eviction >= to_micros(idle_timeout / EXPIRY_SWEEPS):
            state.replace(state.read().filter(is_open), {"swept_at": clock})

    consume(messages, run, state, process_step)
    return runs_table.read().select(*RUN_COLUMNS)
