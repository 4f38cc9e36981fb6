"""Report consumer progress as cumulative event and session counts at fixed event intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from funnelcast.functions.times import floor_divide
from funnelcast.operators import running as R
from funnelcast.schemas import LONG, STRING, struct_of
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.versioned import VersionedTable
from funnelcast.streaming.consumer import ConsumerConfig, ConsumerStep, consume

REPORT_INTERVAL_EVENTS = 50


def track_progress(
    messages: DataFrame,
    run: ConsumerConfig,
    output: str,
    interval: int = REPORT_INTERVAL_EVENTS,
) -> DataFrame:
    """Maintain a table with a row every ``interval`` events and one for the last event, and return its rows."""
    spark = messages.sparkSession
    # A partial interval uses the number of the next full report, which later overwrites it.
    reports_table = VersionedTable(
        spark,
        output,
        ["report_no"],
        struct_of(report_no=LONG, pushed=LONG, log_offset=LONG, active_sessions=LONG),
    )
    seen_sessions = run.state_table(
        spark, "seen_sessions", struct_of(session_id=STRING)
    )

    def process_step(step: ConsumerStep) -> None:
        n_earlier_sessions = seen_sessions.notes.get("n_sessions", 0)
        first_offsets = step.events.groupBy("session_id").agg(
            F.min("log_offset").alias("log_offset")
        )
        new_sessions = checkpoint(
            first_offsets.join(step.stored_in(seen_sessions), "session_id", "left_anti")
        )
        tagged_offsets = step.events.select(
            "log_offset", lit(True).alias("is_event")
        ).unionByName(new_sessions.select("log_offset", lit(False).alias("is_event")))
        is_event = col("is_event")
        running_counts = R.running(
            tagged_offsets,
            [],
            ["log_offset", "is_event"],
            events=R.count(is_event),
            sessions=R.count(~is_event),
        )
        n_pushed = col("events") + step.n_earlier_events
        reports_table.upsert(
            running_counts.filter(
                is_event
                & ((n_pushed % interval == 0) | (n_pushed == step.bookmark["n_events"]))
            ).select(
                floor_divide(n_pushed + interval - 1, interval).alias("report_no"),
                n_pushed.alias("pushed"),
                "log_offset",
                (col("sessions") + n_earlier_sessions).alias("active_sessions"),
            )
        )
        seen_sessions.upsert(
            new_sessions.select("session_id"),
            {**step.bookmark, "n_sessions": n_earlier_sessions + new_sessions.count()},
        )

    consume(messages, run, seen_sessions, process_step)
    return reports_table.read().drop("report_no")
