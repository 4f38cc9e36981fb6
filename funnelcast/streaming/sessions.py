"""Streaming session features and live scoring."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from funnelcast.model.classifier import ConversionModel
from funnelcast.model.metrics import THRESHOLD
from funnelcast.operators.ranks import last_per_key
from funnelcast.plans.feature_views import SESSION_VIEW
from funnelcast.plans.funnel import ARRIVAL_ORDER, UPDATE_COLUMNS, funnel_history
from funnelcast.plans.serving import missing_ids, with_parent_features
from funnelcast.schemas import (
    BOOLEAN,
    DOUBLE,
    FEATURES,
    IDS,
    IN_SESSION_FEATURES,
    LONG,
    STRING,
    TIMESTAMP,
    struct_of,
)
from funnelcast.session import run_in_parallel
from funnelcast.sources.online_store import OnlineStore
from funnelcast.sources.scratch import checkpoint, count_rows
from funnelcast.sources.versioned import VersionedTable
from funnelcast.streaming.consumer import ConsumerConfig, ConsumerStep, consume

log = logging.getLogger(__name__)

_EVENT_FIELDS = {
    "log_offset": LONG,
    **dict.fromkeys(IDS, STRING),
    "event_timestamp": TIMESTAMP,
}
SESSION_UPDATE_SCHEMA = struct_of(
    **_EVENT_FIELDS,
    **{name: SESSION_VIEW.fields[name].dataType for name in IN_SESSION_FEATURES},
)
SESSION_STATE_SCHEMA = StructType([*SESSION_UPDATE_SCHEMA, *struct_of(n_events=LONG)])
LIVE_SCORE_SCHEMA = struct_of(
    **_EVENT_FIELDS,
    **dict.fromkeys(FEATURES, DOUBLE),
    status=STRING,
    conversion_probability=DOUBLE,
    will_purchase=BOOLEAN,
)


@dataclass(frozen=True)
class ConsumerReport:
    """Cumulative counts across all runs that share a checkpoint."""

    events_pushed: int
    active_sessions: int


def change_log(updates: DataFrame) -> DataFrame:
    return updates.select(*UPDATE_COLUMNS)


def update_session_state(
    step: ConsumerStep,
    state: VersionedTable,
    store: OnlineStore | None,
    sinks: Sequence[Callable[[DataFrame], None]] = (),
    *,
    with_clock: bool = False,
) -> None:
    """Apply a step's events to the session ``state``. Each sink receives one updated state row per event."""
    spark = step.events.sparkSession
    previous_state = step.resumed_from(state)
    events, passthrough_cols = (
        (step.with_clock(), ["clock"]) if with_clock else (step.events, [])
    )
    initial_state = previous_state.withColumn("clock", lit(None).cast(TIMESTAMP))
    updates = funnel_history(
        events, ARRIVAL_ORDER, resume_from=initial_state, keep=passthrough_cols
    )
    if sinks:
        updates = checkpoint(updates)

    def publish_latest_state() -> DataFrame:
        latest_state = checkpoint(
            last_per_key(
                updates.select(*SESSION_STATE_SCHEMA.names),
                ["session_id"],
                ["n_events"],
            )
        )
        if store:
            store.push_sessions(latest_state)
        return latest_state

    latest_state, *_ = run_in_parallel(
        spark, publish_latest_state, *(partial(sink, updates) for sink in sinks)
    )
    n_sessions = (
        state.notes.get("n_sessions", 0)
        + count_rows(latest_state)
        - count_rows(previous_state)
    )
    state.upsert(latest_state, {**step.bookmark, "n_sessions": n_sessions})


def track_sessions(
    messages: DataFrame,
    run: ConsumerConfig,
    store: OnlineStore | None = None,
    outputs: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> ConsumerReport:
    """Maintain each session's funnel state, processing events in arrival order. State never expires.

    The latest state of each updated session is upserted into ``store``. ``outputs`` maps table paths to transforms.
    Each transform receives one updated state row per event, and its result is appended to the table exactly once.
    """
    state, outputs = (
        run.state_table(messages.sparkSession, "sessions", SESSION_STATE_SCHEMA),
        outputs or {},
    )

    def process_step(step: ConsumerStep) -> None:
        def append_output(path: str, updates: DataFrame) -> None:
            step.append(outputs[path](updates), path)

        update_session_state(
            step, state, store, [partial(append_output, path) for path in outputs]
        )

    events_pushed = consume(messages, run, state, process_step)
    report = ConsumerReport(events_pushed, state.notes.get("n_sessions", 0))
    log.info(
        "Pushed %d events; %d sessions are active",
        report.events_pushed,
        report.active_sessions,
    )
    return report


def score_updates(
    updates: DataFrame,
    model: ConversionModel,
    store: OnlineStore,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score each session state with the stored user, product and seller features. Missing IDs give an error status."""
    inputs = with_parent_features(updates, store.look_up).select(
        "log_offset",
        *IDS,
        "event_timestamp",
        *(col(name).cast("double") for name in FEATURES),
        when(missing_ids() == "", "ok").otherwise("error").alias("status"),
    )
    return model.score(inputs, threshold, only_if=col("status") == "ok")


def score_live(
    messages: DataFrame,
    run: ConsumerConfig,
    model_folder: str,
    store: OnlineStore,
    output: str,
    threshold: float = THRESHOLD,
) -> ConsumerReport:
    """Run :func:`track_sessions` and append a score to ``output`` for every event."""
    model = ConversionModel.load(messages.sparkSession, model_folder)
    scorer = partial(score_updates, model=model, store=store, threshold=threshold)
    return track_sessions(messages, run, store, {output: scorer})
