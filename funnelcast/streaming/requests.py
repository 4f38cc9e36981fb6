"""Serve a stream of scoring requests alongside the event consumer.

Each request is scored against its session's state as of the request time. Either stream may run ahead of the other,
so the full state history is retained for late requests, and a request is rescored when late events arrive that it
should have included. The final responses do not depend on how the two streams interleave.
"""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when
from pyspark.sql.types import StructType

from funnelcast.jobs.score import LOG_TABLE, RESPONSES_TABLE, to_request_log
from funnelcast.model.classifier import ConversionModel
from funnelcast.model.metrics import THRESHOLD
from funnelcast.operators.asof import asof_join
from funnelcast.operators.lookup import build_key_filter, hash_bucket
from funnelcast.plans.feature_views import SESSION_VIEW
from funnelcast.plans.serving import model_inputs, with_session_row
from funnelcast.schemas import (
    BOOLEAN,
    DOUBLE,
    FEATURES,
    IDS,
    IN_SESSION_FEATURES,
    LONG,
    PARENT_IDS,
    REQUEST_LOG,
    SCHEMAS,
    SCORE_REQUESTS,
    STRING,
    TIMESTAMP,
    struct_of,
)
from funnelcast.session import run_in_parallel
from funnelcast.sources import files
from funnelcast.sources.online_store import OnlineStore
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.versioned import VersionedTable
from funnelcast.streaming.consumer import (
    SideStream,
    ConsumerConfig,
    ConsumerStep,
    consume,
)
from funnelcast.streaming.sessions import SESSION_STATE_SCHEMA, update_session_state

RESPONSE_SCHEMA = struct_of(
    request_id=LONG,
    **dict.fromkeys([*IDS, "source", "status", "error"], STRING),
    state_offset=LONG,
    **dict.fromkeys(FEATURES, DOUBLE),
    conversion_probability=DOUBLE,
    will_purchase=BOOLEAN,
    missing=STRING,
)

_PUSHED_STATE_SCHEMA = StructType([*SESSION_STATE_SCHEMA, *struct_of(clock=TIMESTAMP)])


def _join_session_state_as_of(
    requests: DataFrame, state_history: VersionedTable, initial_state: VersionedTable
) -> DataFrame:
    """Add ``session_row`` and its ``state_offset`` as of each request's time, falling back to the initial state."""
    session_filter = build_key_filter(requests, "session_id")
    # Older checkpoints lack ``n_events``. They have one row per session and timestamp, so a null tiebreaker is safe.
    history = state_history.read(
        replace(state_history.current(), schema=_PUSHED_STATE_SCHEMA.jsonValue()),
        keeping=session_filter,
    )
    candidate_states = checkpoint(
        history.withColumn("_newest_first", -col("n_events")).drop("n_events")
    )
    matched = asof_join(
        requests,
        candidate_states,
        ["session_id"],
        "requested_at",
        "clock",
        prefer=["_newest_first"],
    )
    match = col("match")
    session_row = struct(
        *(match[name].alias(name) for name in (*PARENT_IDS, *IN_SESSION_FEATURES))
    )
    return (
        with_session_row(matched, lambda *_: initial_state.read(keeping=session_filter))
        .withColumn(
            "session_row",
            when(match.isNotNull(), session_row).otherwise(col("session_row")),
        )
        .withColumn("state_offset", match["log_offset"])
        .drop("match")
    )


def serve_requests(
    requests: DataFrame,
    messages: DataFrame,
    run: ConsumerConfig,
    model_folder: str,
    store: OnlineStore,
    output: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Consume events into ``store``, upsert a response and a log row per request, and return the responses.

    State updates are timestamped with the consumer's clock, the maximum ``received_at`` so far. A request that precedes
    its session's first update uses the row that ``store`` held when this checkpoint was created. The response to an
    invalid request lists its ``missing`` IDs. Both tables under ``output`` are versioned tables.
    """
    spark = messages.sparkSession
    model = ConversionModel.load(spark, model_folder)
    session_bucket = hash_bucket("session_id")
    state = run.state_table(spark, "sessions", SESSION_STATE_SCHEMA)
    initial_state = run.state_table(spark, "initial_sessions", SESSION_VIEW.schema)
    state_history = VersionedTable(
        spark,
        run.path("pushes"),
        ["session_id", "n_events"],
        _PUSHED_STATE_SCHEMA,
        session_bucket,
    )
    requests_table = VersionedTable(
        spark,
        run.path("requests"),
        ["request_id"],
        SCHEMAS[SCORE_REQUESTS],
        "requested_at",
    )
    responses_table = VersionedTable(
        spark, files.join(output, RESPONSES_TABLE), ["request_id"], RESPONSE_SCHEMA
    )
    log_table = VersionedTable(
        spark, files.join(output, LOG_TABLE), ["call_id"], SCHEMAS[REQUEST_LOG]
    )
    if not initial_state.exists():
        initial_state.replace(
            store.read(SESSION_VIEW).select(*SESSION_VIEW.schema.names)
        )

    def upsert_state_history(updates: DataFrame) -> None:
        state_history.upsert(updates.select(*_PUSHED_STATE_SCHEMA.names))

    def process_step(step: ConsumerStep) -> None:
        update_session_state(
            step, state, store, [upsert_state_history], with_clock=True
        )

    def score_requests(new_requests: DataFrame, events: DataFrame) -> None:
        start_time = time.monotonic()
        min_received_at = lit(
            events.agg(F.min(unix_micros("received_at"))).first()[0]
        ).cast("long")
        session_filter = build_key_filter(events, "session_id")
        may_be_stale = col("requested_at") >= timestamp_micros(min_received_at)
        affected_requests = requests_table.read(
            keeping=lambda df: session_filter(df.filter(may_be_stale))
        )
        pending_requests = checkpoint(
            new_requests.unionByName(
                affected_requests.join(new_requests, "request_id", "left_anti")
            )
        )
        inputs = model_inputs(
            pending_requests,
            store.look_up,
            lambda rows: _join_session_state_as_of(rows, state_history, initial_state),
        )
        responses = checkpoint(
            model.score(inputs, threshold, only_if=col("status") == "ok").select(
                *RESPONSE_SCHEMA.names
            )
        )
        log_rows = to_request_log(
            responses, col("request_id"), time.monotonic() - start_time
        )
        run_in_parallel(
            spark,
            lambda: responses_table.upsert(responses),
            lambda: log_table.upsert(log_rows),
            lambda: requests_table.upsert(new_requests),
        )

    consume(messages, run, state, process_step, SideStream(requests, score_requests))
    return responses_table.read()
