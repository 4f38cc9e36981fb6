"""Join served predictions to subsequent purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, explode, sequence

from funnelcast.functions.times import to_period_index
from funnelcast.monitoring.service import filter_scored_calls
from funnelcast.operators.asof import asof_join
from funnelcast.operators.lookup import RowFilter, build_key_filter, to_bucket
from funnelcast.operators.projection import union_by_name
from funnelcast.plans.events import PURCHASE, decode_events
from funnelcast.plans.feature_views import SESSION_VIEW
from funnelcast.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from funnelcast.session import run_in_parallel
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.versioned import VersionedTable
from funnelcast.streaming.runner import StreamConfig, run_stream

ATTRIBUTION_WINDOW = SESSION_VIEW.time_to_live

CALL_COLUMNS = ("call_id", "session_id", "ts", "probability")
PURCHASE_COLUMNS = ("session_id", "purchased_at")
OUTCOME_SCHEMA = struct_of(
    call_id=LONG,
    session_id=STRING,
    ts=TIMESTAMP,
    probability=DOUBLE,
    purchased_at=TIMESTAMP,
    converted=BOOLEAN,
)


def with_outcome(
    calls: DataFrame, purchases: DataFrame, horizon: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Join each call to its session's first purchase between ``ts`` and ``ts + horizon``, inclusive."""
    matched = asof_join(
        calls,
        purchases,
        ["session_id"],
        "ts",
        "purchased_at",
        forward=True,
        within=horizon,
    )
    return matched.select(
        *CALL_COLUMNS, "match.purchased_at", col("match").isNotNull().alias("converted")
    )


def _build_time_bucket_filter(
    time_col: str, other_df: DataFrame, other_time_col: str, horizon: timedelta
) -> RowFilter:
    """Build a filter for stored rows whose session appears in ``other_df`` in the same or an adjacent time bucket."""
    time_bucket = to_period_index(other_time_col, horizon)
    lookup_keys = other_df.select(
        "session_id",
        explode(sequence(time_bucket - 1, time_bucket + 1)).alias("_stretch"),
    )
    key_filter = build_key_filter(
        lookup_keys,
        concat_ws(":", "_stretch", "session_id"),
        to_bucket(col("_stretch")),
    )
    return lambda df: key_filter(
        df.withColumn("_stretch", to_period_index(time_col, horizon))
    )


def track_outcomes(
    log: DataFrame,
    messages: DataFrame,
    run: StreamConfig,
    output: str,
    horizon: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Maintain a table of scored calls with their current outcomes and return its rows.

    Either side may arrive first, and arbitrarily late. A stream-stream join would pair every call in a session
    with every purchase; instead, each micro-batch recomputes only the calls it could affect. Both tables are
    sorted by time bucket, so a micro-batch reads only the buckets around its own rows. Do not change ``horizon``
    for an existing checkpoint.
    """
    spark = log.sparkSession
    call_bucket, purchase_bucket = (
        to_bucket(to_period_index(time_col, horizon))
        for time_col in ("ts", "purchased_at")
    )
    outcomes_table = VersionedTable(
        spark, output, ["call_id"], OUTCOME_SCHEMA, order=call_bucket
    )
    purchases_table = VersionedTable(
        spark, run.path("purchases"), PURCHASE_COLUMNS, order=purchase_bucket
    )

    def process_batch(rows: DataFrame, _: int) -> None:
        rows = checkpoint(rows.distinct(), spark)
        new_calls = rows.filter(col("call_id").isNotNull()).select(*CALL_COLUMNS)
        new_purchases = rows.filter(col("call_id").isNull()).select(*PURCHASE_COLUMNS)
        affected_calls = outcomes_table.read(
            keeping=_build_time_bucket_filter(
                "ts", new_purchases, "purchased_at", horizon
            )
        )
        calls, _ = run_in_parallel(
            spark,
            lambda: checkpoint(
                new_calls.unionByName(affected_calls.select(*CALL_COLUMNS)).distinct()
            ),
            lambda: purchases_table.upsert(new_purchases),
        )
        candidate_purchases = purchases_table.read(
            keeping=_build_time_bucket_filter("purchased_at", calls, "ts", horizon)
        )
        outcomes_table.upsert(
            with_outcome(calls, checkpoint(candidate_purchases), horizon)
        )

    purchase_events = decode_events(messages).filter(col("event_type") == PURCHASE)
    scored_calls = (
        filter_scored_calls(log).select(*CALL_COLUMNS).dropna(subset="session_id")
    )
    combined = union_by_name(
        [
            scored_calls,
            purchase_events.select(
                "session_id", col("event_timestamp").alias("purchased_at")
            ),
        ]
    )
    run_stream(combined, run, process_batch)
    return outcomes_table.read()
