"""Convert stored sessions back into funnel events for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    size,
    struct,
    to_json,
    when,
)

from funnelcast.functions.times import SECOND, format_iso_timestamp, add_interval
from funnelcast.functions.values import nan_to_null
from funnelcast.operators import running as R
from funnelcast.operators.expand import repeat_rows
from funnelcast.plans.events import ADD_TO_CART, CHECKOUT_START, PAGE_VIEW, PURCHASE
from funnelcast.plans.sessions import SESSION_ORDER, last_snapshots
from funnelcast.schemas import IDS, LABEL, PARENT_IDS
from funnelcast.sources.scratch import checkpoint

# Target partition size. Events are much larger than their source sessions, and publishing sorts each partition.
EVENTS_PER_TASK = 250_000


def _repartition_by_event_count(sessions: DataFrame) -> DataFrame:
    """Repartition sessions by the position of their first event, in ranges of ``EVENTS_PER_TASK``."""
    partition_id = expr(f"int(_first div {EVENTS_PER_TASK})")
    return sessions.repartitionById(
        (sessions.agg(F.max(partition_id)).first()[0] or 0) + 1, partition_id
    )


def session_events(sessions: DataFrame, max_sessions: int | None = None) -> DataFrame:
    """Generate events from each session's latest snapshot, one second apart, each with a JSON ``payload``.

    Each session emits its page views (at least one), then add-to-cart, checkout and purchase events for the stages
    it reached. ``event_no`` is the zero-based index within the session. ``position`` is the zero-based index across
    all events, ordered session by session in time order.
    """
    snapshot_columns = [
        *PARENT_IDS,
        "session_page_views",
        "session_cart_value",
        "checkout_started",
        LABEL,
    ]
    price = coalesce(nan_to_null("session_cart_value"), lit(0.0))
    n_views = greatest("session_page_views", lit(1)).cast("long")
    post_view_events = array_compact(
        array(
            when(price > 0, ADD_TO_CART),
            when(col("checkout_started") == 1, CHECKOUT_START),
            when(col(LABEL) == 1, PURCHASE),
        )
    )
    snapshots = last_snapshots(sessions, snapshot_columns, max_sessions).select(
        *IDS,
        "session_ts",
        price.alias("price"),
        n_views.alias("_views"),
        post_view_events.alias("_after_views"),
        (n_views + size(post_view_events)).alias("_events"),
    )
    with_offsets = R.running(
        checkpoint(snapshots),
        [],
        SESSION_ORDER,
        _first=R.total("_events", inclusive=False),
    )

    event_no = col("_number")
    event_type = coalesce(
        get("_after_views", (event_no - col("_views")).cast("int")), lit(PAGE_VIEW)
    )
    events = repeat_rows(
        _repartition_by_event_count(checkpoint(with_offsets)), "_events", "_number"
    ).select(
        (col("_first") + event_no).alias("position"),
        "session_id",
        event_no.cast("int").alias("event_no"),
        event_type.alias("event_type"),
        format_iso_timestamp(add_interval("session_ts", event_no, SECOND)).alias(
            "event_ts"
        ),
        *PARENT_IDS,
        "price",
    )
    message = struct(*IDS, "price", "event_type", "event_ts")
    return events.withColumn("payload", to_json(message, {"ignoreNullFields": "false"}))
