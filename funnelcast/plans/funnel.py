"""Compute a session's funnel state after each event. Backfills and streaming jobs share this logic.

A session starts with no views, an empty cart and no checkout, and keeps the IDs of its first event.

- ``page_view`` increments the view count.
- ``add_to_cart`` raises the view count to at least 1 and adds the price to the cart value.
- ``checkout_start`` and ``purchase`` set the checkout flag and, if the cart value is at most 0, set it to the price.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from funnelcast.functions.times import MINUTE, elapsed
from funnelcast.operators import running as R
from funnelcast.operators.lookup import lookup_join
from funnelcast.operators.projection import union_by_name
from funnelcast.plans import cart
from funnelcast.plans.events import ADD_TO_CART, CHECKOUT_START, PAGE_VIEW, PURCHASE
from funnelcast.schemas import IDS, IN_SESSION_FEATURES, LABEL, PARENT_IDS

ARRIVAL_ORDER = ("log_offset",)
EVENT_TIME_ORDER = ("event_timestamp", "log_offset")

STATE_COLUMNS = (*IDS, "event_timestamp", *IN_SESSION_FEATURES)
UPDATE_COLUMNS = ("log_offset", *STATE_COLUMNS)


def _events_to_steps(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_view = col("event_type") == PAGE_VIEW
    is_cart_add = col("event_type") == ADD_TO_CART
    return events.select(
        *columns,
        lit(True).alias("_is_new"),
        lit(1).cast("long").alias("_events"),
        is_view.cast("long").alias("_views"),
        when(is_view, 0).when(is_cart_add, 1).alias("_implied_view"),
        col("event_type")
        .isin(CHECKOUT_START, PURCHASE)
        .cast("long")
        .alias("_checkout"),
        when(is_view, cart.KEEP)
        .when(is_cart_add, cart.ADD)
        .otherwise(cart.CHECK_OUT)
        .alias("_action"),
        "price",
    )


def _states_to_steps(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each stored state to a single step equivalent to all the events that produced it."""
    return states.select(
        *columns,
        lit(False).alias("_is_new"),
        col("n_events").alias("_events"),
        col("session_page_views").alias("_views"),
        when(col("session_page_views") > 0, 0).alias("_implied_view"),
        col("checkout_started").alias("_checkout"),
        lit(cart.ADD).alias("_action"),
        col("session_cart_value").alias("price"),
    )


def _funnel_measures() -> dict[str, R.Measure]:
    return {
        "n_events": R.total("_events"),
        "checkout_started": R.largest("_checkout"),
        "_seen": R.total("_views"),
        # An add-to-cart counts as a view only if no page view precedes it.
        "_implied": R.first("_implied_view"),
        "_ids": R.first(when(col("_events").isNotNull(), struct(*PARENT_IDS))),
        **cart.cart_measures(),
    }


def _build_state_columns(cart_value: Column) -> dict[str, Column]:
    """Build the state column expressions from the funnel measures and ``_previous_time``."""
    return {
        **{name: col("_ids")[name] for name in PARENT_IDS},
        "session_page_views": col("_seen") + coalesce("_implied", lit(0)),
        "session_cart_value": cart_value,
        "minutes_since_last_event": greatest(
            elapsed("_previous_time", "event_timestamp", MINUTE), lit(0.0)
        ),
    }


def funnel_history(
    events: DataFrame,
    order_by: Sequence[str],
    *,
    key: str = "session_id",
    resume_from: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the state after each event: ``UPDATE_COLUMNS``, the running ``n_events``, ``key`` and ``keep`` columns.

    ``resume_from`` provides the initial state, with at most one previous output row per key. Streaming jobs pass it
    even when empty: a negative price may arrive later, so cart values must match a sequential fold bit for bit.

    Both inputs are scanned several times, so they should come from tables or checkpoints. Very long sessions are
    split across tasks to limit skew.
    """
    columns = list(dict.fromkeys([key, "log_offset", *IDS, "event_timestamp", *keep]))
    steps = _events_to_steps(events, columns)
    if resume_from is not None:
        steps = steps.unionByName(_states_to_steps(resume_from, columns))
    chunks = R.split_into_chunks(steps, [key], ["_is_new", *order_by])

    needs_exact_fold = None if resume_from is None else chunks.is_cut
    folded_carts = cart.fold_cart_values(
        chunks.rows, key, chunks.order, also=needs_exact_fold, keep=[R.CHUNK_COLUMN]
    )
    # Union the folded cart values and sort each just before its event, to avoid joining the wide rows.
    combined = union_by_name([chunks.rows, folded_carts]).withColumn(
        "_is_step", col("_events").isNotNull()
    )
    cumulative = replace(
        chunks, rows=combined, order=(*chunks.order, "_is_step")
    ).running(
        **_funnel_measures(),
        _previous_time=R.previous(when(col("_is_step"), col("event_timestamp"))),
        _was_filled=R.previous(cart.opening_price()),
        _folded_cart=R.previous("_folded"),
    )

    # Within a single chunk, the closed form can sum its terms in the same order as a sequential fold.
    cart_delta = coalesce(
        cart.added_price(),
        when(col("_was_filled").isNull(), cart.opening_price()),
        lit(0.0),
    )
    closed_form_value = F.sum(cart_delta).over(
        cumulative.window.rowsBetween(Window.unboundedPreceding, 0)
    )
    if chunks.is_cut is not None:
        closed_form_value = when(
            chunks.is_cut, cart.closed_form_cart_value()
        ).otherwise(closed_form_value)
    states = cumulative.rows.withColumns(
        _build_state_columns(coalesce("_folded_cart", closed_form_value))
    )
    return states.filter("_is_new AND _is_step").select(
        *dict.fromkeys([*UPDATE_COLUMNS, "n_events", *columns])
    )


def final_states(events: DataFrame) -> DataFrame:
    """Return each session's final state in event-time order, with its start time and label.

    Aggregates the events directly, without building the per-event history. ``events`` is scanned several times.
    """
    steps = _events_to_steps(events, [*IDS, *EVENT_TIME_ORDER, "event_type"])
    sort_key = struct(*EVENT_TIME_ORDER)
    totals = steps.groupBy("session_id").agg(
        *(
            measure.summary(sort_key).alias(name)
            for name, measure in _funnel_measures().items()
        ),
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("event_timestamp"),
        F.max((col("event_type") == PURCHASE).cast("int")).alias(LABEL),
    )
    folded_carts = cart.fold_cart_values(steps, "session_id", EVENT_TIME_ORDER)
    return (
        totals.join(_get_second_latest_times(events), "session_id")
        .join(
            folded_carts.groupBy("session_id").agg(
                max_by("_folded", sort_key).alias("_folded")
            ),
            "session_id",
            "left",
        )
        .withColumns(
            _build_state_columns(coalesce("_folded", cart.closed_form_cart_value()))
        )
        .select(
            *IDS,
            "started_at",
            "event_timestamp",
            "n_events",
            *IN_SESSION_FEATURES,
            LABEL,
        )
    )


def _get_second_latest_times(events: DataFrame) -> DataFrame:
    """Return each session's second-latest timestamp as ``_previous_time``. On a tie, it equals the latest."""
    event_time = col("event_timestamp")
    end_times = events.groupBy("session_id").agg(F.max(event_time).alias("_end"))
    is_last = event_time == col("_end")
    previous_time = when(count_if(is_last) > 1, F.max(event_time)).otherwise(
        F.max(when(~is_last, event_time))
    )
    with_end_time = lookup_join(
        events.select("session_id", event_time), end_times, "session_id"
    )
    return with_end_time.groupBy("session_id").agg(
        previous_time.alias("_previous_time")
    )
