"""Reconstruct labelled sessions from orders, for shops that have no clickstream history.

Each order becomes a converting session. Abandoned sessions are sampled from the same orders and timestamped
shortly before them. Each session is then assigned a funnel stage, so the model learns to score any stage.

An abandoned session copies the shopper and seller features of its order, even though it occurs up to three days
earlier. Training from the warehouse instead looks up those features as of the session timestamp.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    when,
)

from funnelcast.functions import draws
from funnelcast.functions.draws import DEFAULT_SEED
from funnelcast.functions.times import HOUR, add_interval
from funnelcast.functions.values import clamp
from funnelcast.operators.expand import repeat_rows
from funnelcast.operators.sampling import systematic_resample
from funnelcast.plans.marts import with_product_history
from funnelcast.plans.orders import PURCHASE_TIME, SHOPPER_KEY
from funnelcast.schemas import FEATURES, IDS, LABEL
from funnelcast.sources.scratch import checkpoint

ABANDON_RATIO = 2.0
UNRATED_SELLER_SCORE = 4.0
ABANDON_HOURS_BEFORE = (1, 71)
IDLE_MINUTES_RANGE = (0.05, 45.0)


@dataclass(frozen=True)
class Stage:
    converting_share: float
    abandoned_share: float
    least_views: int
    mean_further_views: float
    mean_idle_minutes: float


# Sampling probabilities and feature distribution parameters for each funnel stage.
STAGES = {
    "browse": Stage(
        0.20, 0.55, least_views=1, mean_further_views=2, mean_idle_minutes=6.0
    ),
    "cart": Stage(
        0.30, 0.30, least_views=2, mean_further_views=4, mean_idle_minutes=4.0
    ),
    "checkout": Stage(
        0.50, 0.15, least_views=3, mean_further_views=6, mean_idle_minutes=1.5
    ),
}


def _orders_to_sessions(
    orders: DataFrame, session_id: Column, session_ts: Column, label: int
) -> DataFrame:
    return orders.select(
        session_id.alias("session_id"),
        "order_id",
        col(SHOPPER_KEY).alias("customer_id"),
        "product_id",
        "seller_id",
        session_ts.alias("session_ts"),
        "user_total_orders",
        "user_avg_order_value",
        "seller_avg_review_score",
        lit(label).alias(LABEL),
        "order_value",
    )


def converting_sessions(orders: DataFrame) -> DataFrame:
    return _orders_to_sessions(
        orders, concat(lit("s-buy-"), "order_id"), col(PURCHASE_TIME), label=1
    )


def resample_orders(
    orders: DataFrame, ratio: float = ABANDON_RATIO, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample orders with replacement, weighting new shoppers and low-rated sellers as more prone to abandonment.

    ``orders`` should come from a checkpoint.
    """
    score = coalesce("seller_avg_review_score", lit(UNRATED_SELLER_SCORE))
    weight = clamp((6 - score) / 5, 0.05, 1.0) / (1.0 + col("user_total_orders"))
    return systematic_resample(
        orders.withColumn("weight", weight), "order_id", "weight", ratio, seed
    )


def abandoned_sessions(
    orders: DataFrame, ratio: float = ABANDON_RATIO, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one session per :func:`resample_orders` sample, a random whole number of hours before its order."""
    sampled = repeat_rows(
        checkpoint(resample_orders(orders, ratio, seed)), "copies", "_copy"
    )
    sample_index = col("first_draw") + col("_copy")
    hours_before = draws.uniform_int(
        draws.uniform(seed, "hours before", sample_index), *ABANDON_HOURS_BEFORE
    )
    session_id = format_string("s-drop-%07d", sample_index)
    return _orders_to_sessions(
        sampled, session_id, add_interval(PURCHASE_TIME, -hours_before, HOUR), label=0
    )


def with_funnel_snapshot(sessions: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a randomly sampled ``stage`` and the four in-session features generated for that stage."""

    def select_by_stage(build_expr: Callable[[Stage], Column]) -> Column:
        return coalesce(
            *(
                when(col("stage") == name, build_expr(stage))
                for name, stage in STAGES.items()
            )
        )

    draw_salts = {"_stage_draw": "stage", "_views_draw": "views", "_idle_draw": "idle"}
    stage_draw, views_draw, idle_draw = draw_salts
    converting_stage = draws.categorical(
        stage_draw, {name: stage.converting_share for name, stage in STAGES.items()}
    )
    abandoned_stage = draws.categorical(
        stage_draw, {name: stage.abandoned_share for name, stage in STAGES.items()}
    )
    page_views = select_by_stage(
        lambda stage: stage.least_views
        + draws.poisson(views_draw, stage.mean_further_views)
    )
    idle_minutes = select_by_stage(
        lambda stage: draws.exponential(idle_draw, stage.mean_idle_minutes)
    )
    cart_value = when(col("stage") == "browse", 0.0).otherwise(bround("order_value", 2))
    return (
        sessions.withColumns(
            {
                name: draws.uniform(seed, salt, "session_id")
                for name, salt in draw_salts.items()
            }
        )
        .withColumn(
            "stage", when(col(LABEL) == 1, converting_stage).otherwise(abandoned_stage)
        )
        .withColumns(
            {
                "session_page_views": page_views,
                "session_cart_value": cart_value,
                "minutes_since_last_event": bround(
                    clamp(idle_minutes, *IDLE_MINUTES_RANGE), 3
                ),
                "checkout_started": (col("stage") == "checkout").cast("int"),
            }
        )
        .drop(*draw_salts)
    )


def reconstructed_sessions(
    orders: DataFrame, ratio: float = ABANDON_RATIO, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Union the converting and abandoned sessions and add their funnel snapshots."""
    orders = checkpoint(orders)
    sessions = converting_sessions(orders).unionByName(
        abandoned_sessions(orders, ratio, seed)
    )
    return with_funnel_snapshot(sessions, seed).drop("order_value")


def session_table(
    orders: DataFrame, ratio: float = ABANDON_RATIO, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the training table from ``order_grain`` rows: IDs, timestamp, nine features and label per session."""
    sessions = checkpoint(
        reconstructed_sessions(orders, ratio, seed).drop("order_id", "stage")
    )
    return with_product_history(sessions).select(*IDS, "session_ts", *FEATURES, LABEL)
