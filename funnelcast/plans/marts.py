"""The four feature marts. Each row is point-in-time correct, using only data known before its ``event_timestamp``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide

from funnelcast.operators.trailing import trailing_totals
from funnelcast.plans.orders import (
    PURCHASE_TIME,
    SHOPPER_KEY,
    order_values,
    filter_purchases,
    with_shopper_history,
)
from funnelcast.plans.reviews import review_history
from funnelcast.plans.sessions import last_snapshots
from funnelcast.schemas import (
    CUSTOMERS,
    IDS,
    IN_SESSION_FEATURES,
    LABEL,
    ORDER_ITEMS,
    ORDERS,
    REVIEWS,
    SESSIONS,
)
from funnelcast.sources.scratch import checkpoint

PRODUCT_LOOKBACK = timedelta(days=7)


def user_features(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the count and mean value of prior orders at each purchase by a known shopper."""
    purchases = (
        filter_purchases(orders)
        .join(customers.filter(col(SHOPPER_KEY).isNotNull()), "customer_id")
        .join(order_values(items), "order_id")
        .select(SHOPPER_KEY, PURCHASE_TIME, "order_id", "order_value")
    )
    return with_shopper_history(purchases).select(
        col(SHOPPER_KEY).alias("customer_id"),
        col(PURCHASE_TIME).alias("event_timestamp"),
        "user_total_orders",
        "user_avg_order_value",
    )


def with_product_history(sessions: DataFrame) -> DataFrame:
    """Add the count and conversion rate of the product's other sessions over the trailing seven days.

    ``sessions`` must have one row per session and should come from a table or a checkpoint.
    """
    totals = trailing_totals(
        sessions,
        ["product_id"],
        "session_ts",
        "session_id",
        PRODUCT_LOOKBACK,
        _seen=lit(1),
        _bought=col(LABEL),
    )
    return totals.withColumns(
        {
            "product_view_count_7d": col("_seen").cast("int"),
            "product_conversion_rate_7d": try_divide("_bought", "_seen"),
        }
    ).drop("_seen", "_bought")


def product_features(sessions: DataFrame) -> DataFrame:
    """Compute the product's trailing seven-day view count and conversion rate at each session."""
    return with_product_history(
        checkpoint(last_snapshots(sessions, ["product_id", LABEL]))
    ).select(
        "session_id",
        "product_id",
        col("session_ts").alias("event_timestamp"),
        "product_view_count_7d",
        "product_conversion_rate_7d",
    )


def seller_features(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the mean score of the seller's prior reviews at each review."""
    return review_history(items, reviews).select(
        "seller_id",
        "review_no",
        "event_timestamp",
        col("earlier_mean_score").alias("seller_avg_review_score"),
    )


def session_features(sessions: DataFrame) -> DataFrame:
    """Return all session snapshots, without the label."""
    return sessions.select(
        *IDS, col("session_ts").alias("event_timestamp"), *IN_SESSION_FEATURES
    )


@dataclass(frozen=True)
class Mart:
    """A mart's transformation and its source tables, which are passed to it as staged DataFrames."""

    name: str
    definition: Callable[..., DataFrame]
    sources: tuple[str, ...]

    def build(self, staged: Mapping[str, DataFrame]) -> DataFrame:
        return self.definition(*(staged[source] for source in self.sources))


USER_MART = Mart("fct_user_features", user_features, (ORDERS, ORDER_ITEMS, CUSTOMERS))
PRODUCT_MART = Mart("fct_product_features", product_features, (SESSIONS,))
SELLER_MART = Mart("fct_seller_features", seller_features, (ORDER_ITEMS, REVIEWS))
SESSION_MART = Mart("fct_session_features", session_features, (SESSIONS,))
FEATURE_MARTS = (USER_MART, PRODUCT_MART, SELLER_MART, SESSION_MART)
