"""Enrich purchased orders with shopper and seller history as of the purchase time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from funnelcast.functions.values import nan_to_null
from funnelcast.operators import running as R
from funnelcast.operators.ranks import get_last_n_rows
from funnelcast.plans.reviews import with_seller_score
from funnelcast.sources.scratch import checkpoint

# Statuses that indicate a paid order.
PURCHASE_STATUSES = ("delivered", "shipped", "invoiced", "processing", "approved")

SHOPPER_KEY = "customer_unique_id"
PURCHASE_TIME = "order_purchase_timestamp"
PURCHASE_SORT_KEYS = (PURCHASE_TIME, "order_id")


def _is_purchase() -> Column:
    return col("order_status").isin(*PURCHASE_STATUSES)


def filter_purchases(orders: DataFrame) -> DataFrame:
    return orders.filter(_is_purchase() & col(PURCHASE_TIME).isNotNull())


def order_values(items: DataFrame) -> DataFrame:
    """Sum item prices per order. The value is null for orders with no prices."""
    return items.groupBy("order_id").agg(
        nan_to_null(F.sum("price")).alias("order_value")
    )


def aggregate_order_items(items: DataFrame) -> DataFrame:
    """Return each order's total value (0 if it has no prices) and its first non-null product and seller IDs."""
    sort_keys = ["order_item_id"] if "order_item_id" in items.columns else []

    def first_non_null(name: str) -> Column:
        return F.min(when(col(name).isNotNull(), struct(*sort_keys, name)))[name].alias(
            name
        )

    order_value = coalesce(nan_to_null(F.sum("price")), lit(0.0))
    return items.groupBy("order_id").agg(
        order_value.alias("order_value"),
        first_non_null("product_id"),
        first_non_null("seller_id"),
    )


def with_shopper_history(orders: DataFrame) -> DataFrame:
    """Add the count and mean value of the shopper's prior orders. Rows with a null shopper key get no history."""
    has_shopper = col(SHOPPER_KEY).isNotNull()
    order_value = when(has_shopper, col("order_value"))
    history = R.running(
        checkpoint(orders),
        [SHOPPER_KEY],
        PURCHASE_SORT_KEYS,
        _orders=R.count(has_shopper, inclusive=False),
        _valued=R.count(order_value.isNotNull(), inclusive=False),
        _spent=R.total(order_value, inclusive=False),
    )
    return history.select(
        *orders.columns,
        col("_orders").cast("int").alias("user_total_orders"),
        nan_to_null(try_divide("_spent", "_valued")).alias("user_avg_order_value"),
    )


def order_grain(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    reviews: DataFrame,
    max_orders: int | None = None,
) -> DataFrame:
    """Return one row per purchased order with items, including the history of its shopper and first seller.

    A missing shopper key falls back to ``customer_id``. If ``max_orders`` is set, only the latest orders are
    kept and shopper history is computed over that subset; seller scores still use all reviews.
    """
    purchases = (
        filter_purchases(orders)
        .join(customers, "customer_id", "left")
        .join(aggregate_order_items(items), "order_id")
        .select(
            "order_id",
            coalesce(SHOPPER_KEY, "customer_id").alias(SHOPPER_KEY),
            PURCHASE_TIME,
            "order_value",
            "product_id",
            "seller_id",
        )
    )
    if max_orders is not None:
        purchases = get_last_n_rows(purchases, PURCHASE_SORT_KEYS, max_orders)
    purchases = checkpoint(with_shopper_history(purchases))
    return with_seller_score(purchases, PURCHASE_TIME, items, reviews).drop("n_scores")


def find_excluded_orders(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the orders excluded from the user mart, each with the first matching ``reason``.

    ``orders`` must be the raw rows with parsed timestamps, because staging drops orders with no purchase time.
    """
    orders_with_items = (
        items.select("order_id").distinct().withColumn("_has_items", lit(True))
    )
    reason = (
        when(col(PURCHASE_TIME).isNull(), "no_time")
        .when(~_is_purchase().eqNullSafe(True), "not_purchased")
        .when(col("_has_items").isNull(), "no_items")
        .when(col(SHOPPER_KEY).isNull(), "no_shopper")
    )
    return (
        orders.join(customers, "customer_id", "left")
        .join(orders_with_items, "order_id", "left")
        .select("order_id", "customer_id", "order_status", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
