"""Seller review history and point-in-time review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from funnelcast.operators import running as R
from funnelcast.operators.asof import sum_prior_values
from funnelcast.sources.scratch import checkpoint


def order_sellers(items: DataFrame) -> DataFrame:
    """Return distinct ``(order_id, seller_id)`` pairs, excluding null sellers."""
    return (
        items.filter(col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .distinct()
    )


def attribute_reviews_to_sellers(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each review to every seller in its order, since a review covers the whole order."""
    timestamped_reviews = reviews.withColumnRenamed(
        "review_creation_date", "event_timestamp"
    )
    return timestamped_reviews.join(order_sellers(items), "order_id")


def review_history(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each seller's reviews with a ``review_no`` sequence number and running mean scores.

    ``running_mean_score`` and ``n_scores`` include the current row's score; ``earlier_mean_score`` does not.
    """
    score = col("review_score")
    has_score = score.isNotNull()
    # Duplicate rows all count, so add a unique ID as a tie-breaker. The checkpoint keeps the IDs stable.
    seller_reviews = checkpoint(
        attribute_reviews_to_sellers(items, reviews).withColumns(
            {"_unscored": ~has_score, "_copy": monotonically_increasing_id()}
        )
    )
    history = R.running(
        seller_reviews,
        ["seller_id"],
        [
            "event_timestamp",
            "review_id",
            "order_id",
            "_unscored",
            "review_score",
            "_copy",
        ],
        review_no=R.count(),
        n_scores=R.count(has_score),
        _points=R.total(score),
    )
    return history.withColumns(
        {
            "running_mean_score": try_divide("_points", "n_scores"),
            "earlier_mean_score": try_divide(
                col("_points") - coalesce(score, lit(0)),
                col("n_scores") - has_score.cast("int"),
            ),
        }
    ).drop("_unscored", "_copy", "_points")


def with_seller_score(
    df: DataFrame, time_col: str, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add ``n_scores`` and ``seller_avg_review_score`` from the seller's reviews strictly before ``time_col``.

    ``df`` is scanned several times, so it should come from a table or a checkpoint.
    """
    score = col("review_score")
    totals = sum_prior_values(
        df,
        attribute_reviews_to_sellers(items, reviews.filter(score.isNotNull())),
        ["seller_id"],
        time_col,
        "event_timestamp",
        n_scores=lit(1),
        _points=score,
    )
    return totals.withColumn(
        "seller_avg_review_score", try_divide("_points", "n_scores")
    ).drop("_points")


def seller_scores_at_order(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the mean review score of each seller in an order, as of the purchase time."""
    seller_orders = order_sellers(items).join(
        orders.select("order_id", "order_purchase_timestamp"), "order_id"
    )
    return with_seller_score(
        checkpoint(seller_orders), "order_purchase_timestamp", items, reviews
    )
