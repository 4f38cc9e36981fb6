"""Feature freshness and training-serving skew checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, when

from funnelcast.functions.times import SECOND, elapsed, utc_day
from funnelcast.operators.asof import asof_join
from funnelcast.operators.lookup import lookup_join
from funnelcast.plans.feature_views import ROW_TIME, SELLER_VIEW
from funnelcast.plans.funnel import final_states
from funnelcast.plans.marts import seller_features
from funnelcast.plans.retrieval import asof_join_views, request_spine
from funnelcast.plans.reviews import with_seller_score
from funnelcast.plans.sessions import last_snapshots
from funnelcast.schemas import IN_SESSION_FEATURES
from funnelcast.session import run_in_parallel
from funnelcast.sources.scratch import checkpoint

SCORE_TOLERANCE = 1e-9
CART_TOLERANCE = 0.005


def feature_freshness(
    requests_df: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Count requests with a null key, no match, an expired match or a fresh match, per day and feature view."""
    matches_df = asof_join_views(
        request_spine(requests_df), "request_id", "requested_at", marts, features=()
    )
    has_key = col("entity_key").isNotNull()
    is_fresh = col("is_fresh")
    return matches_df.groupBy(
        utc_day("requested_at").alias("request_day"), "feature_view"
    ).agg(
        count_if(~has_key).alias("n_no_key"),
        count_if(has_key & is_fresh.isNull()).alias("n_absent"),
        count_if(~is_fresh).alias("n_expired"),
        count_if(is_fresh).alias("n_fresh"),
        avg(when(is_fresh, elapsed(f"match.{ROW_TIME}", "requested_at", SECOND))).alias(
            "mean_age_seconds"
        ),
    )


def seller_score_skew(
    sessions_df: DataFrame, items_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Compare each session's seller score in the session file with the score served by the warehouse.

    A mart row excludes reviews at its own timestamp, so the warehouse lags by one batch of reviews.
    """

    def compute_file_scores() -> DataFrame:
        snapshots_df = last_snapshots(sessions_df, ["seller_id"]).filter(
            col("seller_id").isNotNull()
        )
        scored_df = with_seller_score(
            checkpoint(snapshots_df), "session_ts", items_df, reviews_df
        )
        file_score = col("seller_avg_review_score").alias("file_score")
        return checkpoint(
            scored_df.select("session_id", "seller_id", "session_ts", file_score)
        )

    view = SELLER_VIEW
    scored_df, mart_df = run_in_parallel(
        sessions_df.sparkSession,
        compute_file_scores,
        lambda: checkpoint(seller_features(items_df, reviews_df)),
    )
    joined_df = asof_join(
        scored_df,
        view.rows(mart_df),
        [view.key],
        "session_ts",
        ROW_TIME,
        prefer=[view.tie_column],
        within=view.time_to_live,
    ).select(
        *scored_df.columns,
        col("match.seller_avg_review_score").alias("warehouse_score"),
    )
    file_score_col = col("file_score")
    warehouse_score_col = col("warehouse_score")
    exceeds_tolerance = F.abs(file_score_col - warehouse_score_col) > SCORE_TOLERANCE
    return joined_df.withColumn(
        "differs",
        coalesce(
            exceeds_tolerance, file_score_col.isNull() != warehouse_score_col.isNull()
        ),
    )


def _get_batch_snapshots(sessions_df: DataFrame) -> DataFrame:
    return last_snapshots(
        sessions_df, ["session_page_views", "session_cart_value", "checkout_started"]
    ).select(
        "session_id",
        "session_ts",
        col("session_page_views").cast("long").alias("batch_page_views"),
        coalesce("session_cart_value", lit(0.0)).alias("batch_cart_value"),
        col("checkout_started").cast("long").alias("batch_checkout"),
    )


def live_batch_skew(sessions_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compare each session's latest snapshot with the state computed from its events as of the snapshot time."""
    snapshots_df = checkpoint(_get_batch_snapshots(sessions_df))
    asof_events_df = lookup_join(
        events_df,
        snapshots_df.select("session_id", "session_ts"),
        "session_id",
        "inner",
    ).filter(col("event_timestamp") <= col("session_ts"))
    joined_df = snapshots_df.join(
        final_states(checkpoint(asof_events_df)), "session_id"
    ).select(
        "session_id",
        "session_ts",
        "batch_page_views",
        col("session_page_views").alias("live_page_views"),
        "batch_cart_value",
        col("session_cart_value").alias("live_cart_value"),
        "batch_checkout",
        col("checkout_started").alias("live_checkout"),
    )
    return joined_df.withColumn(
        "differs",
        (col("batch_page_views") != col("live_page_views"))
        | (col("batch_checkout") != col("live_checkout"))
        | (F.abs(col("batch_cart_value") - col("live_cart_value")) > CART_TOLERANCE),
    )


def replay_differences(sessions_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return replayed sessions' live states, with ``matches_snapshot`` comparing each to its source snapshot."""
    matches_snapshot = (
        (col("session_page_views") == col("batch_page_views"))
        & (col("session_cart_value") == col("batch_cart_value"))
        & (col("checkout_started") == col("batch_checkout"))
    )
    return live_df.join(_get_batch_snapshots(sessions_df), "session_id").select(
        "session_id",
        "event_timestamp",
        *IN_SESSION_FEATURES,
        matches_snapshot.alias("matches_snapshot"),
    )
