"""Queries for the staging views, feature marts and their data quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.session_file import build_session_profile
from funnelcast.jobs.warehouse import profile_warehouse_models
from funnelcast.plans import marts, orders, reviews, sessions, staging
from funnelcast.queries.inputs import (
    read_staged_tables,
    create_empty_workspace,
    read_staged_table,
    create_workspace_with_marts,
)
from funnelcast.schemas import CUSTOMERS, LABEL, ORDER_ITEMS, ORDERS, REVIEWS, SESSIONS
from funnelcast.sources import files
from funnelcast.sources.exports import normalize_raw_types
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.tables import read_table


def refresh_feature_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five staging views and four marts, and return a profile of each."""
    return profile_warehouse_models(
        create_workspace_with_marts(spark, data_dir).warehouse
    )


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a parsed purchase timestamp, dropping rows where it is null."""
    return read_staged_table(spark, data_dir, ORDERS)


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a parsed creation timestamp, dropping rows where it is null."""
    return read_staged_table(spark, data_dir, REVIEWS)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with missing prices as null and the freight column dropped."""
    return read_staged_table(spark, data_dir, ORDER_ITEMS)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from per-order customer ID to unique customer ID."""
    return read_staged_table(spark, data_dir, CUSTOMERS)


def stg_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled session snapshots, with missing values as null."""
    return read_staged_table(spark, data_dir, SESSIONS)


def unparsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable order and review timestamps that would fail a strict build."""
    return staging.unparsed_times(
        {table: read_table(spark, data_dir, table) for table in (ORDERS, REVIEWS)}
    )


def order_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders excluded from the user mart, with the reason for each."""
    raw_orders = normalize_raw_types(read_table(spark, data_dir, ORDERS))
    return orders.find_excluded_orders(
        raw_orders, *read_staged_tables(spark, data_dir, ORDER_ITEMS, CUSTOMERS)
    )


def seller_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's reviews with a sequence number."""
    history_df = reviews.review_history(
        *read_staged_tables(spark, data_dir, ORDER_ITEMS, REVIEWS)
    )
    return history_df.select(
        "seller_id",
        "review_no",
        "event_timestamp",
        "review_id",
        "order_id",
        "review_score",
    )


def seller_expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's running mean score, including the current review."""
    history_df = reviews.review_history(
        *read_staged_tables(spark, data_dir, ORDER_ITEMS, REVIEWS)
    )
    return history_df.select(
        "seller_id", "review_no", "event_timestamp", "n_scores", "running_mean_score"
    )


def seller_score_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's point-in-time score strictly before each of their orders."""
    return reviews.seller_scores_at_order(
        *read_staged_tables(spark, data_dir, ORDERS, ORDER_ITEMS, REVIEWS)
    )


def fct_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user mart: count and mean value of prior orders as of each purchase."""
    return marts.user_features(
        *read_staged_tables(spark, data_dir, ORDERS, ORDER_ITEMS, CUSTOMERS)
    )


def fct_seller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller mart: mean of prior scores as of each review."""
    return marts.seller_features(
        *read_staged_tables(spark, data_dir, ORDER_ITEMS, REVIEWS)
    )


def fct_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart: trailing seven-day session count and conversion rate as of each session."""
    return marts.product_features(read_staged_table(spark, data_dir, SESSIONS))


def fct_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session mart, which contains every in-session snapshot."""
    return marts.session_features(read_staged_table(spark, data_dir, SESSIONS))


def session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session and conversion counts."""
    counts_df = checkpoint(
        sessions.conversion_profile(
            sessions.last_snapshots(
                read_staged_table(spark, data_dir, SESSIONS), [LABEL]
            )
        )
    )
    files.write_json(
        spark,
        create_empty_workspace(spark).path("profile.json"),
        build_session_profile(counts_df, SESSIONS),
    )
    return counts_df


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and conversion rate by month and funnel stage."""
    return sessions.funnel_conversion(read_staged_table(spark, data_dir, SESSIONS))
