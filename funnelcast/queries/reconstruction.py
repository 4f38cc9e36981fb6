"""Queries for each step of reconstructing labelled sessions from orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.plans import orders, reconstruction
from funnelcast.queries.inputs import read_staged_tables, read_staged_table
from funnelcast.schemas import IN_SESSION_FEATURES, LABEL, ORDER_ITEMS, ORDER_TABLES
from funnelcast.sources.scratch import checkpoint


def order_items_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total value, first product and first seller."""
    return orders.aggregate_order_items(read_staged_table(spark, data_dir, ORDER_ITEMS))


def order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchased order with point-in-time shopper and seller history."""
    return orders.order_grain(*read_staged_tables(spark, data_dir, *ORDER_TABLES))


def order_grain_trimmed(
    spark: SparkSession, data_dir: str, max_orders: int = 2_000
) -> DataFrame:
    """Return the latest ``max_orders`` orders, with shopper history computed from those orders only."""
    return orders.order_grain(
        *read_staged_tables(spark, data_dir, *ORDER_TABLES), max_orders
    )


def converting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one positively labelled session per purchased order."""
    return reconstruction.converting_sessions(order_grain(spark, data_dir)).drop(
        "order_value"
    )


def weighted_order_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of times each order is sampled to generate an abandoned session."""
    resampled_df = reconstruction.resample_orders(
        checkpoint(order_grain(spark, data_dir))
    )
    return resampled_df.select("order_id", "weight", "expected_copies", "copies")


def abandoned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate negatively labelled sessions, timestamped hours before the orders they were sampled from."""
    return reconstruction.abandoned_sessions(
        checkpoint(order_grain(spark, data_dir))
    ).drop("order_value")


def funnel_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled funnel stage and in-session features for each reconstructed session."""
    sessions = reconstruction.reconstructed_sessions(order_grain(spark, data_dir))
    return sessions.select(
        "session_id", "order_id", LABEL, "stage", *IN_SESSION_FEATURES
    )
