"""Queries for point-in-time feature retrieval and online store materialization."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelcast.jobs.materialize import materialize, read_online_tables
from funnelcast.jobs.warehouse import export_training_set, read_marts
from funnelcast.monitoring import consistency
from funnelcast.operators import running as R
from funnelcast.plans import retrieval, sessions
from funnelcast.queries.inputs import (
    SALE_END,
    read_staged_tables,
    read_staged_table,
    read_events,
    create_workspace_with_marts,
)
from funnelcast.schemas import ORDER_ITEMS, REVIEWS, SCORE_REQUESTS, SESSIONS
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.tables import read_table


def entity_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys, timestamp and label from each session's latest snapshot."""
    return sessions.entity_spine(read_staged_table(spark, data_dir, SESSIONS))


def entity_spine_latest_n(
    spark: SparkSession, data_dir: str, max_sessions: int = 4_000
) -> DataFrame:
    """Return the entity spine for the latest ``max_sessions`` sessions, with row numbers in chronological order."""
    spine_df = checkpoint(
        sessions.entity_spine(
            read_staged_table(spark, data_dir, SESSIONS), max_sessions
        )
    )
    numbered_df = R.running(
        spine_df, [], ["event_timestamp", "session_id"], row_no=R.count()
    )
    return numbered_df.withColumn("row_no", col("row_no").cast("int"))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled session with its nine point-in-time features."""
    workspace = create_workspace_with_marts(spark, data_dir)
    return export_training_set(
        workspace.warehouse, workspace.path("training_set.parquet")
    )


def pit_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the nine features as of each request's timestamp, along with the timestamp of each matched row."""
    marts = read_marts(create_workspace_with_marts(spark, data_dir).warehouse)
    return retrieval.request_features(
        read_table(spark, data_dir, SCORE_REQUESTS), marts
    )


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with fresh, expired or missing feature rows per day and feature view."""
    marts = read_marts(create_workspace_with_marts(spark, data_dir).warehouse)
    return consistency.feature_freshness(
        read_table(spark, data_dir, SCORE_REQUESTS), marts
    )


def seller_score_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's seller score between the file-based and warehouse pipelines."""
    return consistency.seller_score_skew(
        *read_staged_tables(spark, data_dir, SESSIONS, ORDER_ITEMS, REVIEWS)
    )


def live_batch_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's batch snapshot with its streaming state at the same timestamp."""
    return consistency.live_batch_skew(
        read_staged_table(spark, data_dir, SESSIONS), read_events(spark, data_dir)
    )


def materialize_online_store(
    spark: SparkSession, data_dir: str, as_of: datetime = SALE_END
) -> DataFrame:
    """Materialize features into an empty online store in a single run and return its contents."""
    workspace = create_workspace_with_marts(spark, data_dir)
    materialize(workspace.warehouse, workspace.store, as_of)
    return read_online_tables(workspace.store).drop("run_end")


def materialize_incremental(
    spark: SparkSession, data_dir: str, as_of: datetime = SALE_END, days: int = 3
) -> DataFrame:
    """Run ``days`` daily incremental materializations ending at ``as_of`` and return the online store contents."""
    workspace = create_workspace_with_marts(spark, data_dir)
    for days_before in reversed(range(days)):
        materialize(
            workspace.warehouse, workspace.store, as_of - timedelta(days=days_before)
        )
    return read_online_tables(workspace.store)
