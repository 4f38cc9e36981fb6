"""Latest snapshots, conversion statistics and funnel metrics for labelled sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from funnelcast.errors import MissingInputError
from funnelcast.functions.times import utc_month
from funnelcast.operators.ranks import last_per_key, get_last_n_rows
from funnelcast.schemas import IDS, LABEL, PARENT_IDS, validate_required_columns

SESSION_ORDER = ("session_ts", "session_id")


def with_session_time(df: DataFrame) -> DataFrame:
    """Rename ``event_timestamp`` (used by feature retrieval) to ``session_ts`` unless that column already exists."""
    return (
        df
        if "session_ts" in df.columns
        else df.withColumnRenamed("event_timestamp", "session_ts")
    )


def last_snapshots(
    sessions: DataFrame, columns: Sequence[str], max_sessions: int | None = None
) -> DataFrame:
    """Return the ID, timestamp and ``columns`` of each session's latest snapshot.

    ``max_sessions`` optionally limits the result to the most recent sessions.
    """
    required_cols = ["session_id", "session_ts", *columns]
    snapshots_df = validate_required_columns(
        sessions, required_cols, "the sessions"
    ).select(*required_cols)
    latest_df = last_per_key(snapshots_df, ["session_id"], ["session_ts"])
    return (
        get_last_n_rows(latest_df, SESSION_ORDER, max_sessions)
        if max_sessions
        else latest_df
    )


def entity_spine(sessions: DataFrame, max_sessions: int | None = None) -> DataFrame:
    """Build the entity spine for feature retrieval: one row per session with its keys, timestamp and label."""
    latest_df = last_snapshots(sessions, [*PARENT_IDS, LABEL], max_sessions)
    return latest_df.select(*IDS, col("session_ts").alias("event_timestamp"), LABEL)


def get_session_snapshot(
    sessions: DataFrame, session_id: str | None = None
) -> DataFrame:
    """Return the latest snapshot for ``session_id``, defaulting to the most recent session."""
    if session_id is not None:
        sessions = sessions.filter(col("session_id") == session_id)
        if sessions.isEmpty():
            raise MissingInputError(f"Session not found: {session_id!r}")
    return get_last_n_rows(sessions, SESSION_ORDER, 1)


def _conversion_counts() -> list[Column]:
    n_sessions = count("*")
    n_converters = count_if(col(LABEL) == 1)
    return [
        n_sessions.alias("n_sessions"),
        n_converters.alias("n_converters"),
        try_divide(n_converters, n_sessions).alias("conversion_rate"),
    ]


def conversion_profile(labelled_sessions: DataFrame) -> DataFrame:
    """Return a single row with the session count, conversion count and rate. Expects one input row per session."""
    return labelled_sessions.agg(*_conversion_counts())


def funnel_conversion(sessions: DataFrame) -> DataFrame:
    """Compute session counts and conversion rates by month and final funnel stage."""
    stage = (
        when(col("checkout_started") == 1, "checkout")
        .when(col("session_cart_value") > 0, "cart")
        .otherwise("browse")
    )
    stage_counts_df = (
        last_snapshots(sessions, ["checkout_started", "session_cart_value", LABEL])
        .groupBy(utc_month("session_ts").alias("month_start"), stage.alias("stage"))
        .agg(*_conversion_counts())
    )
    monthly_total = F.sum("n_sessions").over(Window.partitionBy("month_start"))
    return stage_counts_df.withColumn("stage_share", col("n_sessions") / monthly_total)
