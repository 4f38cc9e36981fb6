"""Queries that run each streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.plans.feature_views import SESSION_VIEW
from funnelcast.plans.funnel import STATE_COLUMNS
from funnelcast.queries.inputs import stream_messages
from funnelcast.schemas import DRIFT_BASELINE, REQUEST_LOG, STORE_REPLIES
from funnelcast.sources.online_store import OnlineStore
from funnelcast.sources.scratch import new_scratch_path
from funnelcast.sources.tables import stream_table, table_path
from funnelcast.streaming import expiry, outcomes, progress, sessions, visits, windows
from funnelcast.streaming.consumer import ConsumerConfig, read_appended


def _create_consumer_run(spark: SparkSession) -> tuple[ConsumerConfig, str]:
    """Return a consumer config with a new checkpoint location, and a new output path."""
    return ConsumerConfig(new_scratch_path(spark, "checkpoint")), new_scratch_path(
        spark, "output"
    )


def stream_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online session table after processing all streaming events."""
    config, output_path = _create_consumer_run(spark)
    store = OnlineStore(spark, output_path)
    sessions.track_sessions(stream_messages(spark, data_dir), config, store)
    return store.read(SESSION_VIEW).select(*STATE_COLUMNS)


def stream_session_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated session features after each streaming event, in arrival order."""
    config, output_path = _create_consumer_run(spark)
    sessions.track_sessions(
        stream_messages(spark, data_dir),
        config,
        outputs={output_path: sessions.change_log},
    )
    return read_appended(spark, output_path, sessions.SESSION_UPDATE_SCHEMA)


def stream_session_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of each session run. A run expires after six hours of inactivity."""
    return expiry.track_session_runs(
        stream_messages(spark, data_dir), *_create_consumer_run(spark)
    )


def stream_consumer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of pushed events and tracked sessions every 50 events and at the end of the stream."""
    return progress.track_progress(
        stream_messages(spark, data_dir), *_create_consumer_run(spark)
    )


def stream_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per product in hourly event-time windows."""
    return windows.count_product_events(
        stream_messages(spark, data_dir), *_create_consumer_run(spark)
    )


def stream_shopper_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each shopper's events into visits, splitting on inactivity gaps longer than 30 minutes."""
    return visits.track_visits(
        stream_messages(spark, data_dir), *_create_consumer_run(spark)
    )


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each served prediction with whether a purchase followed within six hours."""
    request_log = stream_table(spark, data_dir, REQUEST_LOG)
    messages = stream_messages(spark, data_dir)
    return outcomes.track_outcomes(request_log, messages, *_create_consumer_run(spark))


def stream_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts and latency totals by five-minute window and outcome."""
    return windows.count_requests(
        stream_table(spark, data_dir, REQUEST_LOG), *_create_consumer_run(spark)
    )


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served feature's hourly drift against the saved reference."""
    replies = stream_table(spark, data_dir, STORE_REPLIES)
    return windows.monitor_drift(
        replies, table_path(data_dir, DRIFT_BASELINE), *_create_consumer_run(spark)
    )
