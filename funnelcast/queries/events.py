"""Queries for the stored message log and session replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs import replay
from funnelcast.jobs.reports import quarantine_rejects
from funnelcast.monitoring import consistency, traffic
from funnelcast.plans import funnel
from funnelcast.plans.feature_views import SESSION_VIEW
from funnelcast.queries.inputs import (
    create_empty_workspace,
    read_staged_table,
    read_events,
    read_messages,
)
from funnelcast.schemas import MESSAGES, SESSIONS
from funnelcast.sources.scratch import checkpoint, new_scratch_path
from funnelcast.sources.tables import table_path
from funnelcast.sources.topics import FolderTopic
from funnelcast.streaming.consumer import ConsumerConfig
from funnelcast.streaming.sessions import track_sessions


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed events."""
    return read_events(spark, data_dir)


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons."""
    return quarantine_rejects(
        spark, table_path(data_dir, MESSAGES), new_scratch_path(spark, "quarantine")
    )


def session_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's funnel state after every event, including late arrivals, in event-time order."""
    history_df = funnel.funnel_history(
        checkpoint(read_events(spark, data_dir)), funnel.EVENT_TIME_ORDER
    )
    return history_df.select(*funnel.UPDATE_COLUMNS)


def session_state_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's final funnel state and outcome."""
    return funnel.final_states(checkpoint(read_events(spark, data_dir)))


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly event lateness and counts of out-of-order and duplicate events."""
    return traffic.event_lateness(read_messages(spark, data_dir))


def approx_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of sessions, shoppers and products per hour."""
    return traffic.active_entities(read_events(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent session, shopper, product and seller keys in the events."""
    return traffic.hot_keys(read_events(spark, data_dir))


def replay_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored session as funnel events."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    return replay.replay_sessions(spark, table_path(data_dir, SESSIONS), topic).events


def publish_one_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events and a score request for the most recent session."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    request_path = new_scratch_path(spark, "requests")
    return replay.publish_session(
        spark, table_path(data_dir, SESSIONS), topic, request_path=request_path
    ).events


def replay_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and consume all sessions, then check whether each streaming state matches its snapshot."""
    workspace = create_empty_workspace(spark)
    topic = FolderTopic(workspace.path("topic"))
    replay.replay_sessions(spark, table_path(data_dir, SESSIONS), topic)
    track_sessions(
        topic.stream(spark), ConsumerConfig(workspace.path("consumer")), workspace.store
    )
    return consistency.replay_differences(
        read_staged_table(spark, data_dir, SESSIONS), workspace.store.read(SESSION_VIEW)
    )
