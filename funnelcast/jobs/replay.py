"""Replay stored sessions to a topic as live events."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, xxhash64

from funnelcast.jobs.session_file import SessionRecipe, load_or_build_sessions
from funnelcast.plans.replay import session_events
from funnelcast.plans.sessions import get_session_snapshot, with_session_time
from funnelcast.schemas import IDS, SCHEMAS, SCORE_REQUESTS
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.tables import read_parquet
from funnelcast.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Published:
    events: DataFrame
    n_events: int


def _publish(events: DataFrame, topic: Topic) -> Published:
    topic.publish(events)
    published = Published(events.drop("position"), events.count())
    log.info("Published %d events", published.n_events)
    return published


def replay_sessions(
    spark: SparkSession,
    session_path: str,
    topic: Topic,
    max_sessions: int | None = None,
    config: SessionRecipe | None = None,
) -> Published:
    """Publish events for all sessions or the latest ``max_sessions``. A missing file is built using ``config``."""
    return _publish(
        session_events(
            load_or_build_sessions(spark, session_path, config), max_sessions
        ),
        topic,
    )


def publish_session(
    spark: SparkSession,
    session_path: str,
    topic: Topic,
    session_id: str | None = None,
    request_path: str | None = None,
) -> Published:
    """Publish one session (the latest by default) and append a score request to ``request_path``, if given."""
    session = checkpoint(
        get_session_snapshot(
            with_session_time(read_parquet(spark, session_path, "Session file")),
            session_id,
        )
    )
    published = _publish(session_events(session), topic)
    if request_path:
        session.select(
            xxhash64("session_id", current_timestamp()).alias("request_id"),
            current_timestamp().alias("requested_at"),
            *IDS,
            lit(None)
            .cast(SCHEMAS[SCORE_REQUESTS]["features"].dataType)
            .alias("features"),
        ).write.mode("append").parquet(str(request_path))
    return published
