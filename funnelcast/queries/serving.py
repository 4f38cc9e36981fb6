"""Queries for serving score requests."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.materialize import materialize
from funnelcast.jobs.score import score_requests
from funnelcast.jobs.train import split_and_fit
from funnelcast.jobs.warehouse import read_marts, refresh_marts, retrieve_training_set
from funnelcast.jobs.workspace import Workspace
from funnelcast.plans import marts, replies, serving
from funnelcast.plans.feature_views import PARENT_VIEWS, SESSION_VIEW
from funnelcast.plans.funnel import STATE_COLUMNS
from funnelcast.queries.inputs import (
    SALE_END,
    SALE_START,
    create_empty_workspace,
    stream_messages,
    read_staged_table,
    create_workspace_with_marts,
    create_workspace_with_raw_tables,
)
from funnelcast.schemas import SCORE_REQUESTS, SESSIONS, STORE_REPLIES
from funnelcast.session import run_in_parallel
from funnelcast.sources.online_store import OnlineStore
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.tables import read_parquet, read_table, stream_table, table_path
from funnelcast.streaming.consumer import ConsumerConfig, read_appended
from funnelcast.streaming.requests import serve_requests
from funnelcast.streaming.sessions import LIVE_SCORE_SCHEMA, score_live, track_sessions


def _populate_session_table(workspace: Workspace, data_dir: str) -> OnlineStore:
    """Backfill the online session table from batch snapshots, then upsert streaming updates."""
    spark, store = workspace.spark, workspace.store
    store.backfill(
        SESSION_VIEW,
        marts.session_features(read_staged_table(spark, data_dir, SESSIONS)),
    )
    track_sessions(
        stream_messages(spark, data_dir),
        ConsumerConfig(workspace.path("consumer")),
        store,
    )
    return store


def _populate_parent_tables(workspace: Workspace, end: datetime) -> None:
    tables = read_marts(workspace.warehouse)
    run_in_parallel(
        workspace.spark,
        *(
            partial(workspace.store.materialize, v, tables[v.mart], end)
            for v in PARENT_VIEWS
        ),
    )


def _build_online_store(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> OnlineStore:
    workspace = create_workspace_with_raw_tables(spark, data_dir)

    def refresh_and_materialize() -> None:
        refresh_marts(workspace.warehouse)
        _populate_parent_tables(workspace, as_of)

    run_in_parallel(
        spark,
        refresh_and_materialize,
        lambda: _populate_session_table(workspace, data_dir),
    )
    return workspace.store


def _save_model(workspace: Workspace) -> None:
    training_result = split_and_fit(
        checkpoint(retrieve_training_set(workspace.warehouse))
    )
    training_result.model.save(workspace.spark, workspace.model_folder)


def online_session_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online session table after batch backfill and streaming updates, with each row's ``origin``."""
    return (
        _populate_session_table(create_empty_workspace(spark), data_dir)
        .read(SESSION_VIEW)
        .select(*STATE_COLUMNS, "origin")
    )


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's entity IDs from its session and list any that are still missing."""
    store = _populate_session_table(create_empty_workspace(spark), data_dir)
    return serving.resolve_entities(
        read_table(spark, data_dir, SCORE_REQUESTS), store.look_up
    )


def online_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime = SALE_END
) -> DataFrame:
    """Look up the nine current features for each request whose IDs can be resolved."""
    store = _build_online_store(spark, data_dir, as_of)
    return serving.online_features(
        read_table(spark, data_dir, SCORE_REQUESTS), store.look_up
    )


def score_inputs(
    spark: SparkSession, data_dir: str, as_of: datetime = SALE_END
) -> DataFrame:
    """Build each request's model input from its feature map, or from an online lookup if it has none."""
    store = _build_online_store(spark, data_dir, as_of)
    inputs_df = serving.model_inputs(
        read_table(spark, data_dir, SCORE_REQUESTS), store.look_up
    )
    return inputs_df.select(*serving.INPUT_COLUMNS)


def score_request_batch(
    spark: SparkSession, data_dir: str, as_of: datetime = SALE_END
) -> DataFrame:
    """Train and save a model, populate the online store, and batch-score all requests."""
    workspace = create_workspace_with_marts(spark, data_dir)
    run_in_parallel(
        spark,
        lambda: _save_model(workspace),
        lambda: _populate_parent_tables(workspace, as_of),
        lambda: _populate_session_table(workspace, data_dir),
    )
    request_path = table_path(data_dir, SCORE_REQUESTS)
    return score_requests(
        spark,
        request_path,
        workspace.model_folder,
        workspace.store,
        workspace.path("scores"),
    )


def stream_live_scoring(
    spark: SparkSession, data_dir: str, as_of: datetime = SALE_START
) -> DataFrame:
    """Train and save a model, populate the online store as of a time before the stream, and score each event."""
    workspace = create_workspace_with_marts(spark, data_dir)
    run_in_parallel(
        spark,
        lambda: _save_model(workspace),
        lambda: _populate_parent_tables(workspace, as_of),
    )
    config = ConsumerConfig(workspace.path("consumer"))
    output_path = workspace.path("live_scores")
    score_live(
        stream_messages(spark, data_dir),
        config,
        workspace.model_folder,
        workspace.store,
        output_path,
    )
    return read_appended(spark, output_path, LIVE_SCORE_SCHEMA)


def stream_request_scoring(
    spark: SparkSession, data_dir: str, as_of: datetime = SALE_START
) -> DataFrame:
    """Train and save a model, populate the online store, and score requests using streaming state at request time."""
    workspace = create_workspace_with_marts(spark, data_dir)
    run_in_parallel(
        spark,
        lambda: _save_model(workspace),
        lambda: materialize(workspace.warehouse, workspace.store, as_of),
    )
    streams = stream_table(spark, data_dir, SCORE_REQUESTS), stream_messages(
        spark, data_dir
    )
    config = ConsumerConfig(workspace.path("consumer"))
    output_path = workspace.path("served")
    return serve_requests(
        *streams, config, workspace.model_folder, workspace.store, output_path
    ).drop("missing")


def reply_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful feature store responses into a DataFrame of the nine numeric features."""
    return replies.reply_features(
        read_parquet(spark, table_path(data_dir, STORE_REPLIES), "Store replies")
    )


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feature store response by outcome."""
    return replies.classify_replies(read_table(spark, data_dir, STORE_REPLIES))
