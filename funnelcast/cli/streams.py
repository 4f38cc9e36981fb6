"""CLI commands for the streaming jobs. Each processes the available data and exits, unless ``--follow`` is set."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame

from funnelcast.cli import options as shared
from funnelcast.cli.options import (
    CommandRegistry,
    Summaries,
    option,
    resolve_store,
    resolve_topic,
)
from funnelcast.jobs.workspace import Workspace
from funnelcast.schemas import REQUEST_LOG, SCHEMAS, SCORE_REQUESTS, STORE_REPLIES
from funnelcast.sources.tables import stream_parquet
from funnelcast.streaming import expiry, outcomes, progress, sessions, visits, windows
from funnelcast.streaming.consumer import MESSAGES_PER_STEP, ConsumerConfig
from funnelcast.streaming.requests import serve_requests
from funnelcast.streaming.runner import StreamConfig

commands = CommandRegistry()

STREAM_OPTIONS = (
    option(
        "--checkpoint", help="folder for position and state (default: in the workspace)"
    ),
    option("--follow", action="store_true", help="keep waiting for new data"),
    option(
        "--files-per-batch",
        type=int,
        help="most files of a folder source in one micro-batch",
    ),
)
CONSUMER_OPTIONS = (
    *STREAM_OPTIONS,
    *shared.TOPIC_OPTIONS,
    option(
        "--quarantine",
        help="table of rejected messages (default: beside the checkpoint)",
    ),
    option("--strict", action="store_true", help="fail on a rejected message"),
    option(
        "--max-events",
        type=int,
        default=0,
        help="stop after this many events; 0 means never",
    ),
    option(
        "--step-messages",
        type=int,
        default=MESSAGES_PER_STEP,
        help="commit a backlog in steps of this many messages",
    ),
)
MAX_DELAY_OPTION = option(
    "--max-delay",
    type=shared.seconds,
    help="seconds after which a window closes (default: never)",
)


def _build_stream_config(workspace: Workspace, args: Namespace) -> StreamConfig:
    return StreamConfig(
        args.checkpoint or workspace.path("checkpoints", args.command), args.follow
    )


def _build_consumer_config(workspace: Workspace, args: Namespace) -> ConsumerConfig:
    checkpoint_dir = _build_stream_config(workspace, args).checkpoint
    return ConsumerConfig(
        checkpoint_dir,
        args.follow,
        args.quarantine,
        args.strict,
        args.max_events,
        args.step_messages,
    )


def _read_message_stream(workspace: Workspace, args: Namespace) -> DataFrame:
    return resolve_topic(workspace, args, args.files_per_batch).stream(workspace.spark)


def _read_request_log_stream(workspace: Workspace, args: Namespace) -> DataFrame:
    return stream_parquet(
        workspace.spark, args.log, SCHEMAS[REQUEST_LOG], args.files_per_batch
    )


@commands(
    *CONSUMER_OPTIONS,
    shared.STORE_OPTION,
    option("--change-log", help="also append the state after every event here"),
)
def consume(workspace: Workspace, args: Namespace) -> Summaries:
    """Maintain each session's funnel state in the online store."""
    outputs = {args.change_log: sessions.change_log} if args.change_log else None
    messages = _read_message_stream(workspace, args)
    config = _build_consumer_config(workspace, args)
    yield asdict(
        sessions.track_sessions(
            messages, config, resolve_store(workspace, args), outputs
        )
    )


@commands(
    *CONSUMER_OPTIONS,
    shared.OUTPUT_OPTION,
    shared.MODEL_OPTION,
    shared.STORE_OPTION,
    shared.SCORE_THRESHOLD_OPTION,
)
def score_live(workspace: Workspace, args: Namespace) -> Summaries:
    """Maintain each session's funnel state and score the session after every event."""
    messages = _read_message_stream(workspace, args)
    config = _build_consumer_config(workspace, args)
    model_dir = args.model or workspace.model_folder
    yield asdict(
        sessions.score_live(
            messages,
            config,
            model_dir,
            resolve_store(workspace, args),
            args.output,
            args.threshold,
        )
    )


@commands(
    *CONSUMER_OPTIONS,
    shared.REQUESTS_OPTION,
    shared.OUTPUT_OPTION,
    shared.MODEL_OPTION,
    shared.STORE_OPTION,
    shared.SCORE_THRESHOLD_OPTION,
)
def serve(workspace: Workspace, args: Namespace) -> Summaries:
    """Maintain each session's funnel state and score each request using the state as of the request time."""
    requests_path = args.requests or workspace.score_requests
    model_dir = args.model or workspace.model_folder
    requests = stream_parquet(
        workspace.spark, requests_path, SCHEMAS[SCORE_REQUESTS], args.files_per_batch
    )
    messages = _read_message_stream(workspace, args)
    config = _build_consumer_config(workspace, args)
    store = resolve_store(workspace, args)
    yield {
        "n_requests": serve_requests(
            requests, messages, config, model_dir, store, args.output, args.threshold
        ).count()
    }


@commands(*CONSUMER_OPTIONS, shared.OUTPUT_OPTION)
def track_runs(workspace: Workspace, args: Namespace) -> Summaries:
    """Maintain session state that expires after six hours of inactivity."""
    yield {
        "n_runs": expiry.track_session_runs(
            _read_message_stream(workspace, args),
            _build_consumer_config(workspace, args),
            args.output,
        ).count()
    }


@commands(*CONSUMER_OPTIONS, shared.OUTPUT_OPTION)
def track_progress(workspace: Workspace, args: Namespace) -> Summaries:
    """Report event and session counts every 50 events."""
    reports = progress.track_progress(
        _read_message_stream(workspace, args),
        _build_consumer_config(workspace, args),
        args.output,
    )
    yield {"n_reports": reports.count()}


@commands(*STREAM_OPTIONS, *shared.TOPIC_OPTIONS, shared.OUTPUT_OPTION)
def track_visits(workspace: Workspace, args: Namespace) -> Summaries:
    """Sessionize each shopper's events into visits."""
    yield {
        "n_visits": visits.track_visits(
            _read_message_stream(workspace, args),
            _build_stream_config(workspace, args),
            args.output,
        ).count()
    }


@commands(
    *STREAM_OPTIONS,
    *shared.TOPIC_OPTIONS,
    shared.REQUEST_LOG_OPTION,
    shared.OUTPUT_OPTION,
)
def track_outcomes(workspace: Workspace, args: Namespace) -> Summaries:
    """Match served predictions with later purchases."""
    request_log = _read_request_log_stream(workspace, args)
    messages = _read_message_stream(workspace, args)
    yield {
        "n_calls": outcomes.track_outcomes(
            request_log, messages, _build_stream_config(workspace, args), args.output
        ).count()
    }


@commands(
    *STREAM_OPTIONS, *shared.TOPIC_OPTIONS, shared.OUTPUT_OPTION, MAX_DELAY_OPTION
)
def count_events(workspace: Workspace, args: Namespace) -> Summaries:
    """Count each product's events per hour."""
    hourly_counts = windows.count_product_events(
        _read_message_stream(workspace, args),
        _build_stream_config(workspace, args),
        args.output,
        args.max_delay,
    )
    yield {"n_rows": hourly_counts.count()}


@commands(
    *STREAM_OPTIONS, shared.REQUEST_LOG_OPTION, shared.OUTPUT_OPTION, MAX_DELAY_OPTION
)
def count_requests(workspace: Workspace, args: Namespace) -> Summaries:
    """Count scoring service requests in five-minute windows."""
    counts = windows.count_requests(
        _read_request_log_stream(workspace, args),
        _build_stream_config(workspace, args),
        args.output,
        args.max_delay,
    )
    yield {"n_rows": counts.count()}


@commands(
    *STREAM_OPTIONS,
    option("--replies", required=True, help="Parquet store replies"),
    shared.REFERENCE_OPTION,
    shared.OUTPUT_OPTION,
    MAX_DELAY_OPTION,
)
def watch_drift(workspace: Workspace, args: Namespace) -> Summaries:
    """Compute hourly drift scores for the served features."""
    store_responses = stream_parquet(
        workspace.spark, args.replies, SCHEMAS[STORE_REPLIES], args.files_per_batch
    )
    reference_path = args.reference or workspace.drift_reference
    config = _build_stream_config(workspace, args)
    yield {
        "n_rows": windows.monitor_drift(
            store_responses, reference_path, config, args.output, args.max_delay
        ).count()
    }
