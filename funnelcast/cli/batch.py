"""CLI commands for the batch jobs."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, count, count_if

from funnelcast.cli import options as shared
from funnelcast.cli.options import (
    CommandRegistry,
    Summaries,
    option,
    resolve_session_config,
    resolve_store,
    resolve_topic,
)
from funnelcast.errors import InvalidInput
from funnelcast.jobs import drift as drift_job
from funnelcast.jobs import materialize as materialize_job
from funnelcast.jobs import rebuild as rebuild_job
from funnelcast.jobs import reports, warehouse
from funnelcast.jobs import train as train_job
from funnelcast.jobs.daily import DailyOptions, run_daily_retrain
from funnelcast.jobs.replay import publish_session, replay_sessions
from funnelcast.jobs.score import score_requests
from funnelcast.jobs.session_file import (
    build_session_file,
    load_or_build_sessions,
    profile_path,
)
from funnelcast.jobs.workspace import Workspace
from funnelcast.model.boosting import BoostingSettings
from funnelcast.model.gate import MIN_ROC_AUC, require_passed
from funnelcast.model.split import TEST_FRACTION
from funnelcast.monitoring.drift import DRIFT_SHARE
from funnelcast.monitoring.drift_methods import DEFAULT_METHOD, METHODS
from funnelcast.monitoring.service import REFRESH_STEP
from funnelcast.queries.catalog import discover_queries
from funnelcast.sources import files
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.tables import overwrite_parquet
from funnelcast.sources.versioned import VersionedTable

commands = CommandRegistry()

END_OPTION = option(
    "--end", type=shared.utc_time, help="end time, ISO 8601, UTC unless it has a zone"
)
MIN_ROC_AUC_OPTION = option(
    "--min-roc-auc", type=float, default=MIN_ROC_AUC, help="the promotion gate"
)
TRAINING_OPTIONS = (
    option("--test-fraction", type=float, default=TEST_FRACTION),
    option(
        "--skip-importance",
        action="store_true",
        help="do not measure feature importance",
    ),
    option(
        "--skip-run-record",
        action="store_true",
        help="do not append to the history of runs",
    ),
)
DRIFT_OPTIONS = (
    option("--method", choices=METHODS, default=DEFAULT_METHOD),
    option(
        "--drift-share",
        type=float,
        default=DRIFT_SHARE,
        help="share of features that makes dataset drift",
    ),
    option(
        "--fail-on-drift",
        type=shared.truthy,
        nargs="?",
        const=True,
        default=False,
        metavar="1|true|yes",
    ),
)


def _build_training_options(args: Namespace) -> train_job.TrainingOptions:
    boosting = BoostingSettings(seed=args.seed)
    return train_job.TrainingOptions(
        boosting, args.test_fraction, not args.skip_importance, not args.skip_run_record
    )


@commands(*shared.SESSION_BUILD_OPTIONS, shared.SESSIONS_OPTION)
def build_sessions(workspace: Workspace, args: Namespace) -> Summaries:
    """Build the labelled session file from the order exports."""
    yield build_session_file(
        workspace.spark,
        resolve_session_config(args, required=True),
        args.sessions or workspace.session_file,
    )


@commands(*shared.SESSION_BUILD_OPTIONS, shared.SESSIONS_OPTION, shared.REBUILD_OPTION)
def load_raw(workspace: Workspace, args: Namespace) -> Summaries:
    """Load the exports and the session file into the warehouse's raw tables."""
    config = resolve_session_config(args, required=True)
    sessions_path = args.sessions or workspace.session_file
    yield {
        "tables": warehouse.load_raw_tables(
            workspace.warehouse, config, sessions_path, rebuild=args.rebuild_sessions
        )
    }


@commands()
def refresh_marts(workspace: Workspace, args: Namespace) -> Summaries:
    """Refresh the staging views and rebuild the feature marts."""
    yield {"marts": warehouse.refresh_marts(workspace.warehouse)}


@commands(shared.STORE_OPTION, END_OPTION)
def materialize(workspace: Workspace, args: Namespace) -> Summaries:
    """Register the feature views and materialize them to the online store up to an end time (default: now)."""
    end = args.end or datetime.now(UTC)
    views_updated = materialize_job.materialize(
        workspace.warehouse, resolve_store(workspace, args), end
    )
    yield {"end": end, "views_updated": views_updated}


@commands(shared.OUTPUT_OPTION, shared.MAX_SESSIONS_OPTION)
def training_set(workspace: Workspace, args: Namespace) -> Summaries:
    """Write every session with its point-in-time features."""
    warehouse.export_training_set(workspace.warehouse, args.output, args.max_sessions)
    yield files.read_json(workspace.spark, profile_path(args.output))


@commands(
    option(
        "--from-file",
        action="store_true",
        help="train on the session file instead of the warehouse",
    ),
    *TRAINING_OPTIONS,
    *shared.SESSION_BUILD_OPTIONS,
    shared.SESSIONS_OPTION,
    shared.REBUILD_OPTION,
    shared.MAX_SESSIONS_OPTION,
    shared.MODEL_OPTION,
)
def train(workspace: Workspace, args: Namespace) -> Summaries:
    """Train the conversion model and save it with its metrics, feature importance and drift reference."""
    spark = workspace.spark
    model_dir = args.model or workspace.model_folder
    options = _build_training_options(args)
    if args.from_file:
        sessions_path = args.sessions or workspace.session_file
        train_job.train_from_file(
            spark,
            sessions_path,
            model_dir,
            options,
            resolve_session_config(args),
            rebuild=args.rebuild_sessions,
        )
    else:
        train_job.train_from_warehouse(
            workspace.warehouse, model_dir, options, args.max_sessions
        )
    yield {
        **train_job.read_metrics(spark, model_dir),
        "top_features": train_job.top_features(spark, model_dir),
    }


@commands(shared.MODEL_OPTION, MIN_ROC_AUC_OPTION)
def gate(workspace: Workspace, args: Namespace) -> Summaries:
    """Fail unless the saved model passes the promotion gate."""
    metrics = train_job.read_metrics(
        workspace.spark, args.model or workspace.model_folder
    )
    summary = {
        name: metrics.get(name)
        for name in ("test_roc_auc", "test_pr_auc", "n_train", "n_test")
    }
    yield {**summary, "min_test_roc_auc": args.min_roc_auc}
    require_passed(summary["test_roc_auc"], args.min_roc_auc)


@commands(
    option(
        "--from-warehouse",
        action="store_true",
        help="check the warehouse's features, not the session file's",
    ),
    option(
        "--current", help="check this Parquet file of features or store replies instead"
    ),
    option(
        "--time-split",
        action="store_true",
        help="ignore the saved reference and split the sessions by time",
    ),
    option("--current-fraction", type=float, default=TEST_FRACTION),
    option(
        "--feature-threshold", type=float, help="replaces the method's own threshold"
    ),
    option("--report", help="JSON report (default: in the workspace)"),
    *DRIFT_OPTIONS,
    shared.REFERENCE_OPTION,
    shared.SESSIONS_OPTION,
    shared.MAX_SESSIONS_OPTION,
)
def drift(workspace: Workspace, args: Namespace) -> Summaries:
    """Check for feature drift against the saved reference, falling back to a time-based split if there is none."""
    config = drift_job.DriftCheckConfig(
        args.report or workspace.drift_report,
        args.method,
        args.feature_threshold,
        args.drift_share,
        args.current_fraction,
    )
    reference_path = args.reference or workspace.drift_reference
    session_reference_path = None if args.time_split else reference_path
    if args.current:
        report = drift_job.check_file_drift(
            workspace.spark, reference_path, args.current, config
        )
    elif args.from_warehouse:
        sessions = checkpoint(
            warehouse.retrieve_training_set(workspace.warehouse, args.max_sessions)
        )
        report = drift_job.check_session_drift(
            sessions, "warehouse", session_reference_path, config
        )
    else:
        sessions = load_or_build_sessions(
            workspace.spark, args.sessions or workspace.session_file
        )
        report = drift_job.check_session_drift(
            sessions, "session_file", session_reference_path, config
        )
    yield report.summary
    if args.fail_on_drift:
        drift_job.require_no_drift(report.summary)


@commands(
    *shared.TOPIC_OPTIONS,
    *shared.SESSION_BUILD_OPTIONS,
    shared.SESSIONS_OPTION,
    shared.MAX_SESSIONS_OPTION,
)
def replay(workspace: Workspace, args: Namespace) -> Summaries:
    """Publish stored sessions as funnel events."""
    sessions_path = args.sessions or workspace.session_file
    topic = resolve_topic(workspace, args)
    result = replay_sessions(
        workspace.spark,
        sessions_path,
        topic,
        args.max_sessions,
        resolve_session_config(args),
    )
    yield {"events_published": result.n_events}


@commands(
    option("--session-id", help="default: the newest session"),
    option(
        "--requests", help="score requests to append to (default: in the workspace)"
    ),
    option("--no-request", action="store_true", help="publish the events only"),
    *shared.TOPIC_OPTIONS,
    shared.SESSIONS_OPTION,
)
def publish(workspace: Workspace, args: Namespace) -> Summaries:
    """Publish the events and a score request for one session."""
    sessions_path = args.sessions or workspace.session_file
    topic = resolve_topic(workspace, args)
    requests_path = (
        None if args.no_request else args.requests or workspace.score_requests
    )
    yield {
        "events_published": publish_session(
            workspace.spark, sessions_path, topic, args.session_id, requests_path
        ).n_events
    }


@commands(
    shared.REQUESTS_OPTION,
    shared.OUTPUT_OPTION,
    shared.MODEL_OPTION,
    shared.STORE_OPTION,
    shared.SCORE_THRESHOLD_OPTION,
)
def score(workspace: Workspace, args: Namespace) -> Summaries:
    """Score a batch of requests."""
    requests_path = args.requests or workspace.score_requests
    model_dir = args.model or workspace.model_folder
    responses = score_requests(
        workspace.spark,
        requests_path,
        model_dir,
        resolve_store(workspace, args),
        args.output,
        args.threshold,
    )
    counts = responses.agg(
        count("*").alias("n_requests"),
        count_if(col("status") != "ok").alias("n_invalid"),
    )
    yield counts.first().asDict()


@commands(
    shared.REQUEST_LOG_OPTION,
    shared.OUTPUT_OPTION,
    option(
        "--step",
        type=shared.seconds,
        default=REFRESH_STEP,
        help="seconds between refreshes",
    ),
)
def dashboard(workspace: Workspace, args: Namespace) -> Summaries:
    """Write a time series of the scoring service's key metrics."""
    yield {
        "n_refreshes": reports.write_dashboard(
            workspace.spark, args.log, args.output, args.step
        ).count()
    }


@commands(
    option("--messages", required=True, help="Parquet message log"),
    option("--strict", action="store_true", help="fail if any message is rejected"),
    shared.OUTPUT_OPTION,
)
def quarantine(workspace: Workspace, args: Namespace) -> Summaries:
    """Write the stored messages that fail consumer validation, with their rejection reasons."""
    rejected_messages = reports.quarantine_rejects(
        workspace.spark, args.messages, args.output, strict=args.strict
    )
    yield dict(rejected_messages.groupBy("reason").count().collect())


@commands(
    shared.REQUEST_LOG_OPTION,
    shared.OUTPUT_OPTION,
    shared.SESSIONS_OPTION,
    MIN_ROC_AUC_OPTION,
    option("--enforce", action="store_true", help="fail unless the latest day passes"),
)
def gate_served(workspace: Workspace, args: Namespace) -> Summaries:
    """Apply the promotion gate to each day's served predictions."""
    sessions_path = args.sessions or workspace.session_file
    daily_results = reports.evaluate_served_model(
        workspace.spark,
        args.log,
        sessions_path,
        args.output,
        args.min_roc_auc,
        enforce=args.enforce,
    )
    yield dict(daily_results.groupBy("verdict").count().collect())


@commands(
    END_OPTION,
    MIN_ROC_AUC_OPTION,
    option("--seed", type=int, default=BoostingSettings.seed),
    option("--max-drift-sessions", type=int, help="default: as many as are trained on"),
    option(
        "--retry-delay",
        type=shared.seconds,
        default=timedelta(minutes=5),
        help="seconds before a second try",
    ),
    shared.MAX_SESSIONS_OPTION,
    *DRIFT_OPTIONS,
    *TRAINING_OPTIONS,
)
def daily(workspace: Workspace, args: Namespace) -> Summaries:
    """Refresh marts and store, check drift, retrain and apply the gate. The default end is the last midnight."""
    options = DailyOptions(
        training=_build_training_options(args),
        min_test_roc_auc=args.min_roc_auc,
        drift_method=args.method,
        drift_share=args.drift_share,
        fail_on_drift=args.fail_on_drift,
        max_train_sessions=args.max_sessions,
        max_drift_sessions=args.max_drift_sessions,
        retry_delay=args.retry_delay,
    )
    midnight = datetime.now(UTC).replace(hour=0, minute=0, second=0, microsecond=0)
    summary = run_daily_retrain(workspace, args.end or midnight, options)
    yield summary
    require_passed(summary["test_roc_auc"], args.min_roc_auc)


@commands(*shared.SESSION_BUILD_OPTIONS, *TRAINING_OPTIONS)
def rebuild(workspace: Workspace, args: Namespace) -> Summaries:
    """Run the pipeline from exports to trained model, rebuilding only stale stages."""
    yield rebuild_job.rebuild(
        workspace,
        resolve_session_config(args, required=True),
        _build_training_options(args),
    )


@commands(
    option(
        "--table",
        action="append",
        help="a table's folder (default: the warehouse and the online store)",
    )
)
def list_superseded(workspace: Workspace, args: Namespace) -> Summaries:
    """List the directories referenced only by old table versions. Nothing is deleted."""
    tables = (
        VersionedTable(workspace.spark, path)
        for path in args.table or workspace.table_paths()
    )
    yield {
        "superseded": [
            folder for table in tables for folder in table.superseded_folders()
        ]
    }


@commands(
    option(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    ),
    option("--data-dir", required=True, help="folder of the standard Parquet tables"),
    option(
        "--as-of",
        type=shared.utc_time,
        help="for queries that fill the online store, the time to fill it up to",
    ),
    shared.OUTPUT_OPTION,
)
def query(workspace: Workspace, args: Namespace) -> Summaries:
    """Run a predefined query and write its result as Parquet."""
    query_fn = discover_queries()[args.name]
    kwargs = {"as_of": args.as_of} if args.as_of else {}
    if kwargs and "as_of" not in inspect.signature(query_fn).parameters:
        raise InvalidInput(f"{args.name} does not take --as-of")
    yield {
        "n_rows": overwrite_parquet(
            query_fn(workspace.spark, args.data_dir, **kwargs), args.output
        ).count()
    }
