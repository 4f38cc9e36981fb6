"""Test jobs end to end, mostly through the CLI, on a shared deployment built from CSV exports."""

import csv
import json
import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from funnelcast.cli import build_parser, main
from funnelcast.jobs import daily, rebuild, train
from funnelcast.jobs.session_file import SessionRecipe, profile_path
from funnelcast.jobs.stages import StageRunner
from funnelcast.jobs.warehouse import profile_raw_tables
from funnelcast.jobs.workspace import Workspace
from funnelcast.model.boosting import BoostingSettings
from funnelcast.model.classifier import PROBABILITY_COLUMN, ConversionModel
from funnelcast.plans.feature_views import SESSION_VIEW
from funnelcast.schemas import (
    FEATURE_ROWS,
    FEATURES,
    MESSAGES,
    ORDER_TABLES,
    REVIEWS,
    SCHEMAS,
    SCORE_REQUESTS,
)
from funnelcast.session import run_in_parallel
from funnelcast.sources.exports import Exports
from funnelcast.sources.tables import table_path
from funnelcast.sources.warehouse import RAW
from tests.support import (
    SimulatedCrash,
    assert_tables_equal,
    at,
    crashing,
    collect_records,
    write_table,
)

FAST_TRAINING_OPTIONS = train.TrainingOptions(
    BoostingSettings(max_depth=2, max_trees=2), measure_importance=False
)


@pytest.fixture(scope="module")
def recipe(awkward_data, tmp_path_factory):
    exports = Exports(str(tmp_path_factory.mktemp("exports")))
    for table in ORDER_TABLES:
        pyarrow.csv.write_csv(
            pq.read_table(table_path(awkward_data, table)), exports.paths[table]
        )
    return SessionRecipe(exports)


@pytest.fixture(scope="module")
def deployment(spark, recipe, tmp_path_factory):
    workspace = Workspace(
        spark, str(tmp_path_factory.mktemp("deployment")), "deployment_"
    )
    assert (
        len(rebuild.rebuild(workspace, recipe, FAST_TRAINING_OPTIONS)["stages_run"])
        == 5
    )
    return workspace


@pytest.fixture
def command(spark, capsys):
    """Provide a CLI runner that returns the parsed JSON summary, or stderr if the command is expected to fail."""

    def run(workspace, command_line, should_fail=False):
        args = [
            "--workspace",
            workspace.root,
            "--schema-prefix",
            workspace.warehouse.prefix,
            *command_line.split(),
        ]
        exit_code = main(args, spark)
        captured = capsys.readouterr()
        assert exit_code == should_fail, captured.err
        return captured.err if should_fail else json.loads(captured.out)

    return run


def test_rebuild_reruns_only_stale_stages(deployment, recipe):
    summary = rebuild.rebuild(deployment, recipe, FAST_TRAINING_OPTIONS)
    assert summary["stages_run"] == []
    assert (
        summary["n_sessions"] == 3 * summary["n_orders"] == 3 * summary["n_converters"]
    )
    assert summary["n_train"] == summary["n_sessions"] * 4 // 5
    profile = json.loads(Path(profile_path(deployment.session_file)).read_text())
    assert (profile["n_sessions"], profile["seed"], profile["feature_columns"]) == (
        summary["n_sessions"],
        42,
        list(FEATURES),
    )

    assert rebuild.rebuild(
        deployment, recipe, replace(FAST_TRAINING_OPTIONS, test_fraction=0.3)
    )["stages_run"] == ["train"]
    os.utime(recipe.exports.paths[REVIEWS], (1, 1))
    with crashing(rebuild, "build_session_file"):
        rebuild.rebuild(deployment, recipe, FAST_TRAINING_OPTIONS)


def test_load_raw_is_idempotent_and_preserves_text(
    deployment, recipe, awkward_data, command
):
    initial_profile = profile_raw_tables(deployment.warehouse).toArrow()
    assert (
        len(
            command(deployment, f"load-raw --raw-dir {recipe.exports.folder}")["tables"]
        )
        == 5
    )
    assert_tables_equal(profile_raw_tables(deployment.warehouse), initial_profile)
    assert len(command(deployment, "list-superseded")["superseded"]) == 5
    comments = pq.read_table(
        table_path(awkward_data, REVIEWS), columns=["review_comment_message"]
    )
    assert_tables_equal(
        deployment.warehouse.table(RAW, REVIEWS).select("review_comment_message"),
        comments,
    )


def test_commands_report_missing_or_invalid_inputs_without_writing(
    workspace, recipe, command
):
    raw_dir_arg = f"--raw-dir {recipe.exports.folder}"
    assert "gone.csv" in command(
        workspace,
        f"load-raw {raw_dir_arg} --export shop_orders=gone.csv",
        should_fail=True,
    )
    assert "order_purchase_timestamp" in command(
        workspace, f"build-sessions {raw_dir_arg} --strict", should_fail=True
    )
    assert "Unknown exports: order" in command(
        workspace, f"load-raw {raw_dir_arg} --export order=a.csv", should_fail=True
    )
    assert "raw.shop_orders" in command(workspace, "refresh-marts", should_fail=True)
    assert "session file" in command(workspace, "train --from-file", should_fail=True)
    assert "Trained model" in command(
        workspace, f"score --output {workspace.path('scores')}", should_fail=True
    )
    assert not Path(workspace.root).exists()


def test_published_session_is_consumed_and_scored(spark, deployment, command, tmp_path):
    assert (
        len(command(deployment, "materialize --end 2025-01-01")["views_updated"]) == 4
    )
    n_events = command(deployment, "publish")["events_published"]
    assert command(deployment, "consume") == {
        "events_pushed": n_events,
        "active_sessions": 1,
    }
    assert command(deployment, f"score --output {tmp_path}")["n_requests"] == 1
    (response,) = collect_records(spark.read.parquet(str(tmp_path / "responses")))
    (online_features,) = collect_records(
        deployment.store.read(SESSION_VIEW).filter(
            col("session_id") == response["session_id"]
        )
    )
    assert online_features["origin"] == "live"


def test_each_request_is_processed_and_logged_once(
    spark, deployment, awkward_data, command, tmp_path
):
    command_line = f"score --requests {table_path(awkward_data, SCORE_REQUESTS)} --output {tmp_path} --threshold 0.3"
    counts = command(deployment, command_line)
    assert (
        command(deployment, command_line) == counts
        and 0 < counts["n_invalid"] < counts["n_requests"]
    )
    responses_df, invalid_df, log_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("responses", "invalid_requests", "request_log")
    )
    assert invalid_df.filter("missing != ''").count() == counts["n_invalid"]
    assert (
        log_df.count() == counts["n_requests"]
        and log_df.filter("probability IS NULL").count() == counts["n_invalid"]
    )
    scored_df = responses_df.filter("status = 'ok'")
    model = ConversionModel.load(spark, deployment.model_folder)
    assert_tables_equal(
        model.score(scored_df.drop(PROBABILITY_COLUMN, "will_purchase"), threshold=0.3),
        scored_df,
    )
    assert command(
        deployment, f"dashboard --log {tmp_path}/request_log --output {tmp_path}/series"
    ) == {"n_refreshes": 60}


def test_batches_that_reuse_request_ids_are_all_logged(
    spark, deployment, command, tmp_path
):
    requests = [
        {"request_id": i, "requested_at": at(), "session_id": "s"} for i in range(5)
    ]
    first_path, second_path = (
        write_table(tmp_path / name, SCORE_REQUESTS, requests)
        for name in ("first", "second")
    )
    for path in (first_path, second_path, first_path):
        command(deployment, f"score --requests {path} --output {tmp_path}")
    log_df = spark.read.parquet(str(tmp_path / "request_log"))
    assert log_df.count() == log_df.select("call_id").distinct().count() == 10
    command(
        deployment, f"dashboard --log {tmp_path}/request_log --output {tmp_path}/series"
    )
    assert spark.read.parquet(str(tmp_path / "series")).agg(
        F.max("request_rate")
    ).first()[0] == pytest.approx(10 / 300)


def test_training_passes_quality_gate_on_test_set_and_writes_artifacts(
    spark, workspace, sample_data, command
):
    metrics = command(
        workspace,
        f"train --from-file --sessions {table_path(sample_data / 'sf0.01', FEATURE_ROWS)}",
    )
    assert (
        metrics["n_train"] == 4 * metrics["n_test"]
        and metrics["test_pr_auc"] > metrics["test_base_rate"]
    )
    assert command(workspace, "gate")["test_roc_auc"] > 0.65

    model_dir = Path(workspace.model_folder)
    assert json.loads((model_dir / train.FEATURE_NAMES_FILE).read_text()) == list(
        FEATURES
    )
    importance = list(
        csv.DictReader((model_dir / train.IMPORTANCE_FILE).read_text().splitlines())
    )
    means = [float(row["importance_mean"]) for row in importance]
    assert (
        means == sorted(means, reverse=True)
        and len(means) == 9
        and importance[0]["feature"] in FEATURES[-4:]
    )
    assert [row["feature"] for row in metrics["top_features"]] == [
        row["feature"] for row in importance[:5]
    ]
    assert (
        spark.read.parquet(workspace.drift_reference).count() == metrics["n_sessions"]
    )
    (run,) = spark.read.parquet(str(model_dir / train.RUNS_TABLE)).collect()
    assert (run.parameters["seed"], run.metrics["test_brier"]) == (
        "42",
        metrics["test_brier"],
    )


def test_run_logging_failure_does_not_fail_training(
    spark, awkward_data, tmp_path, caplog
):
    (tmp_path / train.RUNS_TABLE).write_text("a file in the way")
    train.train_from_file(
        spark,
        table_path(awkward_data, FEATURE_ROWS),
        str(tmp_path),
        FAST_TRAINING_OPTIONS,
    )
    assert "Could not record the run" in caplog.text
    assert train.read_metrics(spark, str(tmp_path))["n_features"] == 9


def test_report_and_streaming_commands_run_concurrently(spark, workspace, awkward_data):
    paths = {name: table_path(awkward_data, name) for name in SCHEMAS}
    topic_arg = f"--topic {paths[MESSAGES]}"
    log_arg = f"--log {paths['request_log']}"
    replies_path = paths["store_replies"]
    reference_arg = f"--reference {paths['drift_baseline']}"
    command_lines = [
        f"track-runs {topic_arg} --output",
        f"track-progress {topic_arg} --output",
        f"track-visits {topic_arg} --output",
        f"track-outcomes {topic_arg} {log_arg} --output",
        f"count-events {topic_arg} --output",
        f"count-requests {log_arg} --max-delay 60 --output",
        f"watch-drift --replies {replies_path} {reference_arg} --max-delay 60 --output",
        f"quarantine --messages {paths[MESSAGES]} --output",
        f"gate-served {log_arg} --sessions {paths['shop_sessions']} --output",
        f"drift --current {replies_path} {reference_arg} --method ks --report",
        f"drift --sessions {paths[FEATURE_ROWS]} --time-split --report",
        f"query request_totals --data-dir {awkward_data} --output",
    ]
    commands = [
        ["--workspace", workspace.root, *line.split(), workspace.path(str(i))]
        for i, line in enumerate(command_lines)
    ]
    assert run_in_parallel(
        spark, *(partial(main, args, spark) for args in commands)
    ) == [0] * len(command_lines)
    assert all(Path(args[-1]).exists() for args in commands)


def test_stage_retries_once_and_invalidates_downstream_stages(spark, tmp_path):
    def run_pipeline(first_input, outcomes):
        def task():
            if not outcomes.pop(0):
                raise SimulatedCrash
            return first_input

        runner = StageRunner(spark, str(tmp_path))
        assert (
            runner.run("first", task, first_input)
            == runner.run("second", task)
            == first_input
        )
        return runner.executed

    with pytest.raises(SimulatedCrash):
        run_pipeline(1, [False, True, False, False])
    assert run_pipeline(1, [True]) == ["second"]
    assert run_pipeline(1, []) == []
    assert run_pipeline(2, [True, True]) == ["first", "second"]


@pytest.mark.parametrize(
    ("flag", "expected"),
    [
        ("", False),
        ("--fail-on-drift", True),
        ("--fail-on-drift YES", True),
        ("--fail-on-drift 0", False),
    ],
)
def test_fail_on_drift_accepts_common_boolean_values(flag, expected):
    assert build_parser().parse_args(["daily", *flag.split()]).fail_on_drift is expected


def test_rebuild_parses_exports_once(workspace, recipe, monkeypatch):
    def spy_read(exports, *args, original_read=Exports.read, **kwargs):
        read_calls.append(exports)
        return original_read(exports, *args, **kwargs)

    read_calls = []
    monkeypatch.setattr(Exports, "read", spy_read)
    with crashing(rebuild, "refresh_marts"):
        rebuild.rebuild(workspace, recipe, FAST_TRAINING_OPTIONS)
    assert read_calls == [recipe.exports]
    assert not any(
        workspace.warehouse.table(RAW, table).isEmpty() for table in ORDER_TABLES
    )
