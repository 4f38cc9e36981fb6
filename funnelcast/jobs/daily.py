"""Daily pipeline: refresh marts, materialize the online store, check drift, train and apply the promotion gate."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache
from typing import Any

from pyspark.sql import DataFrame

from funnelcast.functions.times import as_utc
from funnelcast.jobs.drift import (
    DriftCheckConfig,
    check_session_drift,
    require_no_drift,
)
from funnelcast.jobs.materialize import materialize, read_online_tables
from funnelcast.jobs.stages import StageRunner
from funnelcast.jobs.train import TrainingOptions, read_metrics, train
from funnelcast.jobs.warehouse import refresh_marts, retrieve_training_set
from funnelcast.jobs.workspace import Workspace
from funnelcast.model import gate
from funnelcast.monitoring.drift import DRIFT_SHARE
from funnelcast.monitoring.drift_methods import DEFAULT_METHOD
from funnelcast.schemas import BOOLEAN, DOUBLE, INT, LONG, struct_of
from funnelcast.sources.scratch import checkpoint, scratch_scope

DAILY_SUMMARY_SCHEMA = struct_of(
    n_sessions=LONG,
    n_online_rows=LONG,
    drifted_columns=INT,
    drifted_share=DOUBLE,
    dataset_drift=BOOLEAN,
    n_train=LONG,
    n_test=LONG,
    test_roc_auc=DOUBLE,
    test_pr_auc=DOUBLE,
    min_test_roc_auc=DOUBLE,
    passed=BOOLEAN,
)


@dataclass(frozen=True)
class DailyOptions:
    """Daily run options. The drift check uses the training sessions unless ``max_drift_sessions`` is set."""

    training: TrainingOptions = TrainingOptions()
    min_test_roc_auc: float = gate.MIN_ROC_AUC
    drift_method: str = DEFAULT_METHOD
    drift_share: float = DRIFT_SHARE
    fail_on_drift: bool = False
    max_train_sessions: int | None = None
    max_drift_sessions: int | None = None
    retry_delay: timedelta = timedelta(0)


def run_daily_retrain(
    workspace: Workspace, end: datetime, options: DailyOptions = DailyOptions()
) -> dict[str, Any]:
    """Run or resume the daily pipeline for end time ``end`` and return the ``DAILY_SUMMARY_SCHEMA`` fields.

    If ``fail_on_drift`` is set, drift fails the run before training. A failed promotion gate does not raise;
    the result is reported in ``passed`` so that the caller gets the metrics either way.
    """
    spark, warehouse, end = workspace.spark, workspace.warehouse, as_utc(end)
    drift_limit = options.max_drift_sessions or options.max_train_sessions
    drift_config = DriftCheckConfig(
        workspace.drift_report, options.drift_method, drift_share=options.drift_share
    )

    @cache
    def load_sessions(limit: int | None) -> DataFrame:
        return checkpoint(retrieve_training_set(warehouse, limit))

    def update_store() -> dict[str, Any]:
        materialize(warehouse, workspace.store, end)
        return {"n_online_rows": read_online_tables(workspace.store).count()}

    def check_drift() -> dict[str, Any]:
        return check_session_drift(
            load_sessions(drift_limit),
            "warehouse",
            workspace.drift_reference,
            drift_config,
        ).summary

    def retrain() -> dict[str, Any]:
        train(
            load_sessions(options.max_train_sessions),
            "warehouse",
            workspace.model_folder,
            options.training,
        )
        return read_metrics(spark, workspace.model_folder)

    runner = StageRunner(
        spark, workspace.path("daily_runs", f"{end:%Y%m%dT%H%M%S}"), options.retry_delay
    )
    with scratch_scope():
        runner.run("marts", lambda: refresh_marts(warehouse))
        store_summary = runner.run("online_store", update_store, end)
        drift_summary = runner.run("drift", check_drift, (drift_config, drift_limit))
        if options.fail_on_drift:
            require_no_drift(drift_summary)
        metrics = runner.run(
            "train", retrain, (options.training, options.max_train_sessions)
        )

    gate_result = {
        "min_test_roc_auc": options.min_test_roc_auc,
        "passed": gate.passes(metrics["test_roc_auc"], options.min_test_roc_auc),
    }
    summary = store_summary | drift_summary | metrics | gate_result
    return {name: summary[name] for name in DAILY_SUMMARY_SCHEMA.names}
