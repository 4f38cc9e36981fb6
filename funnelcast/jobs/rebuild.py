"""Run the pipeline from order exports to a trained model, skipping stages that are up to date."""

from __future__ import annotations

from functools import cache
from typing import Any

from funnelcast.jobs.session_file import SessionRecipe, build_session_file
from funnelcast.jobs.stages import StageRunner
from funnelcast.jobs.train import TrainingOptions, read_metrics, train_from_warehouse
from funnelcast.jobs.warehouse import load_raw_tables, read_marts, refresh_marts
from funnelcast.jobs.workspace import Workspace
from funnelcast.model.classifier import MODEL_FILE
from funnelcast.plans.feature_views import FEATURE_VIEWS
from funnelcast.plans.marts import FEATURE_MARTS
from funnelcast.plans.staging import STAGING_MODELS
from funnelcast.schemas import DOUBLE, LONG, struct_of
from funnelcast.sources import files
from funnelcast.sources.exports import ParsedExport
from funnelcast.sources.scratch import scratch_scope
from funnelcast.sources.warehouse import MARTS, RAW

REBUILD_SUMMARY_SCHEMA = struct_of(
    n_orders=LONG,
    n_sessions=LONG,
    n_converters=LONG,
    n_train=LONG,
    n_test=LONG,
    test_roc_auc=DOUBLE,
    test_pr_auc=DOUBLE,
    test_brier=DOUBLE,
)


def rebuild(
    workspace: Workspace,
    config: SessionRecipe,
    options: TrainingOptions = TrainingOptions(),
) -> dict[str, Any]:
    """Build the sessions, raw tables, marts, feature views and model, in that order.

    Return the ``REBUILD_SUMMARY_SCHEMA`` fields plus ``stages_run``, which lists the stages that were executed.
    """
    spark = workspace.spark
    warehouse = workspace.warehouse
    store = workspace.store
    files.validate_paths_exist(spark, "CSV export", *config.exports.paths.values())

    def fingerprint_session_file() -> str | None:
        return (
            files.fingerprint(spark, [workspace.session_file])
            if files.exists(spark, workspace.session_file)
            else None
        )

    def read_if_exists(path: str) -> str | None:
        return files.read_text(spark, path) if files.exists(spark, path) else None

    def train() -> dict[str, Any]:
        with scratch_scope():
            train_from_warehouse(warehouse, workspace.model_folder, options)
        return read_metrics(spark, workspace.model_folder)

    @cache
    def read_exports() -> dict[str, ParsedExport]:
        return config.exports.read(spark, strict=config.strict)

    runner = StageRunner(spark, workspace.path("rebuild"))
    with scratch_scope():
        profile = runner.run(
            "sessions",
            lambda: build_session_file(
                spark, config, workspace.session_file, read_exports()
            ),
            inputs=(config, files.fingerprint(spark, config.exports.paths.values())),
            outputs=fingerprint_session_file,
        )
        runner.run(
            "raw_tables",
            lambda: load_raw_tables(
                warehouse, config, workspace.session_file, exports=read_exports()
            ),
            outputs=lambda: [
                warehouse.revision(RAW, table) for table in STAGING_MODELS
            ],
        )
    runner.run(
        "marts",
        lambda: refresh_marts(warehouse),
        inputs=STAGING_MODELS,
        outputs=lambda: [
            warehouse.revision(MARTS, mart.name) for mart in FEATURE_MARTS
        ],
    )
    runner.run(
        "feature_views",
        lambda: store.register(read_marts(warehouse)),
        inputs=FEATURE_VIEWS,
        outputs=lambda: read_if_exists(store.registry_path),
    )
    metrics = runner.run(
        "train",
        train,
        inputs=options,
        outputs=lambda: read_if_exists(files.join(workspace.model_folder, MODEL_FILE)),
    )
    summary = {**metrics, "n_orders": profile["n_converters"]}
    return {
        **{name: summary[name] for name in REBUILD_SUMMARY_SCHEMA.names},
        "stages_run": runner.executed,
    }
