"""Drift check job: compare current features with a reference dataset and write a report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelcast.errors import QualityGateError, InvalidInput
from funnelcast.functions.draws import DEFAULT_SEED
from funnelcast.model.split import TEST_FRACTION, split_by_time
from funnelcast.monitoring.drift import (
    DRIFT_SHARE,
    REFERENCE_ROWS,
    drift_scores,
    reference_sample,
)
from funnelcast.monitoring.drift_methods import DEFAULT_METHOD, get_drift_method
from funnelcast.plans.replies import cast_features_to_double, filter_successful_replies
from funnelcast.schemas import FEATURES, LABEL
from funnelcast.session import run_in_parallel
from funnelcast.sources import files
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.tables import overwrite_parquet, read_parquet


@dataclass(frozen=True)
class DriftCheckConfig:
    """Drift check settings. The dataset has drifted when ``method`` flags at least ``drift_share`` of the features.

    ``threshold`` overrides the method's default. ``current_fraction`` is the newer share of a time-based split.
    """

    report_path: str
    method: str = DEFAULT_METHOD
    threshold: float | None = None
    drift_share: float = DRIFT_SHARE
    current_fraction: float = TEST_FRACTION
    fail_on_drift: bool = False
    features: tuple[str, ...] = FEATURES


@dataclass(frozen=True)
class DriftReport:
    """Drift check result. ``scores`` has one row per feature; ``summary`` holds the contents of the JSON report."""

    scores: DataFrame
    summary: dict[str, Any]

    def table(self) -> DataFrame:
        """Return each feature's score in a column named after the method, with summary fields on every row."""
        summary_types = {
            "n_reference": "long",
            "n_current": "long",
            "drifted_columns": "int",
            "drifted_share": "double",
            "dataset_drift": "boolean",
        }
        summary_cols = [
            lit(self.summary[name]).cast(dtype).alias(name)
            for name, dtype in summary_types.items()
        ]
        return self.scores.select(
            "feature",
            col("score").alias(self.summary["method"]),
            "drifted",
            *summary_cols,
        )


def save_reference(
    sessions: DataFrame,
    path: str,
    max_rows: int = REFERENCE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite ``path`` with the nine features of a sample of ``sessions`` and return the sample, including IDs."""
    sample = checkpoint(reference_sample(sessions, max_rows, seed))
    overwrite_parquet(sample.select(*FEATURES), path)
    return sample


def require_no_drift(summary: Mapping[str, Any]) -> None:
    if summary["dataset_drift"]:
        raise QualityGateError(
            f"The features have drifted: {'; '.join(summary['failed_checks'])}"
        )


def run_drift_check(
    reference: DataFrame, current: DataFrame, source: str, config: DriftCheckConfig
) -> DriftReport:
    """Compute each feature's drift score and write the report. All features are cast to double first."""
    spark = current.sparkSession
    method = get_drift_method(config.method)
    reference = cast_features_to_double(
        reference, "the reference side", config.features
    )
    current = cast_features_to_double(current, "the current side", config.features)
    n_reference, n_current = run_in_parallel(spark, reference.count, current.count)
    if not (n_reference and n_current):
        raise InvalidInput(
            f"A drift check needs rows on both sides, not {n_reference} and {n_current}"
        )

    threshold = (
        method.default_threshold if config.threshold is None else config.threshold
    )
    scores = checkpoint(
        drift_scores(
            reference, current, [config.method], config.features, threshold
        ).select(
            "feature",
            col("p_value" if method.p_value else "statistic").alias("score"),
            "drifted",
        )
    )
    rows_by_feature = {row.feature: row for row in scores.collect()}
    drifted_rows = [
        rows_by_feature[name]
        for name in config.features
        if rows_by_feature[name].drifted
    ]
    drifted_share = len(drifted_rows) / len(config.features)
    failed_checks = [
        f"{row.feature} scores {row.score:.4g} by {config.method}"
        for row in drifted_rows
    ]
    if drifted_share >= config.drift_share:
        failed_checks.append(
            f"{len(drifted_rows)} of {len(config.features)} features drifted"
        )
    summary = {
        "source": source,
        "label": LABEL,
        "method": config.method,
        "threshold": threshold,
        "drift_share_threshold": config.drift_share,
        "n_reference": n_reference,
        "n_current": n_current,
        "column_scores": {
            name: rows_by_feature[name].score for name in config.features
        },
        "drifted_columns": len(drifted_rows),
        "drifted_share": drifted_share,
        "dataset_drift": drifted_share >= config.drift_share,
        "failed_checks": failed_checks,
        "n_failed_checks": len(failed_checks),
    }
    files.write_json(spark, config.report_path, summary)
    if config.fail_on_drift:
        require_no_drift(summary)
    return DriftReport(scores, summary)


def check_session_drift(
    sessions: DataFrame,
    source: str,
    reference_path: str | None,
    config: DriftCheckConfig,
) -> DriftReport:
    """Compare ``sessions`` with the saved reference or, if there is none, the newest sessions with the rest."""
    spark = sessions.sparkSession
    if reference_path and files.has_committed_output(spark, reference_path):
        return run_drift_check(
            read_parquet(spark, reference_path, "Drift reference"),
            sessions,
            f"{source}_vs_reference",
            config,
        )
    return run_drift_check(
        *split_by_time(sessions, config.current_fraction),
        f"{source}_time_split",
        config,
    )


def check_file_drift(
    spark: SparkSession,
    reference_path: str,
    current_path: str,
    config: DriftCheckConfig,
) -> DriftReport:
    """Check for drift between two Parquet files. For logged store replies, only successful ones are used."""
    reference = read_parquet(spark, reference_path, "Drift reference")
    current = filter_successful_replies(
        read_parquet(spark, current_path, "Current features")
    )
    return run_drift_check(reference, current, "file_pair", config)
