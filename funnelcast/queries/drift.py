"""Feature drift queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.drift import (
    DriftCheckConfig,
    check_file_drift,
    check_session_drift,
    save_reference,
)
from funnelcast.jobs.warehouse import retrieve_training_set
from funnelcast.model.split import split_by_time
from funnelcast.monitoring import distributions, drift, drift_methods
from funnelcast.queries.inputs import (
    create_empty_workspace,
    create_workspace_with_marts,
)
from funnelcast.schemas import DRIFT_BASELINE, FEATURE_ROWS, STORE_REPLIES
from funnelcast.sources import files
from funnelcast.sources.scratch import checkpoint, new_scratch_path
from funnelcast.sources.tables import read_parquet, read_table, table_path


def _read_session_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, FEATURE_ROWS), "Session file")


def _read_baseline_and_sessions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, DRIFT_BASELINE), read_table(
        spark, data_dir, FEATURE_ROWS
    )


def drift_check_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest 20% of the session file for drift against the earlier 80%."""
    config = DriftCheckConfig(create_empty_workspace(spark).drift_report)
    return check_session_drift(
        _read_session_file(spark, data_dir), "session_file", None, config
    ).table()


def drift_check_saved_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse's point-in-time features for drift against the saved reference."""
    reference_path = table_path(data_dir, DRIFT_BASELINE)
    files.validate_paths_exist(spark, "Drift reference", reference_path)
    workspace = create_workspace_with_marts(spark, data_dir)
    sessions = checkpoint(retrieve_training_set(workspace.warehouse))
    return check_session_drift(
        sessions, "warehouse", reference_path, DriftCheckConfig(workspace.drift_report)
    ).table()


def drift_check_file_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the logged feature store responses for drift against the saved reference."""
    reference_path = table_path(data_dir, DRIFT_BASELINE)
    current_path = table_path(data_dir, STORE_REPLIES)
    return check_file_drift(
        spark,
        reference_path,
        current_path,
        DriftCheckConfig(create_empty_workspace(spark).drift_report),
    ).table()


def drift_reference_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a seeded sample of the session file as the reference for later drift checks."""
    return save_reference(
        _read_session_file(spark, data_dir), new_scratch_path(spark, "reference")
    )


def drift_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare binned feature distributions between the latest 20% of the session file and the earlier 80%."""
    return drift.drift_bins(*split_by_time(read_table(spark, data_dir, FEATURE_ROWS)))


def drift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unbinned distance metrics between the latest 20% of the session file and the earlier 80%."""
    return drift.drift_distances(
        *split_by_time(read_table(spark, data_dir, FEATURE_ROWS))
    )


def drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift against the saved reference for each month in the session file."""
    return drift.drift_by_month(*_read_baseline_and_sessions(spark, data_dir))


def drift_other_tests(
    spark: SparkSession, data_dir: str, tests: Sequence[str] = drift_methods.TESTS
) -> DataFrame:
    """Compare the session file to the saved reference, returning a p-value and drift result per feature and test."""
    return drift.drift_scores(*_read_baseline_and_sessions(spark, data_dir), tests)


def drift_other_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the session file to the saved reference, returning a distance and drift result per feature and metric."""
    return drift.drift_scores(
        *_read_baseline_and_sessions(spark, data_dir), drift_methods.DISTANCES
    ).drop("p_value")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's approximate deciles in the saved reference and the session file."""
    return distributions.deciles(*_read_baseline_and_sessions(spark, data_dir))
