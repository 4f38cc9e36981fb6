"""Queries for model training and for offline and online evaluation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelcast.jobs import daily, train
from funnelcast.jobs.reports import evaluate_served_model
from funnelcast.model import backtest, boosting, metrics, split
from funnelcast.monitoring import served
from funnelcast.operators.projection import create_summary_df, union_by_name
from funnelcast.queries.inputs import (
    SALE_END,
    create_empty_workspace,
    create_workspace_with_marts,
    create_workspace_with_raw_tables,
)
from funnelcast.schemas import FEATURE_ROWS, LABEL, REQUEST_LOG, SESSIONS
from funnelcast.sources import files
from funnelcast.sources.scratch import new_scratch_path
from funnelcast.sources.tables import read_table, table_path


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's chronological train/test assignment, with class weights for the training rows."""
    weighted_df = split.with_class_weight(
        split.with_split(read_table(spark, data_dir, FEATURE_ROWS))
    )
    return weighted_df.select(
        "session_id", "session_ts", LABEL, "split", "class_weight"
    )


def train_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from the labelled session file, and score every session."""
    return train.train_from_file(
        spark, table_path(data_dir, FEATURE_ROWS), new_scratch_path(spark, "model")
    ).scored()


def train_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on point-in-time warehouse features, and score every session."""
    workspace = create_workspace_with_marts(spark, data_dir)
    return train.train_from_warehouse(
        workspace.warehouse, workspace.model_folder
    ).scored()


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on warehouse features, and return its five most important features and test metrics."""
    workspace = create_workspace_with_marts(spark, data_dir)
    train.train_from_warehouse(workspace.warehouse, workspace.model_folder)
    model_metrics, top_features = (
        read(spark, workspace.model_folder)
        for read in (train.read_metrics, train.top_features)
    )
    return union_by_name(
        create_summary_df(spark, model_metrics | feature, train.TRAINING_SUMMARY_SCHEMA)
        for feature in top_features
    )


def daily_retrain(
    spark: SparkSession, data_dir: str, as_of: datetime = SALE_END
) -> DataFrame:
    """Run the daily retraining job in a new workspace and return its metrics and promotion gate result."""
    summary = daily.run_daily_retrain(
        create_workspace_with_raw_tables(spark, data_dir), as_of
    )
    return create_summary_df(spark, summary, daily.DAILY_SUMMARY_SCHEMA)


def train_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and compute the eight evaluation metrics on the training and test sets."""
    metrics_df, flat_metrics = train.evaluate_model(
        train.split_and_fit(read_table(spark, data_dir, FEATURE_ROWS))
    )
    files.write_json(
        spark, create_empty_workspace(spark).path(train.METRICS_FILE), flat_metrics
    )
    return metrics_df


def permutation_importance(
    spark: SparkSession, data_dir: str, earliest: int | None = 8_000
) -> DataFrame:
    """Rank the nine features by permutation importance (drop in ROC-AUC) on the ``earliest`` test sessions."""
    training_result = train.split_and_fit(read_table(spark, data_dir, FEATURE_ROWS))
    return train.save_importance(
        training_result,
        create_empty_workspace(spark).path(train.IMPORTANCE_FILE),
        earliest=earliest,
    )


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation loss for each boosting iteration until early stopping."""
    train_df, _ = split.split_by_time(read_table(spark, data_dir, FEATURE_ROWS))
    return boosting.fit(train_df).loss_trace()


def retrain_backtest(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Check for each quarter of ``year`` whether a model trained on all earlier sessions passes the promotion gate."""
    return backtest.backtest(
        read_table(spark, data_dir, FEATURE_ROWS), backtest.get_quarter_starts(year)
    )


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return served.labelled_predictions(
        read_table(spark, data_dir, REQUEST_LOG), read_table(spark, data_dir, SESSIONS)
    )


def served_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight evaluation metrics over all served predictions."""
    metrics_df = metrics.classifier_metrics(
        _load_labelled_predictions(spark, data_dir), "probability"
    )
    return metrics_df.select(col("n_rows").alias("n_calls"), *metrics.METRICS)


def served_model_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each day's served predictions against the promotion gate."""
    log_path = table_path(data_dir, REQUEST_LOG)
    sessions_path = table_path(data_dir, SESSIONS)
    return evaluate_served_model(
        spark, log_path, sessions_path, new_scratch_path(spark, "gate")
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false-positive rate for the served predictions at each threshold."""
    return metrics.threshold_curve(
        _load_labelled_predictions(spark, data_dir), "probability"
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed conversion rates in each probability bucket."""
    return served.calibration(_load_labelled_predictions(spark, data_dir))
