"""Quality monitoring for predictions served by the scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, lit

from funnelcast.errors import QualityGateError
from funnelcast.functions.times import utc_day
from funnelcast.model.gate import MIN_ROC_AUC, verdict
from funnelcast.model.metrics import classifier_metrics
from funnelcast.monitoring.service import PROBABILITY_BUCKETS, get_predictions
from funnelcast.operators.lookup import lookup_join
from funnelcast.plans.sessions import last_snapshots
from funnelcast.schemas import LABEL


def labelled_predictions(log_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Return the timestamp and ``probability`` of each served prediction, with its session's final label."""
    labels_df = last_snapshots(sessions_df, [LABEL]).select("session_id", LABEL)
    predictions_df = get_predictions(log_df, "ts", "session_id")
    return lookup_join(predictions_df, labels_df, "session_id", "inner").select(
        "ts", "probability", LABEL
    )


def daily_gate(labelled_df: DataFrame, min_roc_auc: float = MIN_ROC_AUC) -> DataFrame:
    """Apply the model promotion gate to each day's predictions."""
    daily_metrics_df = classifier_metrics(
        labelled_df.withColumn("call_day", utc_day("ts")), "probability", ["call_day"]
    )
    return daily_metrics_df.select(
        "call_day",
        col("n_rows").alias("n_calls"),
        "n_positive",
        "roc_auc",
        lit(min_roc_auc).alias("min_roc_auc"),
        verdict(col("roc_auc"), min_roc_auc).alias("verdict"),
    )


def require_latest_day_passed(gate_results_df: DataFrame) -> None:
    latest = gate_results_df.orderBy(desc("call_day")).first()
    if latest is None:
        raise QualityGateError(
            "There are no labelled predictions to judge the live model by"
        )
    if latest.verdict != "passed":
        raise QualityGateError(
            f"Live model on {latest.call_day}: {latest.verdict} (ROC-AUC {latest.roc_auc})"
        )


def calibration(labelled_df: DataFrame) -> DataFrame:
    """Compute the mean predicted probability and observed conversion rate for each probability bucket."""
    bucket_no = PROBABILITY_BUCKETS.number_of(col("probability"))
    buckets_df = labelled_df.groupBy(bucket_no.alias("bucket_no")).agg(
        count("*").alias("n_calls"),
        avg("probability").alias("mean_probability"),
        avg(LABEL).alias("conversion_rate"),
    )
    upper_bound = PROBABILITY_BUCKETS.bound_of(col("bucket_no")).alias("upper_bound")
    return buckets_df.select(
        "bucket_no", upper_bound, "n_calls", "mean_probability", "conversion_rate"
    )
