"""Exact evaluation metrics for predicted probabilities.

Spark's built-in evaluator bins the scores and interpolates the precision-recall curve. This module aggregates
to one row per distinct probability and uses cumulative counts, which is exact regardless of data size or ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log, try_divide, when

from funnelcast.functions.values import clamp, ratio_or_zero
from funnelcast.operators import running as R
from funnelcast.schemas import LABEL
from funnelcast.sources.scratch import checkpoint, get_observed_row_count

THRESHOLD = 0.5
METRICS = (
    "roc_auc",
    "pr_auc",
    "log_loss",
    "brier",
    "precision",
    "recall",
    "positive_rate",
    "base_rate",
)

_EPSILON = 2.0**-52


def _count_labels_by_probability(
    scored_df: DataFrame, probability_col: str, group_cols: Sequence[str]
) -> DataFrame:
    is_positive = col(LABEL) == 1
    return checkpoint(
        scored_df.groupBy(*group_cols, col(probability_col).alias("threshold")).agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )


def _with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return R.running(
        counts_df.withColumn("_descending", -col("threshold")),
        group_cols,
        ["_descending"],
        get_observed_row_count(counts_df),
        true_positives=R.total("positives"),
        false_positives=R.total("negatives"),
    )


def classifier_metrics(
    scored_df: DataFrame,
    probability_col: str,
    group_cols: Sequence[str] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute ``n_rows``, ``n_positive`` and the eight ``METRICS`` per group, or as a single row if ungrouped.

    ``roc_auc`` gives ties half credit and requires both classes. ``pr_auc`` is the average precision.
    """

    def negative_log_likelihood(likelihood: Column) -> Column:
        return -log(clamp(likelihood, _EPSILON, 1 - _EPSILON))

    p = col("threshold")
    tp = col("true_positives")
    positives = col("positives").cast("double")
    negatives = col("negatives").cast("double")
    n_rows = F.sum(positives + negatives)
    n_positive = F.sum(positives)
    n_predicted_positive = F.sum(
        when(p >= threshold, positives + negatives).otherwise(0.0)
    )
    n_true_positive = F.sum(when(p >= threshold, positives))
    metrics = {
        "n_rows": coalesce(n_rows, lit(0.0)).cast("long"),
        "n_positive": coalesce(n_positive, lit(0.0)).cast("long"),
        "roc_auc": try_divide(
            F.sum(negatives * (tp - positives / 2)), n_positive * F.sum(negatives)
        ),
        "pr_auc": try_divide(
            F.sum(positives * (tp / (tp + col("false_positives")))), n_positive
        ),
        "log_loss": F.sum(
            positives * negative_log_likelihood(p)
            + negatives * negative_log_likelihood(1 - p)
        )
        / n_rows,
        "brier": F.sum(positives * (1 - p) * (1 - p) + negatives * p * p) / n_rows,
        "precision": ratio_or_zero(n_true_positive, n_predicted_positive),
        "recall": ratio_or_zero(n_true_positive, n_positive),
        "positive_rate": n_predicted_positive / n_rows,
        "base_rate": n_positive / n_rows,
    }
    cumulative_df = _with_cumulative_counts(
        _count_labels_by_probability(scored_df, probability_col, group_cols), group_cols
    )
    return cumulative_df.groupBy(*group_cols).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def threshold_curve(scored_df: DataFrame, probability_col: str) -> DataFrame:
    """Compute precision, recall and false-positive rate using each distinct probability as the threshold."""
    counts_df = _count_labels_by_probability(scored_df, probability_col, [])
    n_positive, n_negative = counts_df.agg(
        F.sum("positives"), F.sum("negatives")
    ).first()
    tp = col("true_positives")
    fp = col("false_positives")
    return _with_cumulative_counts(counts_df, []).select(
        "threshold",
        tp,
        fp,
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, lit(n_positive)).alias("recall"),
        ratio_or_zero(fp, lit(n_negative)).alias("false_positive_rate"),
    )
