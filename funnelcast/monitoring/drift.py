"""Feature drift detection relative to the model's training data.

The reference and current datasets are scanned more than once, so they should come from tables or checkpoints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from funnelcast.functions import divergences
from funnelcast.functions.draws import DEFAULT_SEED
from funnelcast.functions.times import utc_month
from funnelcast.functions.values import nan_to_null
from funnelcast.monitoring.distributions import (
    histograms,
    monthly_histograms,
    value_statistics,
)
from funnelcast.monitoring.drift_methods import (
    DEFAULT_METHOD,
    DISTANCE_THRESHOLD,
    get_drift_method,
)
from funnelcast.operators.projection import union_by_name
from funnelcast.operators.sampling import sample_exactly
from funnelcast.plans.replies import cast_features_to_double
from funnelcast.schemas import FEATURES

DRIFT_SHARE = 0.5
REFERENCE_ROWS = 20_000


def _explode_literals(output_col: str, values: Sequence[str]) -> Column:
    return explode(lit(list(values))).alias(output_col)


def reference_sample(
    sessions_df: DataFrame, max_rows: int = REFERENCE_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the IDs and features of a uniform sample of sessions, as a baseline for later drift checks."""
    features_df = cast_features_to_double(sessions_df, "the sessions").select(
        "session_id", *FEATURES
    )
    return sample_exactly(features_df, "session_id", max_rows, seed)


def drift_scores(
    reference: DataFrame,
    current: DataFrame,
    methods: Sequence[str] = (DEFAULT_METHOD,),
    features: Sequence[str] = FEATURES,
    threshold: float | None = None,
) -> DataFrame:
    """Compute the ``statistic``, ``p_value`` and ``drifted`` flag for each ``method`` and ``feature``.

    Distance metrics have no p-value. If either dataset has no values for a feature, its statistic is null and it
    is not flagged as drifted. Methods that need the same summary of the data share it.
    """
    selected_methods = {name: get_drift_method(name) for name in methods}
    score_dfs = []
    for summary_fn in dict.fromkeys(
        method.summary for method in selected_methods.values()
    ):
        summary_methods = {
            name: method
            for name, method in selected_methods.items()
            if method.summary is summary_fn
        }
        statistics = [
            struct(
                lit(name).alias("method"),
                nan_to_null(method.statistic()).alias("statistic"),
            )
            for name, method in summary_methods.items()
        ]
        p_values = [
            when(col("method") == name, method.p_value(col("statistic")))
            for name, method in summary_methods.items()
            if method.p_value
        ]
        score_dfs.append(
            summary_fn(reference, current, features)
            .select("*", inline(array(*statistics)))
            .select(
                "method",
                "feature",
                "statistic",
                coalesce(*p_values, lit(None).cast("double")).alias("p_value"),
            )
        )
    drift_flags = [
        when(col("method") == name, method.verdict(threshold))
        for name, method in selected_methods.items()
    ]
    spine_df = (
        reference.sparkSession.range(1)
        .select(_explode_literals("method", methods))
        .select("*", _explode_literals("feature", features))
    )
    return spine_df.join(
        union_by_name(score_dfs), ["method", "feature"], "left"
    ).withColumn("drifted", coalesce(*drift_flags, lit(False)))


def drift_bins(
    reference: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per feature and bin, with both datasets' counts and proportions and the bin's PSI term."""
    histograms_df = histograms(reference, current, features).select(
        "feature",
        col("reference").alias("reference_count"),
        col("current").alias("current_count"),
        divergences.smoothed_proportions(col("reference")).alias("reference_share"),
        divergences.smoothed_proportions(col("current")).alias("current_share"),
    )
    bins_df = histograms_df.select(
        "feature",
        posexplode(arrays_zip(*histograms_df.columns[1:])).alias("bin_no", "bin"),
    )
    return bins_df.select("feature", "bin_no", "bin.*").withColumn(
        "psi_term", divergences.psi_term(col("reference_share"), col("current_share"))
    )


def drift_by_month(
    reference: DataFrame,
    current: DataFrame,
    time_col: str = "session_ts",
    features: Sequence[str] = FEATURES,
    drift_share: float = DRIFT_SHARE,
) -> DataFrame:
    """Compute each feature's monthly PSI against a fixed reference, to find when drift began."""
    months_df = current.groupBy(utc_month(time_col).alias("month_start")).agg(
        count("*").alias("n_current")
    )
    scores_df = monthly_histograms(reference, current, time_col, features).select(
        "month_start",
        "feature",
        divergences.psi(col("reference"), col("current")).alias("psi"),
    )
    drifted_share = avg(col("drifted").cast("int")).over(
        Window.partitionBy("month_start")
    )
    return (
        months_df.select(
            "month_start", _explode_literals("feature", features), "n_current"
        )
        .join(scores_df, ["month_start", "feature"], "left")
        .withColumn("drifted", coalesce(col("psi") >= DISTANCE_THRESHOLD, lit(False)))
        .withColumn("dataset_drift", drifted_share >= drift_share)
    )


def drift_distances(
    reference: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov statistic and Wasserstein distance (in the feature's units)."""
    count_cols = ["n_reference", "n_current"]
    return (
        reference.sparkSession.range(1)
        .select(_explode_literals("feature", features))
        .join(value_statistics(reference, current, features), "feature", "left")
        .select("feature", *count_cols, "ks_statistic", "wasserstein")
        .fillna(0, count_cols)
    )
