"""Summaries of each feature's distribution in the reference and current datasets, as one row of bounded size.

Null, NaN and infinite values are ignored throughout. A feature is omitted if either dataset has no values for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from funnelcast.functions.divergences import array_sum
from funnelcast.functions.times import utc_month
from funnelcast.functions.values import clamp, finite_or_null
from funnelcast.operators import running as R
from funnelcast.operators.projection import union_by_name
from funnelcast.schemas import FEATURES
from funnelcast.sources.scratch import checkpoint

MAX_CATEGORIES = 20

# Features with an approximate distinct count up to this limit are counted per value to get their exact cardinality.
# A sketch of at most MAX_CATEGORIES distinct values cannot produce a higher estimate.
_LOW_CARDINALITY_LIMIT = 3 * MAX_CATEGORIES

QUANTILE_ACCURACY = 10_000


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot to one (``feature``, ``value``) row per finite value. Also supports streaming DataFrames."""
    wide_df = df.select(
        *id_cols, *(expr(f"CAST(`{name}` AS DOUBLE)") for name in features)
    )
    values_df = wide_df.unpivot(
        wide_df.columns[: len(id_cols)], list(features), "feature", "value"
    )
    return values_df.filter(finite_or_null(col("value")).isNotNull())


def equal_width_bin(value: Column) -> Column:
    """Return the bin index of ``value`` among ``n_bins`` from ``low`` to ``high``, clamping out-of-range values."""
    position = try_divide(
        col("n_bins") * (value - col("low")), col("high") - col("low")
    )
    return floor(clamp(position, 0.0, col("n_bins") - 1.0))


def _compute_value_range(
    values_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    range_stats = struct(
        F.sum("times").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (approx_count_distinct("value") <= _LOW_CARDINALITY_LIMIT).alias("few"),
    )
    return values_df.groupBy(*keys).agg(range_stats.alias(output_col))


def _sturges_bins(n: Column) -> Column:
    """Compute ``ceil(log2(n) + 1)`` from the bit length, since a logarithm can be inexact at powers of two."""
    return length(F.bin(n - 1)) + 1


def _with_sparse_counts(
    datasets: dict[str, DataFrame], ranges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``cells`` array to ``ranges_df`` with each dataset's counts, per value if ``few`` is true, else per bin.

    ``ranges_df`` has one row per feature, or per feature and calendar month, so it is small enough to broadcast.
    """
    cell = when(col("few"), col("value")).otherwise(equal_width_bin(col("value")))

    def assign_cells(name: str, values_df: DataFrame) -> DataFrame:
        joined_df = values_df.join(
            broadcast(ranges_df), [key for key in keys if key in values_df.columns]
        )
        return joined_df.select(
            *ranges_df.columns, cell.alias("cell"), col("times").alias(name)
        )

    return (
        union_by_name(
            assign_cells(name, values_df) for name, values_df in datasets.items()
        )
        .groupBy(*ranges_df.columns, "cell")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in datasets))
        .groupBy(*ranges_df.columns)
        .agg(sort_array(collect_list(struct("cell", *datasets))).alias("cells"))
    )


def _dense_bin_counts(dataset_name: str) -> Column:
    """Convert one dataset's sparse ``cells`` to a dense array of ``n_bins`` counts, including empty bins."""

    def get_bin_index(item: Column) -> Column:
        return when(col("few"), equal_width_bin(item["cell"])).otherwise(item["cell"])

    def count_in_bin(index: Column) -> Column:
        return array_sum(
            F.filter("cells", lambda item: get_bin_index(item) == index)[dataset_name]
        ).cast("long")

    return transform(sequence(lit(0), col("n_bins") - 1), count_in_bin)


def _count_bins(
    datasets: dict[str, DataFrame], ranges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute an array of bin counts for each dataset, grouped by ``keys`` and weighted by ``times``."""
    is_categorical = col("few") & (size("cells") <= MAX_CATEGORIES)
    categories = when(is_categorical, col("cells.cell")).alias("categories")
    counts = [
        when(is_categorical, col("cells")[name])
        .otherwise(_dense_bin_counts(name))
        .alias(name)
        for name in datasets
    ]
    return _with_sparse_counts(datasets, ranges_df, keys).select(
        *keys, "low", "high", "n_bins", categories, *counts
    )


def _paired_histograms(
    reference: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    range_stats_df = _compute_value_range(current, keys, "c").join(
        broadcast(_compute_value_range(reference, ["feature"], "r")), "feature"
    )
    ranges_df = range_stats_df.select(
        *keys,
        least("r.low", "c.low").alias("low"),
        greatest("r.high", "c.high").alias("high"),
        _sturges_bins(col("r.n") + col("c.n")).alias("n_bins"),
        (col("r.few") & col("c.few")).alias("few"),
    )
    return _count_bins(
        {"reference": reference, "current": current}, checkpoint(ranges_df), keys
    )


def _unit_weight() -> Column:
    return lit(1).cast("long").alias("times")


def histograms(
    reference: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the ``reference`` and ``current`` count arrays over shared bins for each feature.

    Features with up to ``MAX_CATEGORIES`` distinct values get one bin per value. Others use equal-width bins, with
    the number of bins set by Sturges' rule. Each dataset is scanned twice, and only bin counts are shuffled.
    """
    unpivoted_dfs = (
        unpivot_features(df, features, _unit_weight()) for df in (reference, current)
    )
    return _paired_histograms(*unpivoted_dfs, ["feature"])


def monthly_histograms(
    reference: DataFrame,
    current: DataFrame,
    time_col: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute :func:`histograms` per calendar month (``month_start``) of ``current`` against all of ``reference``."""
    reference_counts_df = (
        unpivot_features(reference, features)
        .groupBy("feature", "value")
        .agg(count("*").alias("times"))
    )
    monthly_df = unpivot_features(
        current, features, utc_month(time_col).alias("month_start"), _unit_weight()
    )
    return _paired_histograms(
        reference_counts_df, monthly_df, ["month_start", "feature"]
    )


def reference_histograms(
    reference: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's ``reference`` counts over bins derived from the reference dataset alone."""
    values_df = unpivot_features(reference, features, _unit_weight())
    ranges_df = _compute_value_range(values_df, ["feature"], "r").select(
        "feature", "r.low", "r.high", _sturges_bins(col("r.n")).alias("n_bins"), "r.few"
    )
    return _count_bins({"reference": values_df}, ranges_df, ["feature"])


def value_statistics(
    reference: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute exact two-sample statistics for each feature, without binning.

    Given the empirical CDFs R and C, ``ks_statistic`` is the maximum of ``|R - C|``, ``wasserstein`` is its
    integral and ``squared_gap`` is the integral of its square. ``current_wins`` is the Mann-Whitney U statistic
    (pairs where the current value is greater, with ties counted as half), and ``tie_term`` is the tie correction
    for its variance. Moments are also included. Unlike in the histograms, a feature with values in only one
    dataset still produces a row, with null comparison statistics.
    """
    combined_df = unpivot_features(
        reference, features, lit(False).alias("is_current")
    ).unionByName(unpivot_features(current, features, lit(True).alias("is_current")))
    is_current = col("is_current")
    counts_df = checkpoint(
        combined_df.groupBy("feature", "value").agg(
            count_if(~is_current).alias("r"), count_if(is_current).alias("c")
        )
    )
    value = col("value")
    r = col("r").cast("double")
    c = col("c").cast("double")
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("r").alias("n_reference"),
        F.sum("c").alias("n_current"),
        try_divide(F.sum(r * value), F.sum(r)).alias("reference_mean"),
        try_divide(F.sum(c * value), F.sum(c)).alias("current_mean"),
    )
    cumulative_df = R.running(
        counts_df,
        ["feature"],
        ["value"],
        r_below=R.total("r", inclusive=False),
        c_below=R.total("c", inclusive=False),
        lower=R.previous("value"),
    )
    # The gap between the CDFs is constant from the previous value up to this one.
    cdf_gap = F.abs(
        try_divide("r_below", "n_reference") - try_divide("c_below", "n_current")
    )
    width = when(cdf_gap == 0, 0.0).otherwise(value - col("lower"))
    return (
        cumulative_df.join(broadcast(totals_df), "feature")
        .groupBy(*totals_df.columns)
        .agg(
            F.max(cdf_gap).alias("ks_statistic"),
            F.sum(cdf_gap * width).alias("wasserstein"),
            F.sum(cdf_gap * cdf_gap * width).alias("squared_gap"),
            F.sum(c * (col("r_below") + r / 2)).alias("current_wins"),
            F.sum((r + c) ** 3 - (r + c)).alias("tie_term"),
            F.sum(r * (value - col("reference_mean")) ** 2).alias("reference_squares"),
            F.sum(c * (value - col("current_mean")) ** 2).alias("current_squares"),
        )
    )


def deciles(
    reference: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the nine approximate deciles per dataset and feature, with a rank error of at most 0.01%."""
    combined_df = unpivot_features(
        reference, features, lit("reference").alias("side")
    ).unionByName(unpivot_features(current, features, lit("current").alias("side")))
    deciles_df = combined_df.groupBy("side", "feature").agg(
        count("*").alias("n_values"),
        percentile_approx(
            "value", [decile / 10 for decile in range(1, 10)], QUANTILE_ACCURACY
        ).alias("deciles"),
    )
    return deciles_df.select(
        "side", "feature", "n_values", posexplode("deciles")
    ).select(
        "side",
        "feature",
        (col("pos") + 1).alias("decile"),
        "n_values",
        col("col").alias("quantile_value"),
    )
