"""Registry of feature drift detection methods, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nullif, sqrt, try_divide, when

from funnelcast.errors import InvalidInput
from funnelcast.functions import divergences, significance
from funnelcast.monitoring.distributions import histograms, value_statistics

DEFAULT_METHOD = "psi"
DISTANCE_THRESHOLD = 0.1
SIGNIFICANCE_LEVEL = 0.05
MIN_STDDEV = 0.001


@dataclass(frozen=True)
class DriftMethod:
    """A drift ``statistic`` computed from the output of ``summary``. Hypothesis tests also define a ``p_value``."""

    summary: Callable[..., DataFrame]
    statistic: Callable[[], Column]
    p_value: Callable[[Column], Column] | None = None

    @property
    def default_threshold(self) -> float:
        return SIGNIFICANCE_LEVEL if self.p_value else DISTANCE_THRESHOLD

    def verdict(self, threshold: float | None = None) -> Column:
        """Flag drift when a test's p-value is below the threshold, or a distance is at or above it."""
        threshold = self.default_threshold if threshold is None else threshold
        return (
            col("p_value") < threshold
            if self.p_value
            else col("statistic") >= threshold
        )


def _make_histogram_method(
    distance: Callable[[Column, Column], Column],
    p_value: Callable[[Column], Column] | None = None,
) -> DriftMethod:
    return DriftMethod(
        histograms, lambda: distance(col("reference"), col("current")), p_value
    )


def _homogeneity_p_value(statistic: Column) -> Column:
    return significance.chi_square_p_value(
        statistic, divergences.degrees_of_freedom(col("reference"), col("current"))
    )


def _n_values() -> Column:
    return (col("n_reference") + col("n_current")).cast("double")


def _n_pairs() -> Column:
    return nullif(col("n_reference").cast("double") * col("n_current"), lit(0.0))


def _standardise(difference: Column, variance: Column) -> Column:
    """Divide by the standard error, floored so zero variance gives 0 for no difference and an extreme score otherwise."""
    return difference / sqrt(greatest(variance, lit(1e-200)))


def _normalised_wasserstein() -> Column:
    reference_stddev = sqrt(try_divide("reference_squares", "n_reference"))
    return col("wasserstein") / greatest(reference_stddev, lit(MIN_STDDEV))


def _mean_shift() -> Column:
    return when(col("ks_statistic") == 0, 0.0).otherwise(
        col("current_mean") - col("reference_mean")
    )


def _student_t() -> Column:
    pooled_variance = try_divide(
        col("reference_squares") + col("current_squares"), _n_values() - 2
    )
    return _standardise(_mean_shift(), pooled_variance * _n_values() / _n_pairs())


def _pooled_z() -> Column:
    """Compute the pooled z-statistic. For a binary feature, this is the two-proportion z-test."""
    ss_between = _mean_shift() ** 2 * _n_pairs() / _n_values()
    return _standardise(
        _mean_shift(),
        (col("reference_squares") + col("current_squares") + ss_between) / _n_pairs(),
    )


def _mann_whitney_p_value(wins: Column) -> Column:
    n = _n_values()
    variance = _n_pairs() / 12 * (n + 1 - try_divide("tie_term", n * (n - 1)))
    corrected_diff = F.abs(wins - _n_pairs() / 2) - 0.5
    return when(corrected_diff <= 0, 1.0).otherwise(
        significance.normal_p(_standardise(corrected_diff, variance))
    )


def _ks_p_value(distance: Column) -> Column:
    return significance.kolmogorov_p_value(distance * sqrt(_n_pairs() / _n_values()))


METHODS = {
    "psi": _make_histogram_method(divergences.psi),
    "kl_div": _make_histogram_method(divergences.kullback_leibler),
    "jensenshannon": _make_histogram_method(divergences.jensen_shannon),
    "hellinger": _make_histogram_method(divergences.hellinger),
    "total_variation": _make_histogram_method(divergences.total_variation),
    "wasserstein": DriftMethod(value_statistics, _normalised_wasserstein),
    "energy": DriftMethod(value_statistics, lambda: sqrt(2 * col("squared_gap"))),
    "chisquare": _make_histogram_method(divergences.chi_square, _homogeneity_p_value),
    "g_test": _make_histogram_method(divergences.g_statistic, _homogeneity_p_value),
    "ks": DriftMethod(value_statistics, lambda: col("ks_statistic"), _ks_p_value),
    "mannw": DriftMethod(
        value_statistics,
        lambda: when(_n_pairs() > 0, col("current_wins")),
        _mann_whitney_p_value,
    ),
    "t_test": DriftMethod(
        value_statistics,
        _student_t,
        lambda t: significance.student_t_p_value(t, _n_values() - 2),
    ),
    "z": DriftMethod(value_statistics, _pooled_z, significance.normal_p),
}
TESTS = tuple(name for name, method in METHODS.items() if method.p_value)
DISTANCES = tuple(name for name in METHODS if name not in TESTS)


def get_drift_method(name: str) -> DriftMethod:
    if name not in METHODS:
        raise InvalidInput(
            f"Unknown drift method {name!r}; choose from {', '.join(METHODS)}"
        )
    return METHODS[name]
