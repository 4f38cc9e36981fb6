"""P-values for test statistics, computed with the special functions in Commons Math, which ships with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    java_method,
    lit,
    sequence,
    try_divide,
    when,
)

from funnelcast.functions.values import clamp, finite_or_null, nan_to_null

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [
        coalesce(finite_or_null(arg.cast("double")), lit(float("nan"))) for arg in args
    ]
    return nan_to_null(
        java_method(
            lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"),
            lit(method_name),
            *double_args,
        ).cast("double")
    )


def normal_p(z: Column) -> Column:
    """Return the two-sided p-value for a z-score."""
    return _call_special_function("Erf", "erfc", F.abs(z) / 2**0.5)


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for a t-statistic with ``dof`` degrees of freedom."""
    return _call_special_function(
        "Beta", "regularizedBeta", try_divide(dof, dof + t * t), dof / 2, lit(0.5)
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2, statistic / 2
    )
    return when((dof == 0) | (statistic <= 0), 1.0).otherwise(p_value)


def kolmogorov_p_value(scaled_distance: Column) -> Column:
    """Return the asymptotic Kolmogorov tail probability. For distances below 0.2 it equals 1 to twelve digits."""
    series = aggregate(
        sequence(lit(1), lit(100)),
        lit(0.0),
        lambda acc, k: acc
        + 2 * F.pow(lit(-1.0), k - 1) * exp(-2 * (k * scaled_distance) ** 2),
    )
    return when(scaled_distance < 0.2, 1.0).otherwise(clamp(series, 0.0, 1.0))
