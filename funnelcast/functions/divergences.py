"""Divergences and test statistics between two histograms, each an array of counts over the same bins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    greatest,
    lit,
    log,
    sqrt,
    transform,
    when,
    zip_with,
)

EMPTY_BIN_PROPORTION = 0.0001


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def proportions(counts: Column) -> Column:
    return transform(counts, lambda count: count / array_sum(counts))


def smoothed_proportions(counts: Column) -> Column:
    """Return bin proportions, using a small epsilon for empty bins so that logarithms stay finite.

    The epsilon is always smaller than every nonzero proportion.
    """
    min_proportion = array_min(F.filter(counts, lambda count: count > 0)) / array_sum(
        counts
    )
    epsilon = when(
        min_proportion <= EMPTY_BIN_PROPORTION, min_proportion / 1e6
    ).otherwise(EMPTY_BIN_PROPORTION)
    return transform(proportions(counts), lambda p: when(p > 0, p).otherwise(epsilon))


def _zip_sum(
    a: Column, b: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    return array_sum(zip_with(a, b, term_fn))


def _relative_entropy_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def psi_term(reference_share: Column, current_share: Column) -> Column:
    return (reference_share - current_share) * log(reference_share / current_share)


def psi(reference: Column, current: Column) -> Column:
    """Compute the population stability index (PSI)."""
    return _zip_sum(
        smoothed_proportions(reference), smoothed_proportions(current), psi_term
    )


def kullback_leibler(reference: Column, current: Column) -> Column:
    return _zip_sum(
        smoothed_proportions(reference),
        smoothed_proportions(current),
        _relative_entropy_term,
    )


def jensen_shannon(reference: Column, current: Column) -> Column:
    def bin_term(r: Column, c: Column) -> Column:
        return (
            _relative_entropy_term(r, (r + c) / 2)
            + _relative_entropy_term(c, (r + c) / 2)
        ) / 2

    return sqrt(
        greatest(
            _zip_sum(proportions(reference), proportions(current), bin_term), lit(0.0)
        )
    )


def hellinger(reference: Column, current: Column) -> Column:
    return sqrt(
        _zip_sum(
            proportions(reference),
            proportions(current),
            lambda r, c: (sqrt(r) - sqrt(c)) ** 2,
        )
        / 2
    )


def total_variation(reference: Column, current: Column) -> Column:
    return (
        _zip_sum(
            proportions(reference), proportions(current), lambda r, c: F.abs(r - c)
        )
        / 2
    )


def _homogeneity_statistic(
    reference: Column, current: Column, cell_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``cell_fn(observed, expected)`` over both histograms, with expected counts from the pooled distribution."""
    weight = array_sum(reference) / (array_sum(reference) + array_sum(current))

    def bin_term(r: Column, c: Column) -> Column:
        return when(
            r + c > 0, cell_fn(r, (r + c) * weight) + cell_fn(c, (r + c) * (1 - weight))
        ).otherwise(0.0)

    return _zip_sum(reference, current, bin_term)


def chi_square(reference: Column, current: Column) -> Column:
    return _homogeneity_statistic(
        reference,
        current,
        lambda observed, expected: (observed - expected) ** 2 / expected,
    )


def g_statistic(reference: Column, current: Column) -> Column:
    return 2 * _homogeneity_statistic(reference, current, _relative_entropy_term)


def degrees_of_freedom(reference: Column, current: Column) -> Column:
    return _zip_sum(reference, current, lambda r, c: (r + c > 0).cast("double")) - 1
