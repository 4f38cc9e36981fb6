"""Histograms with fixed bounds, stored as one cumulative count column per bound.

The counts are additive across rows, so a sliding window can sum them instead of retaining the raw values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, get, lit, try_divide, when


@dataclass(frozen=True)
class Buckets:
    """Histogram buckets with ascending, inclusive upper bounds, followed by an unbounded overflow bucket."""

    bounds: tuple[float, ...]

    @property
    def columns(self) -> list[str]:
        return [f"up_to_bound_{index}" for index in range(1, len(self.bounds) + 1)]

    def counts(self, value: Column) -> list[Column]:
        """Return the aggregate expressions that produce :attr:`columns`."""
        return [
            count_if(value <= bound).alias(name)
            for bound, name in zip(self.bounds, self.columns)
        ]

    def number_of(self, value: Column) -> Column:
        """Return the 1-based index of the bucket containing ``value``."""
        return sum(((value > bound).cast("int") for bound in self.bounds), lit(1))

    def bound_of(self, index: Column) -> Column:
        """Return a bucket's upper bound, or null for the overflow bucket."""
        return get(lit(list(self.bounds)), index - 1)

    def quantile(self, probability: float, total_count: Column) -> Column:
        """Estimate a quantile by interpolating in the first bucket to reach its rank, capped at the last bound."""
        rank = probability * total_count
        quantile = when(total_count == 0, None)
        lower, previous_count = 0.0, lit(0)
        for upper, cumulative_count in zip(self.bounds, map(col, self.columns)):
            fraction = try_divide(
                rank - previous_count, cumulative_count - previous_count
            )
            quantile = quantile.when(
                cumulative_count >= rank, lower + (upper - lower) * fraction
            )
            lower, previous_count = upper, cumulative_count
        return quantile.otherwise(lower)
