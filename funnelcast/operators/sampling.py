"""Seeded, exact-size sampling that is deterministic regardless of input order or partitioning."""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, try_divide

from funnelcast.errors import InvalidInput
from funnelcast.functions.draws import random_bits, uniform
from funnelcast.operators import running as R
from funnelcast.operators.ranks import get_last_n_rows

# Fixed-point scale: weights are summed as integers so the result is independent of summation order.
_UNITS_PER_WEIGHT = float(2**60)


def sample_exactly(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement by their unique ``key``, or return all if there are fewer."""
    n_rows = df.count()
    if n_rows <= n:
        return df
    with_draws = df.withColumn("_draw", uniform(seed, "sample", key))
    # Keep the rows with the highest random draws. Pre-filter to likely candidates to reduce the data sorted.
    candidates = with_draws.filter(
        col("_draw") >= 1 - (n + 8 * math.sqrt(n) + 32) / n_rows
    )
    return get_last_n_rows(
        candidates if candidates.count() >= n else with_draws, ["_draw", key], n
    ).drop("_draw")


def systematic_resample(
    df: DataFrame, key: str, weight_col: str, ratio: float, seed: int
) -> DataFrame:
    """Allocate ``round(ratio * n)`` draws with replacement across ``n`` rows, in proportion to ``weight_col``.

    Uses systematic resampling: rows are ordered randomly and selected at evenly spaced points along their
    cumulative weight. Adds ``expected_copies``, ``copies`` (the number of times the row was drawn) and
    ``first_draw`` (the zero-based index of its first draw).
    """
    if ratio < 0:
        raise InvalidInput(f"The number of draws per row cannot be negative: {ratio}")
    scaled_weight = col(weight_col) * _UNITS_PER_WEIGHT
    weighted = df.withColumns(
        {
            "_length": scaled_weight.cast("decimal(28, 0)"),
            "_place": random_bits(seed, "resample", key),
        }
    )
    n_rows, total_weight = weighted.agg(
        count("*"), F.sum("_length").cast("double")
    ).first()
    n_draws = round(n_rows * ratio)
    offset = random.Random(seed).random()

    def count_draws_before(cumulative_weight: Column) -> Column:
        fraction = try_divide(cumulative_weight.cast("double"), lit(total_weight))
        return least(floor(fraction * n_draws + offset), lit(n_draws))

    accumulated = R.running(
        weighted, [], ["_place", key], n_rows, _end=R.total("_length")
    )
    first_draw = count_draws_before(col("_end") - col("_length"))
    return accumulated.select(
        *df.columns,
        try_divide(scaled_weight * n_draws, lit(total_weight)).alias("expected_copies"),
        (count_draws_before(col("_end")) - first_draw).alias("copies"),
        first_draw.alias("first_draw"),
    )
