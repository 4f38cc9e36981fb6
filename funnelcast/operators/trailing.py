"""Rolling sums over a trailing time window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros, when

from funnelcast.functions.times import to_micros
from funnelcast.operators import running as R
from funnelcast.sources.scratch import count_rows


def trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    lookback: timedelta,
    **values: Column,
) -> DataFrame:
    """For each row, sum ``values`` over preceding rows with the same key that are at most ``lookback`` older.

    Rows are ordered by ``(time_col, tie_break_col)``. A row with a null key has no preceding rows.

    A sliding frame would recompute the whole window for every row. Instead, each value is added to a running
    total and subtracted just after ``lookback`` has elapsed, so the cost is independent of the key's event rate.
    Use integers or decimals so that additions and subtractions cancel exactly.
    """
    has_key = lit(True)
    for key in keys:
        has_key &= col(key).isNotNull()
    deltas = {f"_change_{name}": when(has_key, value) for name, value in values.items()}

    additions = df.withColumns(
        {"_at": unix_micros(time_col), "_leaves": lit(False), **deltas}
    )
    retractions = df.filter(has_key).select(
        *keys,
        tie_break_col,
        (unix_micros(time_col) + to_micros(lookback)).alias("_at"),
        lit(True).alias("_leaves"),
        *((-delta).alias(name) for name, delta in deltas.items()),
    )
    totals = R.running(
        additions.unionByName(retractions, allowMissingColumns=True),
        keys,
        ["_at", "_leaves", tie_break_col],
        2 * count_rows(df),
        **{name: R.total(f"_change_{name}", inclusive=False) for name in values},
    )
    return totals.filter(~col("_leaves")).select(*df.columns, *values)
