"""As-of joins and point-in-time aggregates.

Both sides are unioned into one timeline per key and processed in a single pass. This costs one sort, whereas a
range join would compare every pair of rows within a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from funnelcast.functions.times import to_micros
from funnelcast.operators import running as R
from funnelcast.sources.scratch import checkpoint, get_observed_row_count


def _union_and_accumulate(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    strict: bool,
    n_rows: int | None,
    **measures: R.Measure,
) -> DataFrame:
    """For each left row, compute ``measures`` over the right rows up to its ``_at``. Nulls never match."""
    left_side_order = 0 if strict else 2

    def add_sort_columns(df: DataFrame, side_order: int) -> DataFrame:
        # Order within a side and timestamp is irrelevant; the hash lets tied rows be split across chunks.
        return df.withColumns(
            {"_turn": lit(side_order), "_spread": F.hash(*df.columns)}
        )

    timeline = add_sort_columns(left, left_side_order).unionByName(
        add_sort_columns(right.dropna(subset=[*keys, "_at"]), 1),
        allowMissingColumns=True,
    )
    accumulated = R.running(
        timeline, keys, ["_at", "_turn", "_spread"], n_rows, **measures
    )
    return (
        accumulated.filter(col("_turn") == left_side_order)
        .select(*left.columns, *measures)
        .drop("_at")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    prefer: Sequence[str] = (),
    strict: bool = False,
    forward: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key, returned in the struct column ``match``.

    The match is the latest row at or before the left timestamp or, with ``forward``, the earliest at or after
    it. ``strict`` excludes equal timestamps and ``within`` sets an inclusive tolerance. Ties are broken by the
    smallest ``prefer`` values. ``match`` holds all right columns except ``keys`` and ``prefer``, with nulls
    preserved. Both sides are scanned multiple times, so they should come from tables or checkpoints.
    """
    direction = -1 if forward else 1
    right_at = direction * unix_micros(right_time)
    row = struct(*(name for name in right.columns if name not in (*keys, *prefer)))
    candidate = struct((-right_at).alias("distance"), *prefer, row.alias("row"))
    joined = _union_and_accumulate(
        left.withColumn("_at", direction * unix_micros(left_time)),
        right.select(*keys, right_at.alias("_at"), candidate.alias("_candidate")),
        keys,
        strict,
        get_observed_row_count(left, right),
        match=R.minimum("_candidate"),
    )
    match = col("match.row")
    if within is not None:
        distance = F.abs(unix_micros(left_time) - unix_micros(match[right_time]))
        match = when(distance <= to_micros(within), match)
    return joined.withColumn("match", match)


def sum_prior_values(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    **values: Column,
) -> DataFrame:
    """For each left row, sum ``values`` over strictly earlier right rows with the same key.

    ``left`` is scanned multiple times. ``right`` is scanned once and pre-aggregated by key and timestamp.
    """
    sums = (F.sum(value).alias(f"_new_{name}") for name, value in values.items())
    per_timestamp = checkpoint(
        right.groupBy(*keys, unix_micros(right_time).alias("_at")).agg(*sums)
    )
    return _union_and_accumulate(
        left.withColumn("_at", unix_micros(left_time)),
        per_timestamp,
        keys,
        strict=True,
        n_rows=get_observed_row_count(left, per_timestamp),
        **{name: R.total(f"_new_{name}") for name in values},
    )
