"""Skew-tolerant running aggregates over ordered rows.

A standard window sends all rows for a key to one task, which stalls on hot keys (e.g. a best seller or a crawler)
and does not scale to a global ordering. This module splits each large key into ordered *chunks* of similar size:

1. a bounded sample identifies the large keys and their chunk boundaries;
2. the window runs per key and chunk, which is the only shuffle of the full rows;
3. each chunk of a split key is aggregated map-side, and the aggregate of all preceding chunks is broadcast back.

Boundaries are sampled from the data, so a key can be split even if all its rows share one timestamp. They affect
only load balancing, never row order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    signum,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, TimestampType

from funnelcast.operators.projection import with_columns_no_inline
from funnelcast.sources.scratch import count_rows

CHUNK_COLUMN = "_piece"

# MAX_CHUNKS bounds how much data this module samples, collects or broadcasts, regardless of input size.
MAX_CHUNKS = 16_384
MIN_CHUNKS = 8
CHUNKS_PER_PARTITION = 4
MIN_ROWS_PER_CHUNK = 50_000
SAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class Measure:
    """An associative aggregate, defined by functions to accumulate rows and merge partial results."""

    value: Column | str
    inclusive: bool
    accumulate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    pick_by_order: Callable[[Column | str, Column], Column] | None = None

    def summary(self, sort_key: Column) -> Column:
        """Aggregate a whole group without relying on input row order."""
        if self.pick_by_order is None:
            return self.accumulate(self.value)
        return self.pick_by_order(self.value, when(isnotnull(self.value), sort_key))


def total(value: Column | str, *, inclusive: bool = True) -> Measure:
    """Return a running sum that defaults to 0. ``inclusive=False`` excludes the current row."""
    return Measure(
        value, inclusive, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def count(condition: Column | None = None, *, inclusive: bool = True) -> Measure:
    """Return a running count of rows, optionally restricted to those matching ``condition``."""
    return total(
        lit(1) if condition is None else condition.cast("int"), inclusive=inclusive
    )


def minimum(value: Column | str) -> Measure:
    return Measure(value, True, F.min, least)


def largest(value: Column | str) -> Measure:
    return Measure(value, True, F.max, greatest)


def first(value: Column | str) -> Measure:
    """Return the first non-null value up to and including the current row."""
    return Measure(value, True, partial(F.first, ignorenulls=True), coalesce, min_by)


def previous(value: Column | str) -> Measure:
    """Return the last non-null value before the current row."""
    return Measure(
        value,
        False,
        partial(last, ignorenulls=True),
        lambda a, b: coalesce(b, a),
        max_by,
    )


def build_sort_key(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Combine ``columns`` into a sortable struct that round-trips through JSON losslessly."""
    is_timestamp = {
        name: isinstance(rows.schema[name].dataType, TimestampType) for name in columns
    }
    return struct(
        *(
            (unix_micros(name) if is_timestamp[name] else col(name)).alias(name)
            for name in columns
        )
    )


@dataclass(frozen=True)
class ChunkedRows:
    """Rows with a chunk ID in ``CHUNK_COLUMN`` that increases with the sort order within each key.

    ``is_cut`` matches rows whose key spans multiple chunks; it is ``None`` if no key was split.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_rows: int
    is_cut: Column | None

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(CHUNK_COLUMN, *self.keys).orderBy(*self.order)

    def running(self, **measures: Measure) -> ChunkedRows:
        """Add one running aggregate column per measure. Chained calls reuse the same shuffle and sort."""
        within_chunk = {
            n: m.accumulate(m.value).over(_cumulative_window(self.window, m.inclusive))
            for n, m in measures.items()
        }
        rows = self.rows.withColumns(within_chunk)
        carry_cols = {name: f"_carried_{name}" for name in measures}
        if self.is_cut is None:
            rows = rows.withColumns(dict.fromkeys(carry_cols.values(), lit(None)))
        else:
            rows = replace(self, rows=rows).with_piece_values(
                self._earlier_pieces(measures, carry_cols)
            )
        combined = {
            name: m.combine(col(carry_cols[name]), col(name))
            for name, m in measures.items()
        }
        return replace(self, rows=rows.withColumns(combined).drop(*carry_cols.values()))

    def with_piece_values(self, per_chunk: DataFrame) -> DataFrame:
        """Broadcast-join a table with one row per chunk of each split key (at most two rows per chunk boundary)."""
        join_keys = {name: f"_of_{name}" for name in (*self.keys, CHUNK_COLUMN)}
        join_conditions = [
            col(name).eqNullSafe(col(alias)) for name, alias in join_keys.items()
        ]
        per_chunk = broadcast(per_chunk.withColumnsRenamed(join_keys))
        return self.rows.join(per_chunk, join_conditions, "left").drop(
            *join_keys.values()
        )

    def _earlier_pieces(
        self, measures: dict[str, Measure], carry_cols: dict[str, str]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = (
            self.rows.filter(self.is_cut)
            .groupBy(*self.keys, CHUNK_COLUMN)
            .agg(
                *(
                    measure.summary(sort_key).alias(carry_cols[name])
                    for name, measure in measures.items()
                )
            )
        )
        # Without keys, all summaries belong to one window partition. There are few of them, so partition by a
        # value they all share to avoid Spark's warning about moving all data to a single partition.
        partition_cols = self.keys or [signum(CHUNK_COLUMN)]
        preceding_window = _cumulative_window(
            Window.partitionBy(*partition_cols).orderBy(CHUNK_COLUMN), inclusive=False
        )
        return summaries.withColumns(
            {
                carry_cols[name]: measure.accumulate(carry_cols[name]).over(
                    preceding_window
                )
                for name, measure in measures.items()
            }
        )


def _cumulative_window(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _piece_size(rows: DataFrame, n_rows: int) -> int:
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks = min(
        CHUNKS_PER_PARTITION * n_partitions, n_rows // MIN_ROWS_PER_CHUNK, MAX_CHUNKS
    )
    return max(2, n_rows // max(n_chunks, MIN_CHUNKS))


def split_into_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
) -> ChunkedRows:
    """Split every key that exceeds the target chunk size. Empty ``keys`` means a global ordering.

    ``order`` is ascending with nulls first and must be unique within each key. Null keys are treated like any
    other key. ``rows`` is scanned multiple times, so it should come from a table or a checkpoint. Passing an
    estimated ``n_rows`` saves one scan.
    """
    n_rows = n_rows or count_rows(rows)
    # A key's base chunk ID is its hash, halved so adding an offset cannot overflow. Sorting by it is much
    # faster than sorting IDs with a common prefix. Keys with colliding hashes just share chunk boundaries.
    base_chunk_id = shiftright(xxhash64(lit(0), *keys), 1)
    chunked = rows.withColumns(
        {CHUNK_COLUMN: base_chunk_id, "_position": build_sort_key(rows, order)}
    )
    is_split = None
    if boundaries := _sample_chunk_boundaries(chunked, keys, _piece_size(rows, n_rows)):
        is_split = base_chunk_id.isin(list(boundaries))
        chunked = _assign_chunk_ids(
            chunked,
            is_split,
            [boundary for key in sorted(boundaries) for boundary in boundaries[key]],
        )
    return ChunkedRows(
        chunked.select(*rows.columns, CHUNK_COLUMN),
        tuple(keys),
        tuple(order),
        n_rows,
        is_split,
    )


def _sample_chunk_boundaries(
    df: DataFrame, keys: Sequence[str], chunk_size: int
) -> dict[int, list[str]]:
    """Map each large key's base chunk ID to evenly spaced, JSON-encoded boundaries sampled from its rows."""
    stride = max(1, chunk_size // SAMPLES_PER_CHUNK)
    sample = df.filter(xxhash64(*keys, "_position") % stride == 0)
    sorted_positions = f"sort_array(collect_set(struct({CHUNK_COLUMN}, _position)))"
    return dict(
        sample.groupBy(CHUNK_COLUMN)
        .agg(
            expr(
                f"filter({sorted_positions}, (cut, i) -> (i + 1) % {chunk_size // stride} = 0) AS cuts"
            )
        )
        .filter("size(cuts) > 0")
        .selectExpr(CHUNK_COLUMN, "transform(cuts, cut -> to_json(cut))")
        .collect()
    )


def _assign_chunk_ids(
    df: DataFrame, is_split: Column, boundaries: Sequence[str]
) -> DataFrame:
    """For split keys, offset each row's chunk ID by the number of sorted ``boundaries`` at or before the row.

    The binary search is unrolled into one projection per tree level, which keeps it inside generated code.
    Each level references the previous result twice, so the optimizer must be prevented from inlining the levels.
    """
    search_df = df.withColumns(
        {"_sought": struct(CHUNK_COLUMN, "_position"), "_node": when(is_split, 0)}
    )
    level_type = ArrayType(search_df.schema["_sought"].dataType)
    for height in reversed(range(len(boundaries).bit_length())):
        level = from_json(
            lit(f"[{','.join(boundaries[2**height - 1 :: 2 ** (height + 1)])}]"),
            level_type,
        )
        goes_right = when(get(level, col("_node")) <= col("_sought"), 1).otherwise(0)
        search_df = search_df.withColumn("_node", expr("2 * _node") + goes_right)
    assigned = with_columns_no_inline(
        search_df, _found=expr(f"{CHUNK_COLUMN} + coalesce(_node, 0)")
    )
    return assigned.withColumn(CHUNK_COLUMN, col("_found"))


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
    /,
    **measures: Measure,
) -> DataFrame:
    """Add one running aggregate column per measure. See :func:`split_into_chunks` for the arguments."""
    return (
        split_into_chunks(rows, keys, order, n_rows)
        .running(**measures)
        .rows.drop(CHUNK_COLUMN)
    )
