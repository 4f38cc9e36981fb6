"""Rank-based row selection, deduplication and splitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    to_json,
    xxhash64,
)

from funnelcast.errors import InvalidInput
from funnelcast.operators.running import (
    CHUNK_COLUMN,
    ChunkedRows,
    split_into_chunks,
    build_sort_key,
)
from funnelcast.schemas import TIMESTAMP
from funnelcast.sources.scratch import checkpoint

# Spark's top-k runs its final merge in a single task, so use it only up to this many rows.
TOP_K_ROWS = 10_000


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    # Spark sorts by the grouping keys before and after the shuffle. Hashes compare much faster than IDs with a common prefix.
    deduplicated = df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(
        agg_func(value_struct, struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, with all columns. Partial aggregation shuffles only one row per key per task."""
    return _deduplicate_by_key(df, keys, order, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return _deduplicate_by_key(df, keys, order, min_by)


class Boundary(NamedTuple):
    """Predicates for rows at or before a split point (``head``) and after it (``tail``)."""

    head: Column
    tail: Column


def _find_boundary(chunks: ChunkedRows, n: int) -> Boundary:
    """Find the boundary after the n-th row. Only the chunk containing that row is shuffled and sorted."""
    for chunk_id, size in sorted(chunks.rows.groupBy(CHUNK_COLUMN).count().collect()):
        if n <= size:
            break
        n -= size
    sort_key = build_sort_key(chunks.rows, chunks.order)
    ranked = chunks.rows.filter(col(CHUNK_COLUMN) == chunk_id).select(
        sort_key.alias("position"), row_number().over(chunks.window).alias("rank")
    )
    ((boundary_json,),) = (
        ranked.filter(col("rank") == n).select(to_json("position")).collect()
    )
    boundary_key = from_json(lit(boundary_json), ranked.schema["position"].dataType)

    # An explicit predicate on the leading sort column lets Parquet skip row groups on either side.
    name = chunks.order[0]
    leading_col = col(name)
    cutoff = (
        timestamp_micros(boundary_key[name])
        if chunks.rows.schema[name].dataType == TIMESTAMP
        else boundary_key[name]
    )
    return Boundary(
        head=(leading_col.isNull() | (leading_col <= cutoff))
        & (sort_key <= boundary_key),
        tail=(cutoff.isNull() | (leading_col >= cutoff)) & (sort_key > boundary_key),
    )


def find_boundary_after(df: DataFrame, order: Sequence[str], n: int) -> Boundary:
    """Find the boundary after the n-th row. ``order`` must be unique and ``df`` must have at least ``n`` rows."""
    return _find_boundary(split_into_chunks(df.select(*order), [], order), n)


def find_tail_boundary(
    df: DataFrame, order: Sequence[str], fraction: float, *, allow_empty: bool = False
) -> Boundary:
    """Find the boundary before the last ``fraction`` of rows, rounded up. ``order`` must be unique.

    Raises ``InvalidInput`` if either side would be empty, unless ``allow_empty`` is set.
    """
    chunks = split_into_chunks(df.select(*order), [], order)
    n_head = math.floor(chunks.n_rows * (1 - Fraction(str(fraction))))
    if 0 < n_head < chunks.n_rows:
        return _find_boundary(chunks, n_head)
    if not allow_empty:
        raise InvalidInput(
            f"Splitting {fraction} off {chunks.n_rows} rows leaves one side empty"
        )
    return Boundary(head=lit(n_head > 0), tail=lit(n_head <= 0))


def get_last_n_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` rows by a unique ``order``, or all rows if there are fewer. Scales to any ``n``."""
    if n < 0:
        raise InvalidInput(f"A row limit cannot be negative: {n}")
    if n <= TOP_K_ROWS:
        return df.orderBy(*map(desc, order)).limit(n)
    df = checkpoint(df)
    chunks = split_into_chunks(df.select(*order), [], order)
    return (
        df
        if chunks.n_rows <= n
        else df.filter(_find_boundary(chunks, chunks.n_rows - n).tail)
    )
