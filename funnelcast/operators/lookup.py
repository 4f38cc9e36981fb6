"""Key lookups for skewed data or inputs of very different sizes.

Lookup tables are stored sorted by ``BUCKET_COLUMN``, a small integer derived from each row's key or timestamp.
A lookup pushes a bucket predicate down to the scan, which uses Parquet page statistics to skip the rest of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
)

BUCKET_COLUMN = "_slot"
# The bucket count also bounds how much a lookup collects to the driver.
N_BUCKETS = 2**16
MAX_SKIPPED_RANGES = 128
MAX_BROADCAST_KEY_BYTES = 64 * 2**20

_BYTES_PER_BROADCAST_ROW = 64

RowFilter = Callable[[DataFrame], DataFrame]


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the string ``key``, to a ``table`` with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle, and
    a table just grouped by the join key would skip its shuffle. Casting the keys to binary gives the same
    matches and forces both sides to shuffle. Spark's size threshold decides whether the table is broadcast.
    If it is not, both sides sort by the key's hash first, which is much faster than sorting IDs with a common prefix.
    """
    left_key = col(key).cast("binary")
    right_key = col("_key")
    table = table.withColumn("_key", left_key).drop(key)
    return rows.join(
        table, [xxhash64(left_key) == xxhash64(right_key), left_key == right_key], how
    ).drop("_key")


def to_bucket(number: Column) -> Column:
    return pmod(number, lit(N_BUCKETS)).cast("int")


def hash_bucket(key: str | Column) -> Column:
    return to_bucket(xxhash64(key))


def _build_pushdown_predicate(buckets: Iterable[int]) -> Column:
    """Build a predicate matching at least ``buckets``, using only comparisons that can be pushed down to Parquet."""
    gaps = (
        gap
        for gap in pairwise([-1, *sorted(buckets), N_BUCKETS])
        if gap[1] - gap[0] > N_BUCKETS // 1024
    )
    widest_gaps = nlargest(MAX_SKIPPED_RANGES, gaps, key=lambda gap: gap[1] - gap[0])
    outside_gaps = " AND ".join(
        f"({BUCKET_COLUMN} <= {lower} OR {BUCKET_COLUMN} >= {upper})"
        for lower, upper in widest_gaps
    )
    return expr(f"{BUCKET_COLUMN} IS NULL OR ({outside_gaps or 'true'})")


def build_key_filter(
    wanted: DataFrame, key: str | Column, bucket: Column | None = None
) -> RowFilter:
    """Build a filter for rows whose string ``key`` occurs in ``wanted``. ``bucket`` defaults to the key's hash bucket.

    Key sets up to ``MAX_BROADCAST_KEY_BYTES`` are broadcast to avoid shuffling rows that will be filtered out.
    Larger key sets use a shuffle join.
    """
    bucket = hash_bucket(key) if bucket is None else bucket
    key = col(key) if isinstance(key, str) else key

    @cache
    def get_predicate_and_keys() -> tuple[Column, DataFrame]:
        keys = (
            wanted.select(
                key.cast("binary").alias("_wanted"), bucket.alias(BUCKET_COLUMN)
            )
            .dropna()
            .distinct()
        )
        buckets, n_bytes = keys.agg(
            collect_set(BUCKET_COLUMN),
            F.sum(length("_wanted") + _BYTES_PER_BROADCAST_ROW),
        ).first()
        keys = keys.drop(BUCKET_COLUMN)
        return _build_pushdown_predicate(buckets), (
            broadcast(keys) if (n_bytes or 0) <= MAX_BROADCAST_KEY_BYTES else keys
        )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        bucket_predicate, keys = get_predicate_and_keys()
        return df.filter(bucket_predicate).join(
            keys, key.cast("binary") == col("_wanted"), "left_semi"
        )

    return filter_by_keys
