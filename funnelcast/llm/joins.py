"""Skew-tolerant joins on integer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, broadcast

from funnelcast.sources.scratch import checkpoint, count_rows

MAX_BROADCAST_IDS = 4_000_000


def skew_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` with few rows per key, allowing Spark to split skewed partitions.

    Adaptive query execution only splits a partition if both sides come directly from a shuffle, which is skipped for a
    table just grouped by the join keys. Joining on the bitwise complements of the keys forces both sides to shuffle.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        bitwise_not(key) == bitwise_not(alias) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Checkpoint a single-column DataFrame of ids for a semi or anti join with documents.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling the document text. Larger sets use a shuffle join.
    """
    ids = checkpoint(ids)
    return broadcast(ids) if count_rows(ids) <= MAX_BROADCAST_IDS else ids
