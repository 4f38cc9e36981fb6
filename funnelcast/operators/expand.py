"""Row replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

CHUNK_ROWS = 16_384


def repeat_rows(rows: DataFrame, count_col: str, number: str) -> DataFrame:
    """Repeat each row by the count in ``count_col``, adding a zero-based copy index in column ``number``.

    Rows with more than ``CHUNK_ROWS`` copies are first split into chunks and repartitioned to avoid skew; all
    other rows are exploded without a shuffle. ``rows`` is scanned twice.
    """
    last_index = col(count_col).cast("long") - 1
    unchunked = rows.filter(col(count_col).between(1, CHUNK_ROWS)).withColumn(
        "_from", lit(0).cast("long")
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = (
        rows.filter(col(count_col) > CHUNK_ROWS)
        .withColumn("_from", explode(sequence(lit(0), last_index, lit(CHUNK_ROWS))))
        .repartition(n_partitions, "_from", *rows.columns)
    )
    copy_indices = sequence("_from", least(last_index, col("_from") + CHUNK_ROWS - 1))
    return unchunked.unionByName(chunked).select(
        *rows.columns, explode(copy_indices).alias(number)
    )
