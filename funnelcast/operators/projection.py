"""DataFrame union, construction and projection helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_summary_df(
    spark: SparkSession, metrics: Mapping[str, Any], schema: StructType
) -> DataFrame:
    """Create a single-row DataFrame from a job's summary metrics."""
    values = [
        lit(metrics[field.name]).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return spark.range(1, numPartitions=1).select(*values)


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so the optimizer cannot inline their expressions into downstream filters."""
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))
