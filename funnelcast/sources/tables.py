"""Batch and streaming I/O for Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from funnelcast.schemas import SCHEMAS, validate_required_columns
from funnelcast.sources import files


def table_path(data_dir: str, table: str) -> str:
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_parquet(
    spark: SparkSession,
    path: str,
    description: str,
    required_columns: Iterable[str] = (),
) -> DataFrame:
    """Read a Parquet file or folder with its stored schema. Raise if the path or a required column is missing."""
    files.validate_paths_exist(spark, description, path)
    return validate_required_columns(
        spark.read.parquet(str(path)), required_columns, str(path)
    )


def read_with_schema(
    spark: SparkSession, path: str, description: str, schema: StructType
) -> DataFrame:
    """Read and cast the columns in ``schema``. A missing column raises instead of being read as null."""
    df = read_parquet(spark, path, description, schema.names)
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet data at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or folder as a stream, oldest file first."""
    files.validate_paths_exist(spark, "Stream source", path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.is_file(spark, path):
        return reader.option("recursiveFileLookup", True).parquet(str(path))
    # The streaming file source requires a folder or glob, so build a glob that matches only this file.
    parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
    return reader.parquet(
        files.join(
            parent_dir, "{" + re.sub(r"([\\{}\[\]*?,])", r"\\\1", file_name) + "}"
        )
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), SCHEMAS[table])
