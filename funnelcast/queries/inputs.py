"""Input readers and workspace setup for the built-in queries."""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.warehouse import refresh_marts
from funnelcast.jobs.workspace import Workspace
from funnelcast.plans.events import decode_events
from funnelcast.plans.staging import STAGING_MODELS
from funnelcast.schemas import MESSAGES, SCHEMAS
from funnelcast.sources.scratch import new_scratch_path
from funnelcast.sources.tables import read_table, table_path
from funnelcast.sources.topics import FolderTopic
from funnelcast.sources.warehouse import RAW

# Sale period covered by the messages and requests in the standard tables. Used only as ``as_of`` defaults.
SALE_START = datetime(2024, 12, 29, tzinfo=UTC)
SALE_END = datetime(2025, 1, 1, tzinfo=UTC)


def read_staged_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return STAGING_MODELS[table].apply(read_table(spark, data_dir, table))


def read_staged_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    return [read_staged_table(spark, data_dir, table) for table in tables]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(table_path(data_dir, MESSAGES)).read(spark)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(table_path(data_dir, MESSAGES)).stream(spark)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_events(read_messages(spark, data_dir))


def create_empty_workspace(spark: SparkSession) -> Workspace:
    return Workspace(
        spark,
        new_scratch_path(spark, "workspace"),
        schema_prefix=f"scratch_{uuid4().hex[:12]}_",
    )


def create_workspace_with_raw_tables(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace whose raw tables point directly to the files in ``data_dir``."""
    workspace = create_empty_workspace(spark)
    for table in STAGING_MODELS:
        workspace.warehouse.attach(
            RAW, table, table_path(data_dir, table), SCHEMAS[table]
        )
    return workspace


def create_workspace_with_marts(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = create_workspace_with_raw_tables(spark, data_dir)
    refresh_marts(workspace.warehouse)
    return workspace
