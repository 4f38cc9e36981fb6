"""Load the raw tables and build the staging views and feature marts from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from funnelcast.errors import MissingInputError
from funnelcast.jobs.session_file import (
    SessionRecipe,
    build_session_profile,
    load_or_build_sessions,
    profile_path,
)
from funnelcast.operators.projection import union_by_name
from funnelcast.plans.feature_views import FEATURE_VIEWS, ROW_TIME
from funnelcast.plans.marts import FEATURE_MARTS, Mart
from funnelcast.plans.retrieval import training_set
from funnelcast.plans.sessions import conversion_profile
from funnelcast.plans.staging import STAGING_MODELS
from funnelcast.schemas import (
    LONG,
    SCHEMAS,
    SESSIONS,
    STRING,
    TIMESTAMP,
    validate_required_columns,
)
from funnelcast.session import run_in_parallel
from funnelcast.sources import files
from funnelcast.sources.exports import (
    ParsedExport,
    normalize_raw_types,
    replace_empty_with_null,
)
from funnelcast.sources.scratch import scratch_scope
from funnelcast.sources.tables import overwrite_parquet
from funnelcast.sources.warehouse import MARTS, RAW, STAGING, Warehouse


def load_raw_tables(
    warehouse: Warehouse,
    config: SessionRecipe,
    session_path: str,
    *,
    rebuild: bool = False,
    exports: Mapping[str, ParsedExport] | None = None,
) -> list[str]:
    """Overwrite the five raw tables with the exports from ``config`` and the session file. Return the table names.

    The session file is built first if needed. All inputs are validated before any table is written.
    Pass ``exports`` to reuse the exports from ``config`` if they have already been read.
    """
    spark = warehouse.spark
    exports = exports or config.exports.read(spark, strict=config.strict)
    tables = {
        name: replace_empty_with_null(export.rows) for name, export in exports.items()
    }
    tables[SESSIONS] = load_or_build_sessions(
        spark, session_path, config, rebuild=rebuild
    )
    for name, df in tables.items():
        validate_required_columns(df, STAGING_MODELS[name].columns.names, name)
    schema_casts = {
        field.name: col(field.name).cast(field.dataType) for field in SCHEMAS[SESSIONS]
    }
    tables[SESSIONS] = tables[SESSIONS].withColumns(schema_casts)
    run_in_parallel(
        spark,
        *(
            partial(warehouse.replace, RAW, name, normalize_raw_types(df))
            for name, df in tables.items()
        ),
    )
    return [warehouse.name(RAW, name) for name in tables]


def create_staging_view(warehouse: Warehouse, raw_table: str) -> DataFrame:
    """Create or replace the staging view for a raw table."""
    model = STAGING_MODELS[raw_table]
    raw_df = warehouse.table(RAW, raw_table)
    return warehouse.define_view(
        STAGING, model.name, model.view_sql(raw_df, warehouse.name(RAW, raw_table))
    )


def refresh_marts(warehouse: Warehouse) -> list[str]:
    """Refresh the five staging views, rebuild the four marts in parallel and return the mart names."""
    if missing := [
        warehouse.name(RAW, table)
        for table in STAGING_MODELS
        if not warehouse.has(RAW, table)
    ]:
        raise MissingInputError(f"Raw tables not found: {', '.join(missing)}")
    staging_views = {
        table: create_staging_view(warehouse, table) for table in STAGING_MODELS
    }

    def rebuild_mart(mart: Mart) -> None:
        with scratch_scope():
            warehouse.replace(
                MARTS, mart.name, mart.build(staging_views), order=ROW_TIME
            )

    run_in_parallel(
        warehouse.spark, *(partial(rebuild_mart, mart) for mart in FEATURE_MARTS)
    )
    return [warehouse.name(MARTS, mart.name) for mart in FEATURE_MARTS]


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {mart.name: warehouse.table(MARTS, mart.name) for mart in FEATURE_MARTS}


def retrieve_training_set(
    warehouse: Warehouse, max_sessions: int | None = None
) -> DataFrame:
    """Return all staged sessions, or the latest ``max_sessions``, with their point-in-time features."""
    return training_set(
        create_staging_view(warehouse, SESSIONS), read_marts(warehouse), max_sessions
    )


def export_training_set(
    warehouse: Warehouse, path: str, max_sessions: int | None = None
) -> DataFrame:
    """Write the training set as a session file with its profile alongside, and return the sessions."""
    sessions = overwrite_parquet(retrieve_training_set(warehouse, max_sessions), path)
    profile = build_session_profile(
        conversion_profile(sessions), "warehouse", path=str(path)
    )
    files.write_json(warehouse.spark, profile_path(path), profile)
    return sessions


def _time_range(column: Column | None) -> list[Column]:
    time_col = lit(None).cast(TIMESTAMP) if column is None else column
    return [F.min(time_col).alias("min_time"), F.max(time_col).alias("max_time")]


def profile_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Compute row, null and character counts and the timestamp range of each raw column in one scan per table."""

    def profile_table(table: str) -> DataFrame:
        df, column_stats = warehouse.table(RAW, table), []
        for field in df.schema:
            column = col(f"`{field.name}`")
            n_chars = (
                coalesce(F.sum(length(column)), lit(0))
                if field.dataType == STRING
                else lit(None)
            )
            column_stats.append(
                struct(
                    lit(field.name).alias("column_name"),
                    count("*").alias("n_rows"),
                    count_if(column.isNull()).alias("n_nulls"),
                    n_chars.cast(LONG).alias("n_chars"),
                    *_time_range(column if field.dataType == TIMESTAMP else None),
                )
            )
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(table).alias("table_name"), inline("columns")
        )

    return union_by_name(map(profile_table, STAGING_MODELS))


def profile_warehouse_models(warehouse: Warehouse) -> DataFrame:
    """Compute the row count, distinct key count and timestamp range of each staging view and mart."""

    def profile_model(
        layer: str, model_name: str, key_col: str, time_col: str | None
    ) -> DataFrame:
        return warehouse.table(layer, model_name).agg(
            lit(model_name).alias("model"),
            lit(layer).alias("layer"),
            count("*").alias("n_rows"),
            count_distinct(key_col).alias("n_keys"),
            *_time_range(time_col and col(time_col)),
        )

    view_stats = [
        profile_model(STAGING, model.name, model.entity_id, model.time)
        for model in STAGING_MODELS.values()
    ]
    mart_stats = [
        profile_model(MARTS, view.mart, view.key, ROW_TIME) for view in FEATURE_VIEWS
    ]
    return union_by_name(view_stats + mart_stats)
