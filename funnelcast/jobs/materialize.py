"""Materialize the feature marts into the online store."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from funnelcast.jobs.warehouse import read_marts
from funnelcast.operators.projection import union_by_name
from funnelcast.plans.feature_views import FEATURE_VIEWS, ROW_TIME
from funnelcast.schemas import FEATURES, PARENT_IDS
from funnelcast.session import run_in_parallel
from funnelcast.sources.online_store import OnlineStore
from funnelcast.sources.warehouse import Warehouse


def materialize(warehouse: Warehouse, store: OnlineStore, end: datetime) -> list[str]:
    """Register the feature views, upsert their rows up to ``end`` and return the names of the updated views.

    Each view tracks its own end time, so an interrupted run can be resumed by rerunning it.
    """
    marts = read_marts(warehouse)
    store.register(marts)
    updated = run_in_parallel(
        store.spark,
        *(partial(store.materialize, v, marts[v.mart], end) for v in FEATURE_VIEWS),
    )
    return [
        view.name for view, was_updated in zip(FEATURE_VIEWS, updated) if was_updated
    ]


def read_online_tables(store: OnlineStore) -> DataFrame:
    """Union all online tables into one row per ``feature_view`` and ``entity_key``. Other views' columns are null."""
    tables = (
        store.read(view)
        .withColumnRenamed(view.key, "entity_key")
        .withColumn("feature_view", lit(view.name))
        for view in FEATURE_VIEWS
    )
    return union_by_name(tables).select(
        "feature_view", "entity_key", ROW_TIME, *PARENT_IDS, *FEATURES, "run_end"
    )
