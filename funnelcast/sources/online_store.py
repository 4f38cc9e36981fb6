"""Online feature store holding the latest features per entity, with one table per feature view."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from funnelcast.functions.times import as_utc
from funnelcast.operators.lookup import build_key_filter, hash_bucket
from funnelcast.plans.feature_views import (
    FEATURE_SERVICE,
    FEATURE_VIEWS,
    ROW_TIME,
    SESSION_VIEW,
    FeatureView,
    validate_views,
)
from funnelcast.schemas import STRING, TIMESTAMP, struct_of
from funnelcast.sources import files
from funnelcast.sources.versioned import VersionedTable

# Records whether a row was written by a batch run (with its end time) or by the live stream.
PROVENANCE = struct_of(run_end=TIMESTAMP, origin=STRING)


class OnlineStore:
    """Feature tables with one row per key. Upserts replace the entire row (last write wins), and rows never expire."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self.registry_path = files.join(root, "registry.json")
        self._tables = {
            view.name: VersionedTable(
                spark,
                files.join(root, view.name),
                [view.key],
                StructType([*view.schema, *PROVENANCE]),
                order=hash_bucket(view.key),
            )
            for view in FEATURE_VIEWS
        }

    def register(self, marts: Mapping[str, DataFrame]) -> None:
        """Validate the feature views against their marts and write their definitions to the registry for clients."""
        validate_views(marts)
        registry = {
            "feature_views": [view.definition() for view in FEATURE_VIEWS],
            "feature_services": {
                FEATURE_SERVICE: [view.name for view in FEATURE_VIEWS]
            },
        }
        files.write_json(self.spark, self.registry_path, registry)

    def end_time(self, view: FeatureView) -> datetime | None:
        """Return the end time of the view's last materialization, if any."""
        end = self._tables[view.name].notes.get("end_time")
        return end and datetime.fromisoformat(end)

    def materialize(self, view: FeatureView, mart: DataFrame, end: datetime) -> bool:
        """Upsert the latest mart row per key since the last run. Return False if already materialized up to ``end``.

        The first run uses the view's TTL as its lookback window. The end time is committed together with the rows.
        """
        end, last_end = as_utc(end), self.end_time(view)
        if last_end and last_end >= end:
            return False
        row_time = col(ROW_TIME)
        incremental_df = mart.filter(
            (row_time > last_end if last_end else row_time >= end - view.time_to_live)
            & (row_time <= end)
        )
        self._upsert(view, view.latest_rows(incremental_df), "batch", end)
        return True

    def backfill(self, view: FeatureView, mart: DataFrame) -> None:
        """Upsert the latest mart row per key, regardless of age."""
        self._upsert(view, view.latest_rows(mart), "batch")

    def push_sessions(self, states_df: DataFrame) -> None:
        """Upsert live session states. Expects one row per session."""
        self._upsert(SESSION_VIEW, states_df, "live")

    def read(self, view: FeatureView) -> DataFrame:
        """Return the view's rows, or an empty DataFrame if it has never been written."""
        return self._tables[view.name].read()

    def look_up(self, view: FeatureView, keys_df: DataFrame) -> DataFrame:
        """Return the view's rows for the keys in ``keys_df``. Smaller key sets scan less data."""
        return self._tables[view.name].read(keeping=build_key_filter(keys_df, view.key))

    def _upsert(
        self, view: FeatureView, df: DataFrame, origin: str, end: datetime | None = None
    ) -> None:
        updates_df = df.select(
            *view.schema.names,
            lit(end).cast(TIMESTAMP).alias("run_end"),
            lit(origin).alias("origin"),
        )
        self._tables[view.name].upsert(
            updates_df, end and {"end_time": end.isoformat()}
        )
