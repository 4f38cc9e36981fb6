"""Storage layout for the data and artifacts shared by a deployment's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from funnelcast.jobs.train import REFERENCE_FILE
from funnelcast.sources import files
from funnelcast.sources.online_store import OnlineStore
from funnelcast.sources.scratch import validate_shared_path
from funnelcast.sources.warehouse import Warehouse


class Workspace:
    """The standard folder layout under one root. Workspaces that share a catalog need different schema prefixes."""

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = "") -> None:
        self.spark = spark
        self.root = validate_shared_path(spark, root, "The workspace")
        self.session_file = self.path("sessions.parquet")
        self.warehouse = Warehouse(spark, self.path("warehouse"), schema_prefix)
        self.store = OnlineStore(spark, self.path("online_store"))
        self.model_folder = self.path("model")
        self.drift_reference = files.join(self.model_folder, REFERENCE_FILE)
        self.score_requests = self.path("score_requests")
        self.drift_report = self.path("drift_report.json")

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def table_paths(self) -> list[str]:
        """Return the paths of all warehouse and online store tables."""
        parents = [
            *files.list_subfolders(self.spark, self.warehouse.root),
            self.store.root,
        ]
        return [
            table_path
            for parent in parents
            for table_path in files.list_subfolders(self.spark, parent)
        ]
