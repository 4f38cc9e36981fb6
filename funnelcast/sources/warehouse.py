"""The warehouse: catalog schemas for raw tables, staging views and feature marts."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelcast.errors import InvalidInput, MissingInputError
from funnelcast.schemas import validate_required_columns
from funnelcast.sources import files
from funnelcast.sources.versioned import VersionedTable

RAW = "raw"
STAGING = "staging"
MARTS = "marts"


class Warehouse:
    """Tables under ``root``, registered in the catalog as ``<prefix><layer>.<table>``.

    New data is written to a separate folder before the catalog location is updated. A table is therefore
    never dropped, truncated or partially written, and dependent views keep working. The files are the source
    of truth, so a Spark session without a persistent catalog can still find every table.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if not f"{prefix}{RAW}".isidentifier():
            raise InvalidInput(
                f"Schema prefix must consist of letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._schemas: set[str] = set()
        self._published: dict[str, int] = {}
        self._catalog_lock = Lock()

    def name(self, layer: str, table: str) -> str:
        return f"{self.prefix}{layer}.{table}"

    def has(self, layer: str, table: str) -> bool:
        return self._stored(layer, table).exists() or self.spark.catalog.tableExists(
            self.name(layer, table)
        )

    def table(self, layer: str, table: str) -> DataFrame:
        versioned_table = self._stored(layer, table)
        if versioned_table.exists():
            self._publish(layer, table, versioned_table)
        elif not self.has(layer, table):
            raise MissingInputError(
                f"Warehouse table not found: {self.name(layer, table)}"
            )
        return self.spark.table(self.name(layer, table))

    def revision(self, layer: str, table: str) -> str:
        """Return a revision ID that changes on every replace, or an empty string if the table was never written."""
        return ",".join(self._stored(layer, table).current().folders)

    def replace(
        self, layer: str, table: str, rows: DataFrame, order: str | None = None
    ) -> None:
        """Create or overwrite the table. Columns can be added but not dropped, since views may depend on them.

        Each file is sorted by the ``order`` column to enable data skipping.
        """
        versioned_table = self._stored(layer, table, order)
        if versioned_table.exists():
            existing_schema = StructType.fromJson(versioned_table.current().schema)
            validate_required_columns(
                rows,
                existing_schema.names,
                f"the new rows of {self.name(layer, table)}",
            )
            rows = rows.withColumns(
                {c.name: rows[f"`{c.name}`"].cast(c.dataType) for c in existing_schema}
            )
        versioned_table.replace(rows)
        self._publish(layer, table, versioned_table)

    def attach(self, layer: str, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table, without copying it."""
        name = self.name(layer, table)
        location = _quote_sql_literal(files.qualify_path(self.spark, path))
        self._create_schema(layer)
        if not self.spark.catalog.tableExists(name):
            columns_ddl = schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet LOCATION {location}"
            )
            return
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        existing_columns = self.spark.table(name).columns
        if new_columns := StructType(
            [column for column in schema if column.name not in existing_columns]
        ):
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
            )

    def define_view(self, layer: str, view: str, query: str) -> DataFrame:
        self._create_schema(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {query}")
        return self.spark.table(self.name(layer, view))

    def _stored(
        self, layer: str, table: str, order: str | None = None
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, files.join(self.root, layer, table), order=order
        )

    def _publish(self, layer: str, table: str, versioned_table: VersionedTable) -> None:
        with self._catalog_lock:
            version = versioned_table.current()
            if self._published.get(versioned_table.path) != version.number:
                (folder,) = version.folders
                self.attach(
                    layer,
                    table,
                    files.join(versioned_table.path, folder),
                    StructType.fromJson(version.schema),
                )
                self._published[versioned_table.path] = version.number

    def _create_schema(self, layer: str) -> None:
        if layer not in self._schemas:
            location = _quote_sql_literal(files.join(self.root, layer))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
            )
            self._schemas.add(layer)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
