"""Atomic replace and upsert on plain Parquet folders."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from funnelcast.errors import MissingInputError
from funnelcast.operators.lookup import BUCKET_COLUMN, RowFilter
from funnelcast.operators.projection import union_by_name
from funnelcast.schemas import BOOLEAN, INT, struct_of
from funnelcast.sources import files

TOMBSTONE_COLUMN = "_removed"

MAX_FOLDERS = 8
# Scans skip whole Parquet pages, so sorted tables use small pages for finer-grained data skipping.
SORTED_PAGE_ROWS = 512


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table snapshot. For each key, later folders override earlier ones."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    schema: dict[str, Any] | None = None


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)
        if TOMBSTONE_COLUMN in rows.columns
        else rows
    )


class VersionedTable:
    """A table that gives readers a consistent snapshot, even during a write or after a writer crashes.

    Each write goes to a new folder and is committed by a small numbered JSON manifest that lists that
    folder. The manifest also stores ``notes`` metadata, so a job's bookmark is committed atomically with its
    data. An upsert writes only the changed rows; folders are compacted as they accumulate.

    ``key`` is required to upsert, and ``schema`` to read the table as empty before its first write. Each file is
    sorted by ``order`` to enable data skipping. ``order`` is either a column name or an expression, which is
    stored as ``BUCKET_COLUMN`` for the filters from :func:`funnelcast.operators.lookup.build_key_filter`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        order: Column | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._order = order
        self._empty = self._known = TableVersion(
            key=list(key), schema=schema and schema.jsonValue()
        )
        self._written: list[files.ManagedFolder] = []

    def current(self) -> TableVersion:
        """Return the latest version, using exponential search from the cached version."""
        number, step = self._known.number, 1
        while step:
            if files.exists(self.spark, self._version_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._known = self.version(number)
        return self._known

    def version(self, number: int) -> TableVersion:
        if number in (0, self._known.number):
            return self._known if number else self._empty
        return TableVersion(**files.read_json(self.spark, self._version_path(number)))

    def exists(self) -> bool:
        return self.current().number > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self.current().notes

    def read(
        self, version: TableVersion | None = None, keeping: RowFilter | None = None
    ) -> DataFrame:
        """Read the table. ``keeping`` filters before the merge, so it must keep all of a key's rows or none."""
        version = version or self.current()
        if version.schema is None:
            raise MissingInputError(f"Table not found: {self.path}")
        return _drop_tombstones(self._merged(version, version.folders, keeping))

    def replace(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        self._remove_superseded()
        folder = self._write(rows)
        self._commit(lambda _: [folder], rows.schema, notes)

    def upsert(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """For each key in ``rows``, replace all stored rows with the incoming ones.

        A row whose optional ``TOMBSTONE_COLUMN`` is true also replaces the stored rows, but is excluded from reads.
        """
        folder = self._write(rows)
        version = self._commit(
            lambda folders: [*folders, folder],
            rows.drop(TOMBSTONE_COLUMN).schema,
            notes,
        )
        if len(version.folders) > MAX_FOLDERS:
            self._compact(version)

    def superseded_folders(self) -> list[str]:
        """Return folders referenced only by older versions. They can be deleted once their last reader finishes."""
        current = self.current()
        old_folders = {
            folder
            for number in range(1, current.number)
            for folder in self.version(number).folders
        }
        paths = (
            files.join(self.path, folder)
            for folder in sorted(old_folders.difference(current.folders))
        )
        return [path for path in paths if files.exists(self.spark, path)]

    def _merged(
        self,
        version: TableVersion,
        folders: Sequence[str],
        keeping: RowFilter | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        read_schema = StructType(
            [*schema, *struct_of(**{TOMBSTONE_COLUMN: BOOLEAN, BUCKET_COLUMN: INT})]
        )
        columns = [*schema.names, TOMBSTONE_COLUMN]
        base, *deltas = (
            self.spark.read.schema(read_schema).parquet(files.join(self.path, f))
            for f in folders
        )
        keeping = keeping or (lambda rows: rows)
        if not deltas:
            return keeping(base).select(*columns)
        changes = keeping(
            union_by_name(
                delta.withColumn("_layer", lit(i)) for i, delta in enumerate(deltas)
            )
        )
        with_max_layer = changes.withColumn(
            "_newest", F.max("_layer").over(Window.partitionBy(*version.key))
        )
        # The base is usually much larger than the deltas, so anti-join it and keep it out of the window.
        unchanged = (
            keeping(base).join(changes, version.key, "left_anti").select(*columns)
        )
        return unchanged.unionByName(
            with_max_layer.filter("_layer = _newest").select(*columns)
        )

    def _compact(self, version: TableVersion) -> None:
        """Compact the delta folders, merging them into the base only if they exceed a quarter of its size."""
        self._remove_superseded()
        base_size, *delta_sizes = (
            files.size_in_bytes(self.spark, files.join(self.path, f))
            for f in version.folders
        )
        to_compact = (
            version.folders if 4 * sum(delta_sizes) > base_size else version.folders[1:]
        )
        rows = self._merged(version, to_compact)
        compacted_folder = self._write(
            _drop_tombstones(rows) if to_compact == version.folders else rows
        )

        def replace_compacted_folders(folders: list[str]) -> list[str]:
            if not set(to_compact) <= set(folders):
                return folders
            start = folders.index(to_compact[0])
            return [
                *folders[:start],
                compacted_folder,
                *folders[start + len(to_compact) :],
            ]

        self._commit(replace_compacted_folders, None, None)

    def _write(self, rows: DataFrame) -> str:
        folder = files.ManagedFolder(self.spark, self.path, "rows")
        self._written.append(folder)
        order = self._order
        if isinstance(order, Column):
            rows = rows.withColumn(BUCKET_COLUMN, order)
            order = BUCKET_COLUMN
        if order is None:
            rows.write.parquet(folder.path)
        else:
            writer = rows.sortWithinPartitions(order).write.option(
                "parquet.page.row.count.limit", SORTED_PAGE_ROWS
            )
            writer.parquet(folder.path)
        return folder.name

    def _commit(
        self,
        update_folders: Callable[[list[str]], list[str]],
        schema: StructType | None,
        notes: Mapping[str, Any] | None,
    ) -> TableVersion:
        """Commit the next version with optimistic concurrency, retrying from the latest version on conflict."""
        while True:
            base_version = self.current()
            new_version = TableVersion(
                number=base_version.number + 1,
                folders=update_folders(base_version.folders),
                key=base_version.key,
                notes={**base_version.notes, **(notes or {})},
                schema=schema.jsonValue() if schema else base_version.schema,
            )
            try:
                files.write_json(
                    self.spark,
                    self._version_path(new_version.number),
                    asdict(new_version),
                    overwrite=False,
                )
            except FileExistsError:
                continue
            self._known = new_version
            return new_version

    def _remove_superseded(self) -> None:
        """Delete folders written by this instance that an earlier compaction or replace superseded.

        The delay gives readers one full cycle to finish. Folders from other writers and runs are never deleted.
        """
        active_folders = self.current().folders
        for folder in [
            folder for folder in self._written if folder.name not in active_folders
        ]:
            folder.remove()
            self._written.remove(folder)

    def _version_path(self, number: int) -> str:
        return files.join(self.path, "_versions", f"{number:012d}.json")
