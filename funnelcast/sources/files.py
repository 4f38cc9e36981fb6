"""Utilities for small files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from funnelcast.errors import MissingInputError


def join(base_path: str, *parts: str) -> str:
    return "/".join([str(base_path).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Skip checksum sidecar files so that local JSON files can be edited by hand.
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the immediate subfolders of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [
        join(path, entry.getPath().getName())
        for entry in entries
        if entry.isDirectory()
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_committed_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists, is non-empty and has no ``_temporary`` folder from an unfinished Spark write."""
    return (
        exists(spark, path)
        and size_in_bytes(spark, path) > 0
        and not exists(spark, join(path, "_temporary"))
    )


def validate_paths_exist(spark: SparkSession, what: str, *paths: str) -> None:
    """Raise :class:`MissingInputError` listing any ``paths`` that do not exist."""
    missing = [str(path) for path in paths if not exists(spark, path)]
    if missing:
        raise MissingInputError(f"{what} not found: {', '.join(missing)}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, overwrite: bool = True
) -> None:
    """Write to a temporary file next to ``path`` and rename it, so readers never see a partial write.

    If ``overwrite`` is false, an existing file is left unchanged and :class:`FileExistsError` is raised.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(
        fs.makeQualified(hadoop_path).getParent(), f".{uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.valueOf(
        "OVERWRITE" if overwrite else "NONE"
    )
    try:
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, rename_options
        )
    except Py4JJavaError as error:
        fs.delete(temp_path, False)
        if not overwrite and fs.exists(hadoop_path):
            raise FileExistsError(path) from error
        raise


def write_text(
    spark: SparkSession, path: str, text: str, *, overwrite: bool = True
) -> None:
    write_bytes(spark, path, text.encode(), overwrite=overwrite)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(
    spark: SparkSession, path: str, content: Any, *, overwrite: bool = True
) -> None:
    write_text(spark, path, json.dumps(content, indent=2) + "\n", overwrite=overwrite)


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash file metadata under ``paths`` to detect added, removed or rewritten files without reading their content."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


class ManagedFolder:
    """A folder with a unique random name. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = join(parent, self.name)

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        _, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs = hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
