"""Distribution of this package to Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from funnelcast.sources import files
from funnelcast.sources.scratch import get_application_folder

_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute the package so executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        # A package imported from an archive was already distributed via ``--py-files``.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = files.join(get_application_folder(spark), "funnelcast-workers.zip")
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
