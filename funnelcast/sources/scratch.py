"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
import time
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from funnelcast.errors import InvalidInput
from funnelcast.sources.files import ManagedFolder, qualify_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_COUNT_WAIT_SECONDS = 0.5

_written: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()
_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_application_lock = Lock()
_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def validate_shared_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path``, or raise if it would resolve to a different folder on each cluster node.

    On a cluster, relative paths on the local file system are rejected. Absolute local paths only trigger a warning,
    because Spark cannot tell whether they are on a shared mount.
    """
    if not _is_local_mode(spark) and qualify_path(spark, path).startswith("file:"):
        if not str(path).removeprefix("file:").startswith("/"):
            raise InvalidInput(
                f"{description} {path} is on each machine's own disk. Name a folder that all of them share"
            )
        warnings.warn(
            f"{description} {path} must be mounted on every machine of the cluster",
            stacklevel=2,
        )
    return str(path)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the system temp folder in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local_mode(spark):
        raise InvalidInput(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's folder under the checkpoint root. It is deleted on exit."""
    key = (spark.sparkContext.applicationId, get_checkpoint_root(spark))
    with _application_lock:
        if key not in _application_folders:
            _application_folders[key] = ManagedFolder(
                spark, validate_shared_path(spark, key[1], "Scratch"), "funnelcast"
            )
            _application_folders[key].remove_at_exit()
        return _application_folders[key].path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up by the enclosing :func:`scratch_scope` or otherwise on application exit."""
    folder = ManagedFolder(spark, get_application_folder(spark), prefix)
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder.path


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Set a checkpoint folder if none is configured. Iterative algorithms need one to truncate RDD lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_application_folder(spark))


def checkpoint(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` and truncate its lineage, optionally reading it back in another ``session``.

    Uses Parquet because downstream steps usually need only a count or a few columns.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    observation = Observation()
    rows.observe(observation, expr("count(*) AS n_rows")).write.options(
        **_NO_SUCCESS_MARKER_OPTIONS
    ).parquet(path)
    checkpointed_df = (
        (session or rows.sparkSession).read.schema(rows.schema).parquet(path)
    )
    _written[checkpointed_df] = observation
    return checkpointed_df


def get_observed_row_count(*dfs: DataFrame) -> int | None:
    """Return the total row count observed while checkpointing ``dfs``, or None if any of them is not a checkpoint.

    Counts arrive as listener events, which can be dropped under load, so this also returns None after a short timeout.
    """
    observations = [_written.get(df) for df in dfs]
    deadline = time.monotonic() + _COUNT_WAIT_SECONDS
    if not all(observations):
        return None
    while not all(
        observation._jo.future().isCompleted() for observation in observations
    ):
        if time.monotonic() > deadline:
            return None
        time.sleep(0.005)
    return sum(observation.get["n_rows"] for observation in observations)


def count_rows(rows: DataFrame) -> int:
    observed_count = get_observed_row_count(rows)
    return rows.count() if observed_count is None else observed_count


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so long-running jobs do not accumulate them."""
    scope_folders: list[ManagedFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()
