"""Build the labelled session file from the order exports."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from funnelcast.errors import MissingInputError
from funnelcast.functions.draws import DEFAULT_SEED
from funnelcast.plans.orders import order_grain
from funnelcast.plans.reconstruction import ABANDON_RATIO, session_table
from funnelcast.plans.sessions import (
    SESSION_ORDER,
    conversion_profile,
    with_session_time,
)
from funnelcast.plans.staging import STAGING_MODELS, count_unparsed_times
from funnelcast.schemas import FEATURES, LABEL, ORDER_TABLES, validate_required_columns
from funnelcast.session import run_in_parallel
from funnelcast.sources import files
from funnelcast.sources.exports import ParsedExport, Exports
from funnelcast.sources.scratch import scratch_scope
from funnelcast.sources.tables import overwrite_parquet, read_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SessionRecipe:
    """Session build settings. With ``strict``, a malformed record or an unparseable timestamp fails the build."""

    exports: Exports
    seed: int = DEFAULT_SEED
    max_orders: int | None = None
    abandon_ratio: float = ABANDON_RATIO
    strict: bool = False


def build_session_profile(
    counts: DataFrame, source: str, **details: Any
) -> dict[str, Any]:
    """Build a session table's profile from the single-row output of :func:`conversion_profile`."""
    return {
        "source": source,
        **counts.first().asDict(),
        "feature_columns": list(FEATURES),
        "label": LABEL,
        "built_at": datetime.now(UTC).isoformat(),
        **details,
    }


def profile_path(session_path: str) -> str:
    return str(session_path).rstrip("/").removesuffix(".parquet") + "_profile.json"


def build_session_file(
    spark: SparkSession,
    config: SessionRecipe,
    path: str,
    exports: Mapping[str, ParsedExport] | None = None,
) -> dict[str, Any]:
    """Overwrite ``path`` with the sessions sorted by time, write the profile alongside and return the profile.

    Pass ``exports`` to reuse the exports from ``config`` if they have already been read.
    """
    with scratch_scope():
        exports = exports or config.exports.read(spark, strict=config.strict)
        raw_tables = {
            table: validate_required_columns(
                export.rows,
                STAGING_MODELS[table].columns.names,
                config.exports.paths[table],
            )
            for table, export in exports.items()
        }
        staged_tables = [
            STAGING_MODELS[table].apply(raw_tables[table]) for table in ORDER_TABLES
        ]
        n_unparsed, orders = run_in_parallel(
            spark,
            lambda: count_unparsed_times(raw_tables, strict=config.strict),
            lambda: order_grain(*staged_tables, config.max_orders),
        )
        if n_unparsed:
            log.warning(
                "Ignoring %d orders and reviews whose time cannot be read", n_unparsed
            )
        sessions = overwrite_parquet(
            session_table(orders, config.abandon_ratio, config.seed).orderBy(
                *SESSION_ORDER
            ),
            path,
        )

    error_counts = {
        "n_unparsed_times": n_unparsed,
        "n_malformed_records": sum(n for _, n in exports.values()),
    }
    counts = conversion_profile(sessions)
    profile = build_session_profile(
        counts, "order_exports", seed=config.seed, path=str(path), **error_counts
    )
    files.write_json(spark, profile_path(path), profile)
    return profile


def load_or_build_sessions(
    spark: SparkSession,
    path: str,
    config: SessionRecipe | None = None,
    *,
    rebuild: bool = False,
) -> DataFrame:
    """Read the sessions at ``path``, first building them using ``config`` if they are missing or ``rebuild`` is set."""
    if rebuild or not files.has_committed_output(spark, path):
        if config is None:
            raise MissingInputError(
                f"The session file {path} has to be built, but no order exports were given"
            )
        build_session_file(spark, config, path)
    return with_session_time(read_parquet(spark, path, "Session file"))
