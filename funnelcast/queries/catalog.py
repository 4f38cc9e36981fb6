"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelcast.queries import (
    drift,
    events,
    features,
    models,
    reconstruction,
    service,
    serving,
    streams,
    warehouse,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            warehouse,
            reconstruction,
            features,
            events,
            streams,
            serving,
            models,
            drift,
            service,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
