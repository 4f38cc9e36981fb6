"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import Any
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelcast.queries import sql
from funnelcast.schemas import SCHEMAS

BASE_TIME = datetime(2024, 12, 29)


def at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset. Like all test timestamps, the result is a naive datetime in UTC."""
    return BASE_TIME + timedelta(**offset)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(folder: Path, name: str, rows: Iterable[dict | tuple]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet")
    return str(folder / f"{name}.parquet")


def make_message(
    offset: int,
    session: str,
    kind: str,
    time: datetime,
    received: datetime | None = None,
    **payload_fields: Any,
) -> dict:
    payload = {
        "session_id": session,
        "customer_id": "u1",
        "product_id": "p1",
        "event_type": kind,
        "event_ts": time.replace(tzinfo=UTC).isoformat(),
        **payload_fields,
    }
    return {
        "log_offset": offset,
        "received_at": received or time,
        "session_key": session,
        "payload": json.dumps(payload),
    }


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_normalized_arrow(result).to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (index, f"{value + 0.0:.5e}")
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def _values_equal(a: Any, b: Any) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance of 1e-9. NaN never compares equal."""
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_records(actual)), key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, first (found, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order."""
    actual, expected = _to_normalized_arrow(actual), _to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert_rows_equal(actual, (tuple(row.values()) for row in expected.to_pylist()))


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str | Path, name: str) -> pa.Table:
    """Run the library's named SQL query in DuckDB and return the result."""
    return run_sql(data_dir, sql.build_statement(name))


@contextmanager
def settings(spark: SparkSession, **values: Any) -> Iterator[None]:
    """Temporarily override ``spark.sql.*`` options. Double underscores in keyword names map to dots."""
    overrides = {
        "spark.sql." + name.replace("__", "."): value for name, value in values.items()
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_plan_field(df: DataFrame, name: str) -> list[str]:
    return [
        line.removeprefix(f"{name}: ")
        for line in get_query_plan(df).splitlines()
        if line.startswith(f"{name}: ")
    ]


@dataclass
class ExecutionMetrics:
    """Spark execution metrics: rows read from files per task, rows shuffled, and operators across all query plans."""

    read_by_task: list[int] = field(default_factory=list)
    rows_shuffled: int = 0
    operators: set[str] = field(default_factory=set)


@contextmanager
def recorded_work(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Write a Spark event log to ``folder`` while the block runs. The yielded metrics are populated on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_name = uuid4().hex
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield (metrics := ExecutionMetrics())
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open() as log:
        for line in log:
            metrics.operators.update(re.findall(r'"nodeName":"(\w+)', line))
            if '"SparkListenerTaskEnd"' in line[:40] and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                metrics.read_by_task.append(
                    task_metrics["Input Metrics"]["Records Read"]
                )
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def crashing(
    owner: Any, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch ``owner.name`` to raise ``SimulatedCrash`` if ``when(*args)`` is true; assert that the block raises it."""
    original = getattr(owner, name)

    def maybe_crash(*args: Any, **kwargs: Any) -> Any:
        if when(*args):
            raise SimulatedCrash(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, maybe_crash), pytest.raises(SimulatedCrash):
        yield
