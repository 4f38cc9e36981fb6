"""Strict timestamp parsing and UTC calendar arithmetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    left,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark's parser accepts surrounding whitespace and short fields, so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_EXPORT_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d\z"
_ISO_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not as system local time."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def parse_export_timestamp_sql(col_name: str) -> str:
    """Build SQL that parses ``col_name`` as UTC, yielding null unless it is exactly ``YYYY-MM-DD HH:MM:SS``.

    The expression is a string so that it can be embedded in catalog view definitions.
    """
    return f"CASE WHEN `{col_name}` RLIKE r'{_EXPORT_TIMESTAMP_PATTERN}' THEN try_cast(`{col_name}` || 'Z' AS TIMESTAMP_LTZ) END"


def parse_export_timestamp(col_name: str) -> Column:
    return expr(parse_export_timestamp_sql(col_name))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or a UTC offset. Return null for any other input."""
    length = F.length(text)
    # Apply offsets manually because Spark rejects those beyond 18 hours.
    local_time = concat(left(text, length - 6), lit("Z")).try_cast("timestamp_ltz")
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    utc_time = add_interval(local_time, -sign * offset_minutes, MINUTE)
    timestamp = when(text.endswith("Z"), text.try_cast("timestamp_ltz")).otherwise(
        utc_time
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS+00:00``, including six-digit microseconds only when nonzero."""
    micros = pmod(unix_micros(timestamp), lit(to_micros(SECOND)))
    second_of_day = pmod(to_period_index(timestamp, SECOND), lit(DAY // SECOND)).cast(
        "int"
    )
    utc_time = timestamp_add(
        "SECOND", second_of_day, utc_day(timestamp).cast("timestamp_ntz")
    )
    return concat(
        translate(utc_time.cast("string"), " ", "T"),
        when(
            micros != 0, concat(lit("."), lpad(micros.cast("string"), 6, "0"))
        ).otherwise(""),
        lit("+00:00"),
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def to_period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor_divide(unix_micros(timestamp), to_micros(period))


def from_period_index(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period at ``index``."""
    return timestamp_micros(index * to_micros(period))


def truncate_to_period(timestamp: Column | str, period: timedelta) -> Column:
    return from_period_index(to_period_index(timestamp, period), period)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(to_period_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    return trunc(utc_day(timestamp), "month")


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the signed, fractional number of units from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def add_interval(timestamp: Column | str, count: Column, unit: timedelta) -> Column:
    """Add a whole number of units to ``timestamp``."""
    return timestamp_micros(
        unix_micros(timestamp) + count.cast("long") * to_micros(unit)
    )
