"""Null handling and numeric helpers. The library always represents missing values as null, never NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, nanvl, trim, try_divide, when
from pyspark.sql.types import ArrayType, DataType, StringType

_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None).cast("double"))


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a finite double in ASCII decimal or scientific notation, returning null if invalid.

    A plain cast would also accept surrounding whitespace, ``nan``, ``inf``, ``1d`` and hexadecimal floats.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def coerce_to_double(value: Column, data_type: DataType) -> Column:
    """Coerce a number, a string or an array's first element to double, returning null if missing or invalid."""
    if isinstance(data_type, ArrayType):
        return coerce_to_double(get(value, 0), data_type.elementType)
    if isinstance(data_type, StringType):
        return parse_double(trim(value))
    return nan_to_null(value.try_cast("double"))
