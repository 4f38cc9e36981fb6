"""Running cart value per session.

An add-to-cart increases the cart value by the price. A checkout sets it to the price, but only if it is at most 0.

Without negative prices, a positive cart value stays positive. It then equals the sum of all adds, plus the price of
a checkout that made it positive before any add did, and built-in aggregates can compute it. With negative prices,
whether a checkout takes effect can depend on floating-point rounding. Such sessions use a sequential *fold*: only
their cart steps are streamed, in order, through a Python loop.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, when
from pyspark.sql.types import StructType

from funnelcast.operators import running as R
from funnelcast.schemas import DOUBLE, struct_of

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values of the ``_action`` column.
KEEP, ADD, CHECK_OUT = 0, 1, 2

_FOLD_INPUTS = ["_opens", "_action", "price"]


def added_price() -> Column:
    return when(col("_action") == ADD, col("price"))


def opening_price() -> Column:
    """For a step that would make an empty cart positive, return its contribution excluding :func:`added_price`."""
    is_positive_step = (col("_action") != KEEP) & (col("price") > 0)
    return when(
        is_positive_step, when(col("_action") == CHECK_OUT, col("price")).otherwise(0.0)
    )


def cart_measures() -> dict[str, R.Measure]:
    return {"_added": R.total(added_price()), "_opening": R.first(opening_price())}


def closed_form_cart_value() -> Column:
    """Compute the cart value from :func:`cart_measures`. Valid only for sessions without negative prices."""
    return coalesce("_opening", lit(0.0)) + coalesce("_added", lit(0.0))


def _fold_cart_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cart_value = 0.0
    for batch in batches:
        cart_values = []
        for is_first_step, action, price in zip(
            *(batch[name].to_numpy(False).tolist() for name in _FOLD_INPUTS)
        ):
            if is_first_step:
                cart_value = 0.0
            if action == ADD:
                cart_value += price
            elif cart_value <= 0:
                cart_value = price
            cart_values.append(cart_value)
        yield batch.drop_columns(_FOLD_INPUTS).append_column(
            "_folded", pa.array(cart_values, pa.float64())
        )


def fold_cart_values(
    steps: DataFrame,
    key: str,
    order: Sequence[str],
    also: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the cart value after each cart step, for sessions with a negative price or a step matching ``also``.

    Returns only the ``key``, ``order`` and ``keep`` columns, plus the value in ``_folded``. Each session is streamed
    through a single task and does not need to fit in memory.
    """
    cart_steps = steps.filter(col("_action") != KEEP)
    is_negative = col("price") < 0
    session_keys = cart_steps.filter(
        is_negative if also is None else is_negative | also
    ).select(col(key).alias("_chosen"))
    projected = cart_steps.select(key, *order, *keep, "_action", "price")
    fold_input = projected.join(
        session_keys, col(key) == col("_chosen"), "left_semi"
    ).withColumn(
        "_opens", row_number().over(Window.partitionBy(key).orderBy(*order)) == 1
    )
    schema = StructType(
        [*fold_input.drop(*_FOLD_INPUTS).schema, *struct_of(_folded=DOUBLE)]
    )
    return fold_input.sortWithinPartitions(key, *order).mapInArrow(
        _fold_cart_batches, schema
    )
