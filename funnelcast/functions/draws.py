"""Deterministic random sampling based on a hash of the row key.

Unlike ``rand()``, the results are unaffected by partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log1p,
    shiftrightunsigned,
    xxhash64,
)

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash a key to 64 pseudorandom bits. Different salts give independent samples."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from ``[0, 1)``."""
    return shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) / float(2**53)


def categorical(uniform_col: str, probabilities: Mapping[str | int, float]) -> Column:
    """Sample an outcome using the uniform values in ``uniform_col``. The last gets the remaining probability mass."""
    *outcomes, last_outcome = probabilities
    cdf = accumulate(probabilities.values())
    cases = " ".join(
        f"WHEN `{uniform_col}` < {bound}D THEN {outcome!r}"
        for outcome, bound in zip(outcomes, cdf)
    )
    return expr(f"CASE {cases} ELSE {last_outcome!r} END")


def poisson(uniform_col: str, mean: float) -> Column:
    """Sample a Poisson count using the uniform values in ``uniform_col``. Intended for small means."""
    probabilities = [math.exp(-mean)]
    while len(probabilities) <= mean or probabilities[-1] > 2**-53:
        probabilities.append(probabilities[-1] * mean / len(probabilities))
    return categorical(uniform_col, dict(enumerate(probabilities)))


def exponential(uniform_col: str, mean: float) -> Column:
    return -mean * log1p(-col(uniform_col))


def uniform_int(uniform_col: Column, low: int, high: int) -> Column:
    """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
    return floor(uniform_col * (high - low + 1)) + low
