"""Time-based train/test splitting of sessions and class weighting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from funnelcast.operators.ranks import find_tail_boundary
from funnelcast.plans.sessions import SESSION_ORDER, with_session_time
from funnelcast.schemas import LABEL, validate_required_columns

TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"


def _prepare_sessions(sessions_df: DataFrame) -> DataFrame:
    return validate_required_columns(
        with_session_time(sessions_df), SESSION_ORDER, "the sessions"
    )


def with_split(
    sessions_df: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add a ``split`` column, holding out the latest ``test_fraction`` of sessions to avoid temporal leakage.

    Finds the split boundary without sorting the rows. Fails if either split would be empty.
    """
    sessions_df = _prepare_sessions(sessions_df)
    boundary = find_tail_boundary(sessions_df, SESSION_ORDER, test_fraction)
    return sessions_df.withColumn("split", when(boundary.head, TRAIN).otherwise(TEST))


def split_by_time(
    sessions_df: DataFrame, holdout_fraction: float = TEST_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Return the older and newer sessions, split as in :func:`with_split`. Either DataFrame may be empty."""
    sessions_df = _prepare_sessions(sessions_df)
    boundary = find_tail_boundary(
        sessions_df, SESSION_ORDER, holdout_fraction, allow_empty=True
    )
    return sessions_df.filter(boundary.head), sessions_df.filter(boundary.tail)


def balanced_weight(n_rows: int, n_positive: int) -> Column:
    """Return the row weight that gives both classes the same total weight."""
    return lit(n_rows) / (
        2.0 * when(col(LABEL) == 1, n_positive).otherwise(n_rows - n_positive)
    )


def with_class_weight(split_df: DataFrame) -> DataFrame:
    """Add a balanced ``class_weight`` to each training row."""
    is_train = col("split") == TRAIN
    counts = (
        split_df.filter(is_train).agg(count("*"), count_if(col(LABEL) == 1)).first()
    )
    return split_df.withColumn("class_weight", when(is_train, balanced_weight(*counts)))
