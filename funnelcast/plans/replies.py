"""Parse and classify logged replies from an online feature store."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from funnelcast.functions.values import coerce_to_double
from funnelcast.schemas import FEATURES, validate_required_columns

ERROR_COLUMNS = ("error_type", "error_message")

# Substrings of client error messages that indicate the store is unreachable.
UNREACHABLE_PHRASES = ("connection refused", "connecting to", "error 61")

# Maps each known exception type to its error class.
ERROR_CLASSES = {
    "FileNotFoundError": "not_found",
    "ValueError": "invalid",
    "RuntimeError": "store",
}


def cast_features_to_double(
    df: DataFrame, source_name: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Cast numeric, string or array feature columns to double.

    Non-numeric values become null. Raises an error listing any missing feature columns.
    """
    validate_required_columns(df, features, source_name)
    return df.withColumns(
        {
            name: coerce_to_double(col(name), df.schema[name].dataType)
            for name in features
        }
    )


def filter_successful_replies(replies: DataFrame) -> DataFrame:
    """Filter out failed replies. If there are no error columns, all rows are treated as successful."""
    for name in set(ERROR_COLUMNS).intersection(replies.columns):
        replies = replies.filter(col(name).isNull())
    return replies


def reply_features(replies: DataFrame) -> DataFrame:
    """Return the nine features of each successful reply as doubles. Supports both batch and streaming DataFrames."""
    return cast_features_to_double(
        filter_successful_replies(replies), "the replies"
    ).select("reply_id", "replied_at", *FEATURES)


def classify_replies(replies: DataFrame) -> DataFrame:
    """Return each reply's ``status`` and ``error`` class. Connection failures are detected by message, not by type."""
    error_type, message = map(col, ERROR_COLUMNS)
    unreachable_regex = "(?i)" + "|".join(map(re.escape, UNREACHABLE_PHRASES))
    error = when(error_type.isNull() & message.isNull(), "none").when(
        message.rlike(unreachable_regex), "store"
    )
    for exception_name, error_class in ERROR_CLASSES.items():
        error = error.when(error_type == exception_name, error_class)
    status = when(col("error") == "none", "ok").otherwise("error")
    return replies.withColumn("error", error.otherwise("other")).select(
        "reply_id", "replied_at", status.alias("status"), "error"
    )
