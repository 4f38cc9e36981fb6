"""Parse and validate the storefront's JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from funnelcast.errors import InvalidInput
from funnelcast.functions.times import parse_iso_timestamp
from funnelcast.functions.values import parse_double
from funnelcast.operators.projection import with_columns_no_inline
from funnelcast.schemas import IDS, MESSAGES, SCHEMAS

# Event types, in funnel order.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
CHECKOUT_START = "checkout_start"
PURCHASE = "purchase"
EVENT_TYPES = (PAGE_VIEW, ADD_TO_CART, CHECKOUT_START, PURCHASE)

REQUIRED_FIELDS = ("session_id", "customer_id", "product_id", "event_type", "event_ts")
OPTIONAL_FIELDS = ("seller_id", "price")

EVENT_COLUMNS = (
    "log_offset",
    "received_at",
    *IDS,
    "event_type",
    "event_timestamp",
    "price",
)

_JSON_WHITESPACE = " \t\r\n"
# Matches IDs written as JSON numbers, except plain integers. For speed, the pattern starts with a literal prefix
# that Java's regex engine can skip ahead to, and rejects quoted IDs before evaluating the lookbehind.
_NUMERIC_ID_PATTERN = (
    rf"""_id"(?=\s*+:\s*+[-\d])(?<=[^\\]"(?:{"|".join(IDS)})")\s*:\s*"""
    r"(?=-0|-?\d+[.eE])(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def _with_json_object(messages: DataFrame) -> DataFrame:
    """Parse the payload into ``_object``, a struct of strings that is null unless the payload is one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload's hash is
    inserted as a sentinel before the last brace; it is only parsed if that brace closes the first object. Spark
    also normalizes numbers, so numeric IDs such as ``1.50`` are quoted before parsing.
    """
    sentinel = xxhash64("payload").cast("string")
    # Only trim when needed: rtrim indexes every character, even if there is nothing to remove.
    trimmed = when(col("payload").endswith("}"), col("payload")).otherwise(
        rtrim("payload", lit(_JSON_WHITESPACE))
    )
    without_brace = substring(
        trimmed.cast("binary"), 1, octet_length(trimmed) - 1
    ).cast("string")
    with_quoted_ids = regexp_replace(without_brace, _NUMERIC_ID_PATTERN, '_id":"$1"')
    with_sentinel = concat(with_quoted_ids, lit(',"_seal":'), sentinel, lit("}"))
    json_schema = ", ".join(
        f"{name} string"
        for name in (*REQUIRED_FIELDS, *OPTIONAL_FIELDS, "_seal", "_corrupt")
    )
    parsed = messages.withColumn(
        "_parsed",
        from_json(
            when(trimmed.endswith("}"), with_sentinel),
            json_schema,
            _STRICT_JSON_OPTIONS,
        ),
    )
    is_well_formed = col("_parsed._corrupt").isNull() & (
        col("_parsed._seal") == sentinel
    )
    is_empty_object = translate("payload", _JSON_WHITESPACE, "") == "{}"
    return with_columns_no_inline(
        parsed, _object=when(is_well_formed | is_empty_object, col("_parsed"))
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add typed event columns and a rejection ``reason``, which is null for valid messages.

    Each payload is parsed once. Supports both batch and streaming DataFrames.
    """
    fields = col("_object")
    is_price_missing = coalesce(fields["price"], lit("")) == ""
    typed = with_columns_no_inline(
        _with_json_object(messages),
        event_timestamp=parse_iso_timestamp(fields["event_ts"]),
        price=when(is_price_missing, 0.0).otherwise(parse_double(fields["price"])),
    )
    is_naive_timestamp = parse_iso_timestamp(
        concat(fields["event_ts"], lit("Z"))
    ).isNotNull()
    reason = when(fields.isNull(), "bad_json")
    for name in REQUIRED_FIELDS:
        reason = reason.when(fields[name].isNull(), "missing_field")
    reason = (
        reason.when(
            col("event_timestamp").isNull(),
            when(is_naive_timestamp, "naive_time").otherwise("bad_time"),
        )
        .when(col("price").isNull(), "bad_price")
        .when(~fields["event_type"].isin(*EVENT_TYPES), "unknown_type")
    )
    return typed.select(
        *messages.columns,
        *(
            fields[name].alias(name)
            for name in ("session_id", "customer_id", "product_id", "event_type")
        ),
        coalesce(fields["seller_id"], lit("")).alias("seller_id"),
        "event_timestamp",
        "price",
        reason.alias("reason"),
    )


def get_valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull()).select(*EVENT_COLUMNS)


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the original messages that failed validation, with their rejection ``reason``."""
    return parsed.filter(col("reason").isNotNull()).select(
        *SCHEMAS[MESSAGES].names, "reason"
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse messages into typed events, dropping invalid ones."""
    return get_valid_events(parse_messages(messages))


def fail_on_rejects(rejects: DataFrame) -> None:
    """Enforce strict mode by raising ``InvalidInput`` for the first rejected message, if any."""
    (first_reject,) = rejects.agg(F.min(struct("log_offset", "reason"))).first()
    if first_reject:
        raise InvalidInput(
            f"The message at offset {first_reject.log_offset} was rejected: {first_reject.reason}"
        )
