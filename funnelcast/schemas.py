"""Column names and schemas for all input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from funnelcast.errors import InvalidInput

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The model's nine input features, in storage and reporting order.
FEATURE_TYPES = {
    "user_total_orders": INT,
    "user_avg_order_value": DOUBLE,
    "product_conversion_rate_7d": DOUBLE,
    "product_view_count_7d": INT,
    "seller_avg_review_score": DOUBLE,
    "session_page_views": INT,
    "session_cart_value": DOUBLE,
    "minutes_since_last_event": DOUBLE,
    "checkout_started": INT,
}
FEATURES = tuple(FEATURE_TYPES)
IN_SESSION_FEATURES = FEATURES[-4:]
LABEL = "purchased_within_session"

# Foreign keys from a session to its parent entities.
PARENT_IDS = ("customer_id", "product_id", "seller_id")
IDS = ("session_id", *PARENT_IDS)

ORDERS = "shop_orders"
ORDER_ITEMS = "shop_order_items"
CUSTOMERS = "shop_customers"
REVIEWS = "shop_reviews"
SESSIONS = "shop_sessions"
MESSAGES = "event_messages"
SCORE_REQUESTS = "score_requests"
REQUEST_LOG = "request_log"
STORE_REPLIES = "store_replies"
FEATURE_ROWS = "feature_rows"
DRIFT_BASELINE = "drift_baseline"

ORDER_TABLES = (ORDERS, ORDER_ITEMS, CUSTOMERS, REVIEWS)

SCHEMAS = {
    ORDERS: struct_of(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        order_purchase_timestamp=STRING,
        order_approved_at=STRING,
        order_delivered_date=STRING,
    ),
    ORDER_ITEMS: struct_of(
        order_id=STRING,
        order_item_id=INT,
        product_id=STRING,
        seller_id=STRING,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    CUSTOMERS: struct_of(customer_id=STRING, customer_unique_id=STRING),
    REVIEWS: struct_of(
        review_id=STRING,
        order_id=STRING,
        review_score=INT,
        review_comment_message=STRING,
        review_creation_date=STRING,
        review_answer_timestamp=STRING,
    ),
    SESSIONS: struct_of(
        **dict.fromkeys(IDS, STRING),
        session_ts=TIMESTAMP,
        **{name: FEATURE_TYPES[name] for name in IN_SESSION_FEATURES},
        purchased_within_session=INT,
    ),
    MESSAGES: struct_of(
        log_offset=LONG, received_at=TIMESTAMP, session_key=STRING, payload=STRING
    ),
    SCORE_REQUESTS: struct_of(
        request_id=LONG,
        requested_at=TIMESTAMP,
        **dict.fromkeys(IDS, STRING),
        features=MapType(STRING, DOUBLE),
    ),
    REQUEST_LOG: struct_of(
        call_id=LONG,
        ts=TIMESTAMP,
        session_id=STRING,
        status=STRING,
        source=STRING,
        error=STRING,
        latency_seconds=DOUBLE,
        probability=DOUBLE,
        will_purchase=BOOLEAN,
    ),
    STORE_REPLIES: struct_of(
        reply_id=LONG,
        replied_at=TIMESTAMP,
        **dict.fromkeys(FEATURES, ArrayType(STRING)),
        error_type=STRING,
        error_message=STRING,
    ),
    FEATURE_ROWS: struct_of(
        session_id=STRING,
        session_ts=TIMESTAMP,
        **FEATURE_TYPES,
        purchased_within_session=INT,
    ),
    DRIFT_BASELINE: struct_of(**dict.fromkeys(FEATURES, DOUBLE)),
}


def validate_required_columns(
    df: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df`` if it has all ``columns``; otherwise raise an error listing the missing ones."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InvalidInput(f"Columns missing from {source_name}: {', '.join(missing)}")
    return df
