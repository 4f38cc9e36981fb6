"""Feature view definitions: the source mart, features, entity key and TTL of each view."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructType

from funnelcast.errors import InvalidInput
from funnelcast.operators.ranks import first_per_key
from funnelcast.plans.marts import PRODUCT_MART, SELLER_MART, SESSION_MART, USER_MART
from funnelcast.schemas import DOUBLE, LONG, PARENT_IDS, STRING, TIMESTAMP, struct_of

ROW_TIME = "event_timestamp"


@dataclass(frozen=True)
class FeatureView:
    """Features served from one mart, whose rows are valid for ``time_to_live`` after their timestamp.

    When rows share a key and timestamp, the one with the smallest ``tie_break`` is used, because its features
    do not include the other rows. In a view without a ``tie_break``, tied rows are exact duplicates.
    """

    entity: str
    key: str
    mart: str
    time_to_live: timedelta
    fields: StructType
    tie_break: str | None = None
    accepts_pushes: bool = False

    @property
    def name(self) -> str:
        return f"{self.entity}_features"

    @property
    def tie_column(self) -> str:
        return f"_{self.entity}_tie"

    @property
    def schema(self) -> StructType:
        return StructType(
            [*struct_of(**{self.key: STRING, ROW_TIME: TIMESTAMP}), *self.fields]
        )

    def rows(self, mart: DataFrame) -> DataFrame:
        """Return mart rows with a non-null key, cast to the view's schema, with :attr:`tie_column` added."""
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        tie_breaker = col(self.tie_break) if self.tie_break else lit(0)
        return mart.filter(col(self.key).isNotNull()).select(
            *typed_columns, tie_breaker.alias(self.tie_column)
        )

    def newest_first(self) -> list[Column | str]:
        """Return the sort keys for :meth:`rows`: timestamp descending, then tie-breaker ascending."""
        return [-unix_micros(ROW_TIME), self.tie_column]

    def latest_rows(self, mart: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        return first_per_key(self.rows(mart), [self.key], self.newest_first()).select(
            *self.schema.names
        )

    def mismatches(self, mart: DataFrame) -> list[str]:
        """Return an error for each column that is missing from the mart or cannot be widened to its declared type."""
        compatible_types = {LONG: IntegralType, DOUBLE: (FloatType, DoubleType)}
        actual_types = {field.name: field.dataType for field in mart.schema}
        required_columns = dict.fromkeys(
            [*self.schema.names, self.tie_break or self.key]
        )
        errors = [
            f"{name} is missing"
            for name in required_columns
            if name not in actual_types
        ]
        for field in self.schema:
            actual = actual_types.get(field.name)
            declared = field.dataType
            if actual is not None and not isinstance(
                actual, compatible_types.get(declared, type(declared))
            ):
                errors.append(
                    f"{field.name} is {actual.simpleString()}, not {declared.simpleString()}"
                )
        return [f"{self.mart}.{error}" for error in errors]

    def definition(self) -> dict[str, Any]:
        return {
            "name": self.name,
            "key": self.key,
            "source": self.mart,
            "time_column": ROW_TIME,
            "time_to_live_seconds": self.time_to_live.total_seconds(),
            "fields": {
                field.name: field.dataType.simpleString() for field in self.fields
            },
            "online": True,
            "accepts_pushes": self.accepts_pushes,
        }


USER_VIEW = FeatureView(
    entity="user",
    key="customer_id",
    mart=USER_MART.name,
    time_to_live=timedelta(days=365),
    fields=struct_of(user_total_orders=LONG, user_avg_order_value=DOUBLE),
    tie_break="user_total_orders",
)
PRODUCT_VIEW = FeatureView(
    entity="product",
    key="product_id",
    mart=PRODUCT_MART.name,
    time_to_live=timedelta(days=7),
    fields=struct_of(product_conversion_rate_7d=DOUBLE, product_view_count_7d=LONG),
    tie_break="session_id",
)
SELLER_VIEW = FeatureView(
    entity="seller",
    key="seller_id",
    mart=SELLER_MART.name,
    time_to_live=timedelta(days=365),
    fields=struct_of(seller_avg_review_score=DOUBLE),
    tie_break="review_no",
)
SESSION_VIEW = FeatureView(
    entity="session",
    key="session_id",
    mart=SESSION_MART.name,
    time_to_live=timedelta(hours=6),
    fields=struct_of(
        **dict.fromkeys(PARENT_IDS, STRING),
        session_page_views=LONG,
        session_cart_value=DOUBLE,
        minutes_since_last_event=DOUBLE,
        checkout_started=LONG,
    ),
    accepts_pushes=True,
)

# Together the four views serve the model's nine features.
FEATURE_SERVICE = "conversion_model_inputs"
PARENT_VIEWS = (USER_VIEW, PRODUCT_VIEW, SELLER_VIEW)
FEATURE_VIEWS = (*PARENT_VIEWS, SESSION_VIEW)


def validate_views(marts: Mapping[str, DataFrame]) -> None:
    """Validate the marts against the feature views, raising ``InvalidInput`` with all mismatches."""
    errors = [
        error
        for view in FEATURE_VIEWS
        for error in (
            view.mismatches(marts[view.mart])
            if view.mart in marts
            else [f"{view.mart} is missing"]
        )
    ]
    if errors:
        raise InvalidInput(
            f"The marts do not match the feature views: {'; '.join(errors)}"
        )
