"""Staging models that cast raw tables to the fixed schemas expected downstream."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import StructType

from funnelcast.errors import InvalidInput
from funnelcast.functions.times import (
    parse_export_timestamp,
    parse_export_timestamp_sql,
)
from funnelcast.operators.projection import union_by_name
from funnelcast.schemas import (
    CUSTOMERS,
    DOUBLE,
    INT,
    ORDER_ITEMS,
    ORDERS,
    REVIEWS,
    SCHEMAS,
    SESSIONS,
    STRING,
    TIMESTAMP,
    validate_required_columns,
    struct_of,
)


@dataclass(frozen=True)
class StagingModel:
    """Casts a raw table's columns, converts NaN to null, and drops rows whose ``time`` column is null."""

    name: str
    columns: StructType
    entity_id: str
    time: str | None = None

    def apply(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(*self._expressions(raw_df)).filter(self._condition)

    def view_sql(self, raw_df: DataFrame, table_name: str) -> str:
        """Return view SQL equivalent to :meth:`apply`, reading from the catalog table ``table_name``."""
        return f"SELECT * FROM (SELECT {', '.join(self._expressions(raw_df))} FROM {table_name}) WHERE {self._condition}"

    @property
    def _condition(self) -> str:
        return f"{self.time} IS NOT NULL" if self.time else "true"

    def _expressions(self, raw_df: DataFrame) -> list[str]:
        validate_required_columns(
            raw_df, self.columns.names, f"the source of {self.name}"
        )
        expressions = []
        for column in self.columns:
            if (
                column.dataType == TIMESTAMP
                and raw_df.schema[column.name].dataType == STRING
            ):
                cast_expr = parse_export_timestamp_sql(column.name)
            elif column.dataType == DOUBLE:
                cast_expr = f"nanvl(CAST({column.name} AS DOUBLE), NULL)"
            else:
                cast_expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
            expressions.append(f"{cast_expr} AS {column.name}")
        return expressions


# Staging models keyed by raw table name.
STAGING_MODELS = {
    ORDERS: StagingModel(
        "stg_orders",
        struct_of(
            order_id=STRING,
            customer_id=STRING,
            order_status=STRING,
            order_purchase_timestamp=TIMESTAMP,
        ),
        entity_id="order_id",
        time="order_purchase_timestamp",
    ),
    ORDER_ITEMS: StagingModel(
        "stg_order_items",
        struct_of(
            order_id=STRING,
            order_item_id=INT,
            product_id=STRING,
            seller_id=STRING,
            price=DOUBLE,
        ),
        entity_id="order_id",
    ),
    CUSTOMERS: StagingModel(
        "stg_customers", SCHEMAS[CUSTOMERS], entity_id="customer_id"
    ),
    REVIEWS: StagingModel(
        "stg_reviews",
        struct_of(
            review_id=STRING,
            order_id=STRING,
            review_score=INT,
            review_creation_date=TIMESTAMP,
        ),
        entity_id="review_id",
        time="review_creation_date",
    ),
    SESSIONS: StagingModel(
        "stg_sessions", SCHEMAS[SESSIONS], entity_id="session_id", time="session_ts"
    ),
}


def unparsed_times(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts for each malformed timestamp string that staging would drop from orders or reviews."""

    def find_invalid_timestamps(table: str) -> DataFrame:
        column = STAGING_MODELS[table].time
        invalid_df = validate_required_columns(
            raw_tables[table], [column], table
        ).filter((col(column) != "") & parse_export_timestamp(column).isNull())
        return invalid_df.select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("bad_text"),
        )

    combined_df = union_by_name(map(find_invalid_timestamps, (ORDERS, REVIEWS)))
    return combined_df.groupBy(*combined_df.columns).agg(count("*").alias("n_rows"))


def count_unparsed_times(
    raw_tables: Mapping[str, DataFrame], *, strict: bool = False
) -> int:
    """Count rows with malformed timestamps. With ``strict``, raise ``InvalidInput`` if there are any."""
    n_rows, example = (
        unparsed_times(raw_tables)
        .agg(F.sum("n_rows"), F.min(struct("table_name", "column_name", "bad_text")))
        .first()
    )
    if strict and example:
        raise InvalidInput(
            f"{example.table_name}.{example.column_name} holds {example.bad_text!r}, "
            f"which is not a time written YYYY-MM-DD HH:MM:SS ({n_rows} such rows in all)"
        )
    return n_rows or 0
