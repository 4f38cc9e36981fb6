"""Sessionize customer events into visits by inactivity gap rather than by client-supplied session IDs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, unix_micros, when

from funnelcast.errors import InvalidInput
from funnelcast.functions.times import to_micros, to_period_index
from funnelcast.operators.lookup import build_key_filter, hash_bucket
from funnelcast.operators.projection import union_by_name
from funnelcast.plans.events import PAGE_VIEW, PURCHASE, decode_events
from funnelcast.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct_of
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from funnelcast.streaming.runner import StreamConfig, accumulate

VISIT_GAP = timedelta(minutes=30)

VISIT_SCHEMA = struct_of(
    customer_id=STRING,
    visit_start=TIMESTAMP,
    visit_end=TIMESTAMP,
    n_events=LONG,
    page_views=LONG,
    purchased=BOOLEAN,
)
VISIT_KEY = ["customer_id", "visit_start"]


def _merged(visits: DataFrame, group_key: Column) -> DataFrame:
    return (
        visits.withColumn("_group", group_key)
        .groupBy("customer_id", "_group")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("n_events").alias("n_events"),
            F.sum("page_views").alias("page_views"),
            bool_or("purchased").alias("purchased"),
        )
        .drop("_group")
    )


def aggregate_partial_visits(
    events: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Pre-aggregate events per customer and time bucket of length ``gap``. Events in one bucket share a visit.

    The time range bounds the rows per customer regardless of event volume, so windowing by customer is safe from skew.
    """
    single_event_visits = events.select(
        "customer_id",
        col("event_timestamp").alias("visit_start"),
        col("event_timestamp").alias("visit_end"),
        lit(1).alias("n_events"),
        (col("event_type") == PAGE_VIEW).cast("int").alias("page_views"),
        (col("event_type") == PURCHASE).alias("purchased"),
    )
    return _merged(single_event_visits, to_period_index("visit_start", gap))


def _with_visit_start(partial_visits: DataFrame, gap: timedelta) -> DataFrame:
    """Add the merged visit's start as ``_opened``. A customer's partial visits merge if at most ``gap`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = unix_micros("visit_start") - unix_micros(previous_end) <= to_micros(
        gap
    )
    with_starts = partial_visits.withColumn(
        "_opened", when(within_gap, None).otherwise(col("visit_start"))
    )
    return with_starts.withColumn("_opened", F.max("_opened").over(customer_window))


def _filter_mergeable_visits(
    visits: DataFrame, partial_visits: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the ``visits`` within ``gap`` of the time range covered by the same customer's ``partial_visits``."""
    time_ranges = partial_visits.groupBy(col("customer_id").alias("_shopper")).agg(
        (unix_micros(F.min("visit_start")) - to_micros(gap)).alias("_from"),
        (unix_micros(F.max("visit_end")) + to_micros(gap)).alias("_to"),
    )
    overlaps = (unix_micros("visit_end") >= col("_from")) & (
        unix_micros("visit_start") <= col("_to")
    )
    return visits.join(
        time_ranges, (col("customer_id") == col("_shopper")) & overlaps, "left_semi"
    )


def track_visits(
    messages: DataFrame, run: StreamConfig, output: str, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Maintain the visits table and return its rows. A late event is assigned by event time and may merge two visits.

    The output table also serves as the streaming state. Each micro-batch rewrites only the visits within ``gap`` of
    its events' time range for each customer, regardless of how much history that customer has.
    """
    spark = messages.sparkSession
    table = VersionedTable(
        spark, output, VISIT_KEY, VISIT_SCHEMA, order=hash_bucket("customer_id")
    )
    if (key := table.current().key) != VISIT_KEY:
        raise InvalidInput(
            f"{output} holds a table with the key {key}, but visits need {VISIT_KEY}"
        )

    def merge_batch(events: DataFrame) -> DataFrame:
        incoming = checkpoint(aggregate_partial_visits(events, gap), spark)
        existing = _filter_mergeable_visits(
            table.read(keeping=build_key_filter(incoming, "customer_id")), incoming, gap
        )
        sessionized = _with_visit_start(
            union_by_name([existing.withColumn("_is_stored", lit(True)), incoming]), gap
        )
        tombstones = sessionized.filter(
            "_is_stored AND visit_start > _opened"
        ).withColumn(TOMBSTONE_COLUMN, lit(True))
        return union_by_name(
            [
                _merged(sessionized, col("_opened")),
                tombstones.select(*VISIT_KEY, TOMBSTONE_COLUMN),
            ]
        )

    accumulate(
        decode_events(messages).select("customer_id", "event_timestamp", "event_type"),
        run,
        table,
        merge_batch,
    )
    return table.read()
