"""Streaming counts over event-time windows.

These use native Spark streaming aggregations with map-side combining, and upsert results as they change. Without
``max_delay``, all late rows are counted. With it, rows behind the watermark may be dropped and the state of
closed windows is evicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    size,
    when,
    window,
)

from funnelcast.functions import divergences
from funnelcast.functions.times import HOUR, to_micros, truncate_to_period
from funnelcast.monitoring.distributions import (
    equal_width_bin,
    unpivot_features,
    reference_histograms,
)
from funnelcast.monitoring.drift_methods import DISTANCE_THRESHOLD
from funnelcast.monitoring.service import RATE_WINDOW, request_rate
from funnelcast.plans.events import (
    ADD_TO_CART,
    CHECKOUT_START,
    PAGE_VIEW,
    PURCHASE,
    decode_events,
)
from funnelcast.plans.replies import cast_features_to_double, reply_features
from funnelcast.schemas import FEATURES
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.tables import read_parquet
from funnelcast.sources.versioned import VersionedTable
from funnelcast.streaming.runner import StreamConfig, accumulate, run_stream

EVENT_TYPE_BY_METRIC = {
    "page_views": PAGE_VIEW,
    "cart_adds": ADD_TO_CART,
    "checkouts": CHECKOUT_START,
    "purchases": PURCHASE,
}
CALL_LABELS = ("status", "source", "error")


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def _with_optional_watermark(
    stream: DataFrame, time_column: str, max_delay: timedelta | None
) -> DataFrame:
    return (
        stream
        if max_delay is None
        else stream.withWatermark(time_column, _format_interval(max_delay))
    )


def _upsert_stream(
    updates: DataFrame, run: StreamConfig, output: str, key_columns: Sequence[str]
) -> DataFrame:
    table = VersionedTable(updates.sparkSession, output, key_columns, updates.schema)
    run_stream(updates, run, lambda batch_df, _: table.upsert(batch_df))
    return table.read()


def count_product_events(
    messages: DataFrame,
    run: StreamConfig,
    output: str,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of hourly views, cart adds, checkouts and purchases per product, and return its rows."""
    hourly_counts = (
        _with_optional_watermark(decode_events(messages), "event_timestamp", max_delay)
        .groupBy(window("event_timestamp", _format_interval(HOUR)), "product_id")
        .agg(
            *(
                count_if(col("event_type") == event_type).alias(metric)
                for metric, event_type in EVENT_TYPE_BY_METRIC.items()
            )
        )
        .select(
            col("window.start").alias("hour_start"), "product_id", *EVENT_TYPE_BY_METRIC
        )
    )
    return _upsert_stream(hourly_counts, run, output, ["hour_start", "product_id"])


def _deduplicate_calls(log: DataFrame, max_delay: timedelta | None) -> DataFrame:
    """Emit each call once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a call to one task; an aggregation combines them map-side.
    """
    calls = _with_optional_watermark(
        log.select("call_id", "ts", *CALL_LABELS, "latency_seconds"), "ts", max_delay
    )
    return (
        calls.withColumn("batch_time", current_timestamp())
        .groupBy(*calls.columns)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter("first_seen = last_seen")
    )


def count_requests(
    log: DataFrame, run: StreamConfig, output: str, max_delay: timedelta | None = None
) -> DataFrame:
    """Maintain a table of call counts and latency totals per five-minute window and outcome, and return its rows."""
    spark = log.sparkSession
    key_columns = ["window_start", *CALL_LABELS]

    def aggregate_totals(partial_totals: DataFrame) -> DataFrame:
        totals = partial_totals.groupBy(*key_columns).agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum("latency_sum").alias("latency_sum"),
            F.max("latency_max").alias("latency_max"),
        )
        return totals.select(
            *key_columns, "n_calls", request_rate(), "latency_sum", "latency_max"
        )

    calls = _deduplicate_calls(log, max_delay).select(
        truncate_to_period("ts", RATE_WINDOW).alias("window_start"),
        *CALL_LABELS,
        lit(1).alias("n_calls"),
        col("latency_seconds").alias("latency_sum"),
        col("latency_seconds").alias("latency_max"),
    )
    table = VersionedTable(spark, output, key_columns, aggregate_totals(calls).schema)

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        batch_totals = checkpoint(aggregate_totals(batch_df), spark)
        return aggregate_totals(
            table.read()
            .join(batch_totals, key_columns, "left_semi")
            .unionByName(batch_totals)
        )

    accumulate(calls, run, table, merge_batch)
    return table.read()


def monitor_drift(
    replies: DataFrame,
    reference_path: str,
    run: StreamConfig,
    output: str,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of each served feature's hourly population stability index (PSI), and return its rows.

    Bins are derived only from the reference data, so the state for each hour is one count per bin. They are saved
    with the checkpoint on the first run, because existing counts cannot be resumed with different bins.
    """
    spark = replies.sparkSession
    bins_table = VersionedTable(spark, run.path("bins"))
    if not bins_table.exists():
        reference = cast_features_to_double(
            read_parquet(spark, reference_path, "Drift reference"), reference_path
        )
        # Categorical features get an extra bin for values not seen in the reference data.
        with_other_bin = when(col("categories").isNull(), col("reference")).otherwise(
            array_append("reference", lit(0).cast("long"))
        )
        bins_table.replace(
            reference_histograms(reference).withColumn("reference", with_other_bin)
        )
    bins = broadcast(bins_table.read())
    (max_bins,) = bins.agg(coalesce(F.max(size("reference")), lit(1))).first()

    values = unpivot_features(
        _with_optional_watermark(reply_features(replies), "replied_at", max_delay),
        FEATURES,
        "replied_at",
    )
    histograms = (
        values.join(bins, "feature")
        .withColumn("bin", _assign_reference_bin(col("value")))
        .groupBy(window("replied_at", _format_interval(HOUR)), "feature")
        .agg(
            count("*").alias("n_values"),
            array(
                *(count_if(col("bin") == bin_index) for bin_index in range(max_bins))
            ).alias("current"),
        )
    )
    psi = divergences.psi(col("reference"), F.slice("current", 1, size("reference")))
    hourly_drift = (
        histograms.join(bins, "feature")
        .select(
            col("window.start").alias("hour_start"),
            "feature",
            "n_values",
            psi.alias("psi"),
        )
        .withColumn("drifted", col("psi") >= DISTANCE_THRESHOLD)
    )
    return _upsert_stream(hourly_drift, run, output, ["hour_start", "feature"])


def _assign_reference_bin(value: Column) -> Column:
    position = array_position("categories", value)
    return (
        when(col("categories").isNull(), equal_width_bin(value))
        .when(position > 0, position - 1)
        .otherwise(size("categories"))
    )
