"""Event stream metrics: lateness, cardinality and key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    sha2,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    unhex,
    xxhash64,
)

from funnelcast.functions.times import HOUR, SECOND, elapsed, truncate_to_period
from funnelcast.operators import running as R
from funnelcast.plans.events import parse_messages
from funnelcast.sources.scratch import checkpoint

# Distinct counts are exact up to 2**14 keys; above that, the standard error is 0.8%.
DISTINCT_SKETCH_BITS = 14

# The frequent-items sketch has a maximum error of 0.1% of the total event count.
TRACKED_KEYS = 6_000
SKETCH_GROUPS = 64
HOT_KEY_SHARE = 0.0075

ENTITY_IDS = {
    "session": "session_id",
    "customer": "customer_id",
    "product": "product_id",
    "seller": "seller_id",
}


def event_lateness(messages: DataFrame) -> DataFrame:
    """Compute out-of-order counts, duplicate counts and ingestion delay per arrival hour."""
    events = checkpoint(
        parse_messages(messages)
        .filter(col("reason").isNull())
        .select(
            "log_offset",
            "session_id",
            "event_timestamp",
            truncate_to_period("received_at", HOUR).alias("hour_start"),
            greatest(elapsed("event_timestamp", "received_at", SECOND), lit(0.0)).alias(
                "delay"
            ),
            # Payloads can be large, so shuffle their digests instead.
            unhex(sha2("payload", 256)).alias("digest"),
        )
    )
    first_arrival_counts = (
        events.groupBy("digest")
        .agg(min_by("hour_start", "log_offset").alias("hour_start"))
        .groupBy("hour_start")
        .agg(count("*").alias("n_originals"))
    )
    arrivals = R.running(
        events.drop("digest"),
        ["session_id"],
        ["log_offset"],
        before=R.previous("event_timestamp"),
    )
    hourly_stats = arrivals.groupBy("hour_start").agg(
        count("*").alias("n_events"),
        count_if(col("event_timestamp") < col("before")).alias("n_out_of_order"),
        avg("delay").alias("mean_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )
    return hourly_stats.join(first_arrival_counts, "hour_start", "left").select(
        "hour_start",
        "n_events",
        "n_out_of_order",
        (col("n_events") - coalesce("n_originals", lit(0))).alias("n_resent"),
        "mean_delay_seconds",
        "max_delay_seconds",
    )


def active_entities(events: DataFrame) -> DataFrame:
    """Estimate distinct session, customer and product counts per event-time hour."""
    # Hash the IDs because the sketch ignores empty strings.
    estimates = [
        theta_sketch_estimate(
            theta_sketch_agg(xxhash64(ENTITY_IDS[entity]), DISTINCT_SKETCH_BITS)
        ).alias(f"n_{entity}s")
        for entity in ("session", "customer", "product")
    ]
    hour = truncate_to_period("event_timestamp", HOUR).alias("hour_start")
    return events.groupBy(hour).agg(count("*").alias("n_events"), *estimates)


def hot_keys(events: DataFrame, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Find sessions, customers, products and sellers estimated to have at least ``min_share`` of all events.

    Frequent-items sketches are built in a single pass and merged in two stages, which avoids shuffling raw IDs.
    """
    keys = events.select(
        *(col(name).alias(entity) for entity, name in ENTITY_IDS.items())
    )
    return (
        keys.unpivot([], list(ENTITY_IDS), "entity", "key")
        .groupBy("entity", spark_partition_id() % SKETCH_GROUPS)
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(key, {TRACKED_KEYS}) AS sketch"),
        )
        .groupBy("entity")
        .agg(
            F.sum("n").alias("total_events"),
            expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS}) AS sketch"),
        )
        .withColumn("top", expr(f"approx_top_k_estimate(sketch, {TRACKED_KEYS})"))
        .select("entity", inline("top").alias("entity_key", "n_events"), "total_events")
        .filter(
            (col("entity_key") != "")
            & (col("n_events") >= min_share * col("total_events"))
        )
    )
