"""Traffic, error and latency metrics for the scoring service, computed from its request log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from funnelcast.functions.histograms import Buckets
from funnelcast.functions.times import (
    HOUR,
    MINUTE,
    floor_divide,
    to_micros,
    to_period_index,
    truncate_to_period,
    from_period_index,
)
from funnelcast.functions.values import clamp, nan_to_null
from funnelcast.monitoring.distributions import QUANTILE_ACCURACY
from funnelcast.operators import running as R
from funnelcast.operators.expand import repeat_rows
from funnelcast.sources.scratch import checkpoint

# Histogram bucket upper bounds for latency (in seconds) and predicted probability.
LATENCY_BUCKETS = Buckets(
    (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)
)
PROBABILITY_BUCKETS = Buckets(
    (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1.0)
)

RATE_WINDOW = timedelta(minutes=5)
REFRESH_STEP = timedelta(seconds=5)
ERROR_ALARM_RATIO = 0.05

# About 10,000 years: covers the full timestamp range without overflowing microsecond arithmetic.
_MAX_LATENCY_SECONDS = 3.2e11


def deduplicate_calls(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per call with ``call_id`` and ``columns``. Duplicates in the log are always exact copies."""
    return log.select("call_id", *columns).distinct()


def filter_scored_calls(log: DataFrame) -> DataFrame:
    """Return successful calls that have a probability. Also supports streaming DataFrames."""
    return log.filter((col("status") == "ok") & nan_to_null("probability").isNotNull())


def get_predictions(log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated scored calls with ``columns`` and their ``probability`` clamped to [0, 1]."""
    calls = deduplicate_calls(filter_scored_calls(log), *columns, "probability")
    return calls.withColumn("probability", clamp(col("probability"), 0.0, 1.0))


def request_rate() -> Column:
    return (col("n_calls") / RATE_WINDOW.total_seconds()).alias("request_rate")


def _n_errors() -> Column:
    return count_if(col("status") == "error").alias("n_errors")


def _error_ratio() -> Column:
    return try_divide("n_errors", "n_calls")


def _expand_to_sliding_windows(
    calls: DataFrame,
    step: timedelta,
    counts: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Emit each step's partial counts for every ``tick`` whose trailing window contains those calls.

    Calls are pre-aggregated per step, so only the counts are replicated across overlapping windows.
    """
    first_tick = to_period_index("ts", step) + 1
    last_tick = floor_divide(
        unix_micros("ts") + to_micros(RATE_WINDOW), to_micros(step)
    )
    per_step = calls.groupBy(
        first_tick.alias("_first"), last_tick.alias("_last"), *group_cols
    ).agg(count("*").alias("n_calls"), *counts)
    ticks = explode(when(col("_first") <= col("_last"), sequence("_first", "_last")))
    return per_step.withColumn("tick", ticks).drop("_first", "_last")


def _sum_by_window(
    partial_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    keys = ["tick", *group_cols]
    return partial_counts.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in partial_counts.columns
            if name not in keys
        )
    )


def _window_end(step: timedelta) -> Column:
    return from_period_index(col("tick"), step).alias("window_end")


def request_totals(log: DataFrame) -> DataFrame:
    """Count calls and predicted classes by status, source and error, ranked by descending call count."""
    labels = ["status", "source", "error"]
    totals = (
        deduplicate_calls(log, *labels, "will_purchase")
        .groupBy(*labels)
        .agg(
            count("*").alias("n_calls"),
            count_if("will_purchase").alias("n_will_purchase"),
            count_if(~col("will_purchase")).alias("n_will_not_purchase"),
        )
    )
    return totals.withColumn(
        "row_no", row_number().over(Window.orderBy(desc("n_calls"), *labels))
    )


def rates_by_label(log: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Compute trailing request rates separately by status, source, error type and predicted class."""
    labels = {
        "status": col("status"),
        "source": col("source"),
        "error": when(col("status") == "error", col("error")),
        "will_purchase": col("will_purchase").cast("string"),
    }
    group_cols = ["label_name", "label_value"]
    labelled = (
        deduplicate_calls(log, "ts", *labels)
        .withColumns(labels)
        .unpivot("ts", list(labels), *group_cols)
        .dropna()
    )
    windows = _sum_by_window(
        _expand_to_sliding_windows(labelled, step, [], group_cols), group_cols
    )
    return windows.select(_window_end(step), *group_cols, "n_calls", request_rate())


def _build_histogram(
    calls: DataFrame, value_col: str, buckets: Buckets, sum_col: str
) -> DataFrame:
    totals = calls.agg(
        *buckets.counts(col(value_col)),
        count("*").alias("n_calls"),
        coalesce(F.sum(value_col), lit(0.0)).alias(sum_col),
    )
    bucket_no = col("pos") + 1
    return totals.select(
        posexplode(array(*buckets.columns, "n_calls")), "n_calls", sum_col
    ).select(
        bucket_no.alias("bucket_no"),
        buckets.bound_of(bucket_no).alias("upper_bound"),
        col("col").alias("cumulative_count"),
        "n_calls",
        sum_col,
    )


def latency_histogram(log: DataFrame) -> DataFrame:
    return _build_histogram(
        deduplicate_calls(log, "latency_seconds"),
        "latency_seconds",
        LATENCY_BUCKETS,
        "latency_sum",
    )


def probability_histogram(log: DataFrame) -> DataFrame:
    return _build_histogram(
        get_predictions(log), "probability", PROBABILITY_BUCKETS, "probability_sum"
    )


def _trailing_quantiles(
    calls: DataFrame,
    value_col: str,
    buckets: Buckets,
    quantile_levels: Mapping[str, float],
    step: timedelta,
) -> DataFrame:
    windows = _sum_by_window(
        _expand_to_sliding_windows(calls, step, buckets.counts(col(value_col)))
    )
    quantiles = [
        buckets.quantile(level, col("n_calls")).alias(name)
        for name, level in quantile_levels.items()
    ]
    return windows.select(_window_end(step), "n_calls", *quantiles)


def latency_quantiles(log: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Compute trailing p50, p95 and p99 latency, interpolated from histogram buckets."""
    calls = deduplicate_calls(log, "ts", "latency_seconds")
    return _trailing_quantiles(
        calls,
        "latency_seconds",
        LATENCY_BUCKETS,
        {"p50": 0.5, "p95": 0.95, "p99": 0.99},
        step,
    )


def probability_quantiles(log: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Compute trailing p50 and p90 predicted probability, interpolated from histogram buckets."""
    return _trailing_quantiles(
        get_predictions(log, "ts"),
        "probability",
        PROBABILITY_BUCKETS,
        {"p50": 0.5, "p90": 0.9},
        step,
    )


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Compute approximate hourly p50, p95 and p99 per source from raw latencies rather than histogram buckets."""
    percentiles = percentile_approx(
        "latency_seconds", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
    )
    return (
        deduplicate_calls(log, "ts", "source", "latency_seconds")
        .groupBy(truncate_to_period("ts", HOUR).alias("hour_start"), "source")
        .agg(
            count("*").alias("n_calls"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(["p50", "p95", "p99"])
            ),
        )
    )


def _call_start() -> Column:
    """Return the call's start time in epoch microseconds. The logged timestamp is its end time."""
    latency = least("latency_seconds", lit(_MAX_LATENCY_SECONDS))
    return unix_micros("ts") - F.round(latency * 1e6).cast("long")


def _explode_start_end_events(
    calls: DataFrame, start: Column, end: Column, time_col: str
) -> DataFrame:
    """Explode each call into a ``started`` and an ``ended`` event, keeping only calls with ``start < end``."""
    events = array(
        struct(start.alias(time_col), lit(1).alias("started"), lit(0).alias("ended")),
        struct(end.alias(time_col), lit(0).alias("started"), lit(1).alias("ended")),
    )
    return calls.filter(start < end).select(inline(events))


def dashboard(log: DataFrame, step: timedelta = REFRESH_STEP) -> DataFrame:
    """Compute request rate, error ratio, p95 latency and in-flight calls for each refresh with a non-empty window."""

    def ceil_to_tick(micros: Column) -> Column:
        return -floor_divide(-micros, to_micros(step))

    calls = checkpoint(
        deduplicate_calls(log, "ts", "status", "latency_seconds").drop("call_id")
    )
    partial_counts = _expand_to_sliding_windows(
        calls, step, [_n_errors(), *LATENCY_BUCKETS.counts(col("latency_seconds"))]
    )
    events = _explode_start_end_events(
        calls, ceil_to_tick(_call_start()), ceil_to_tick(unix_micros("ts")), "tick"
    )
    ticks = checkpoint(
        _sum_by_window(partial_counts.unionByName(events, allowMissingColumns=True))
    )
    with_in_flight = R.running(
        ticks, [], ["tick"], in_flight=R.total(col("started") - col("ended"))
    )
    return with_in_flight.filter(col("n_calls") > 0).select(
        _window_end(step),
        "n_calls",
        request_rate(),
        _error_ratio().alias("error_ratio"),
        (_error_ratio() >= ERROR_ALARM_RATIO).alias("error_alarm"),
        LATENCY_BUCKETS.quantile(0.95, col("n_calls")).alias("latency_p95"),
        "in_flight",
    )


def peak_in_flight(log: DataFrame) -> DataFrame:
    """Compute each minute's peak concurrency and the number of calls in flight at any point during it."""
    calls = deduplicate_calls(log, "ts", "latency_seconds")
    events = _explode_start_end_events(calls, _call_start(), unix_micros("ts"), "at")
    per_timestamp = events.groupBy("at").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended")
    )
    # Each row represents the interval ending at its timestamp, during which ``level`` calls are in flight.
    intervals = R.running(
        checkpoint(per_timestamp),
        [],
        ["at"],
        level=R.total(col("started") - col("ended"), inclusive=False),
        since=R.previous(struct("at", "started")),
    ).filter(col("level") > 0)

    # A minute's count includes calls in flight at its start plus calls that start later in that minute.
    first_minute = floor_divide(col("since.at"), to_micros(MINUTE))
    last_minute = floor_divide(col("at") - 1, to_micros(MINUTE))
    starts_on_minute = pmod("since.at", lit(to_micros(MINUTE))) == 0
    new_calls = when(starts_on_minute, col("level")).otherwise(col("since.started"))
    first_span = struct(
        first_minute.alias("first"),
        lit(1).cast("long").alias("minutes"),
        new_calls.alias("calls"),
    )
    remaining_span = struct(
        (first_minute + 1).alias("first"),
        (last_minute - first_minute).alias("minutes"),
        col("level").alias("calls"),
    )
    spans = (
        intervals.select("level", inline(array(first_span, remaining_span)))
        .filter(col("minutes") > 0)
        .groupBy("first", "minutes")
        .agg(F.max("level").alias("level"), F.sum("calls").alias("calls"))
    )
    return (
        repeat_rows(checkpoint(spans), "minutes", "offset")
        .groupBy(
            from_period_index(col("first") + col("offset"), MINUTE).alias(
                "minute_start"
            )
        )
        .agg(F.max("level").alias("peak_in_flight"), F.sum("calls").alias("n_calls"))
    )


def error_alarm_periods(
    log: DataFrame, alarm_ratio: float = ERROR_ALARM_RATIO
) -> DataFrame:
    """Find periods of consecutive minutes with a trailing error ratio of at least ``alarm_ratio``."""
    minutes = _sum_by_window(
        _expand_to_sliding_windows(
            deduplicate_calls(log, "ts", "status"), MINUTE, [_n_errors()]
        )
    )
    alarms = minutes.select("tick", _error_ratio().alias("ratio")).filter(
        col("ratio") >= alarm_ratio
    )
    numbered = R.running(checkpoint(alarms), [], ["tick"], alarm_no=R.count())
    return (
        numbered.groupBy((col("tick") - col("alarm_no")).alias("_run"))
        .agg(
            from_period_index(F.min("tick"), MINUTE).alias("first_minute"),
            from_period_index(F.max("tick"), MINUTE).alias("last_minute"),
            count("*").alias("n_minutes"),
            F.max("ratio").alias("peak_error_ratio"),
        )
        .drop("_run")
    )
