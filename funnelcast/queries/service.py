"""Dashboard queries for the scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.reports import write_dashboard
from funnelcast.monitoring import service
from funnelcast.schemas import REQUEST_LOG
from funnelcast.sources.scratch import new_scratch_path
from funnelcast.sources.tables import read_table, table_path


def serving_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rate, error ratio, p95 latency and in-flight requests at five-second intervals."""
    return write_dashboard(
        spark, table_path(data_dir, REQUEST_LOG), new_scratch_path(spark, "dashboard")
    )


def request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by status, source and error, in descending order of count."""
    return service.request_totals(read_table(spark, data_dir, REQUEST_LOG))


def request_rates_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing five-minute request rates by status, source, error type and predicted class for each minute."""
    return service.rates_by_label(read_table(spark, data_dir, REQUEST_LOG))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative latency histogram, with its sum and count."""
    return service.latency_histogram(read_table(spark, data_dir, REQUEST_LOG))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of predicted probabilities, with its sum and count."""
    return service.probability_histogram(read_table(spark, data_dir, REQUEST_LOG))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing five-minute p50, p95 and p99 latency for each minute."""
    return service.latency_quantiles(read_table(spark, data_dir, REQUEST_LOG))


def probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing five-minute p50 and p90 predicted probability for each minute."""
    return service.probability_quantiles(read_table(spark, data_dir, REQUEST_LOG))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per hour and source."""
    return service.latency_percentiles(read_table(spark, data_dir, REQUEST_LOG))


def peak_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent requests in each minute."""
    return service.peak_in_flight(read_table(spark, data_dir, REQUEST_LOG))


def error_alarm_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the trailing error ratio was at or above the alarm threshold."""
    return service.error_alarm_periods(read_table(spark, data_dir, REQUEST_LOG))
