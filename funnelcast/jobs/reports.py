"""Build reports from the stored logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelcast.errors import InvalidInput
from funnelcast.model.gate import MIN_ROC_AUC
from funnelcast.monitoring import served, service
from funnelcast.plans.events import (
    fail_on_rejects,
    parse_messages,
    get_rejected_messages,
)
from funnelcast.schemas import REQUEST_LOG, SCHEMAS
from funnelcast.sources.tables import overwrite_parquet, read_with_schema, read_parquet
from funnelcast.sources.topics import FolderTopic


def write_dashboard(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    step: timedelta = service.REFRESH_STEP,
) -> DataFrame:
    """Overwrite ``output_path`` with the key service metrics at every ``step`` and return them."""
    if step <= timedelta(0):
        raise InvalidInput(f"The refresh step must be positive, not {step}")
    request_log = read_with_schema(spark, log_path, "Request log", SCHEMAS[REQUEST_LOG])
    return overwrite_parquet(service.dashboard(request_log, step), output_path)


def quarantine_rejects(
    spark: SparkSession, message_path: str, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Overwrite ``output_path`` with the messages a consumer would reject. With ``strict``, fail if there are any."""
    messages = FolderTopic(message_path).read(spark)
    rejects = overwrite_parquet(
        get_rejected_messages(parse_messages(messages)), output_path
    )
    if strict:
        fail_on_rejects(rejects)
    return rejects


def evaluate_served_model(
    spark: SparkSession,
    log_path: str,
    session_path: str,
    output_path: str,
    min_roc_auc: float = MIN_ROC_AUC,
    *,
    enforce: bool = False,
) -> DataFrame:
    """Overwrite ``output_path`` with the model's daily gate results. With ``enforce``, the latest day must pass."""
    request_log = read_with_schema(spark, log_path, "Request log", SCHEMAS[REQUEST_LOG])
    predictions = served.labelled_predictions(
        request_log, read_parquet(spark, session_path, "Session file")
    )
    daily_results = overwrite_parquet(
        served.daily_gate(predictions, min_roc_auc), output_path
    )
    if enforce:
        served.require_latest_day_passed(daily_results)
    return daily_results
