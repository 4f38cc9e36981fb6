"""Batch scoring job."""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from funnelcast.model.classifier import MODEL_FILE, PROBABILITY_COLUMN, ConversionModel
from funnelcast.model.metrics import THRESHOLD
from funnelcast.plans.serving import INPUT_COLUMNS, model_inputs
from funnelcast.schemas import IDS, REQUEST_LOG, SCHEMAS, SCORE_REQUESTS
from funnelcast.session import run_in_parallel
from funnelcast.sources import files
from funnelcast.sources.online_store import OnlineStore
from funnelcast.sources.tables import overwrite_parquet, read_with_schema

# Tables written to the output folder.
RESPONSES_TABLE = "responses"
INVALID_TABLE = "invalid_requests"
LOG_TABLE = "request_log"


def score_requests(
    spark: SparkSession,
    request_path: str,
    model_folder: str,
    store: OnlineStore,
    output_path: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score a batch of requests, write one response per request and return the responses.

    Requests whose IDs cannot be resolved are also quarantined, with the ID names listed in ``missing``. Every request
    is logged in the service's request log format. The log partition is keyed by the request files, model and
    threshold, so it is only overwritten by a rerun with the same inputs.
    """
    start_time = time.monotonic()
    model = ConversionModel.load(spark, model_folder)
    requests = read_with_schema(
        spark, request_path, "Score requests", SCHEMAS[SCORE_REQUESTS]
    )
    input_fingerprint = files.fingerprint(
        spark, [request_path, files.join(model_folder, MODEL_FILE)]
    )
    run_id = hashlib.sha256(f"{input_fingerprint}:{threshold!r}".encode()).hexdigest()[
        :15
    ]
    scored = model.score(
        model_inputs(requests, store.look_up), threshold, only_if=col("status") == "ok"
    )
    responses = overwrite_parquet(scored, files.join(output_path, RESPONSES_TABLE))

    invalid = responses.filter(col("error") == "invalid").select(
        "request_id", "requested_at", *IDS, "missing"
    )
    # Request IDs repeat across batches, so XOR them with the run ID to give each run its own range of call IDs.
    call_id = col("request_id").bitwiseXOR(int(run_id, 16))
    request_log = to_request_log(responses, call_id, time.monotonic() - start_time)
    run_in_parallel(
        spark,
        lambda: overwrite_parquet(invalid, files.join(output_path, INVALID_TABLE)),
        lambda: overwrite_parquet(
            request_log, files.join(output_path, LOG_TABLE, f"run=r{run_id}")
        ),
    )
    return responses.select(*INPUT_COLUMNS, PROBABILITY_COLUMN, "will_purchase")


def to_request_log(
    responses: DataFrame, call_id: Column, elapsed_seconds: float
) -> DataFrame:
    """Convert responses to request log rows. They were scored as one batch, so the elapsed time is split evenly."""
    latency = lit(elapsed_seconds / max(responses.count(), 1))
    log_cols = {
        "call_id": call_id,
        "ts": current_timestamp(),
        "latency_seconds": latency,
    }
    request_log = responses.withColumns(log_cols).withColumnRenamed(
        PROBABILITY_COLUMN, "probability"
    )
    return request_log.select(*SCHEMAS[REQUEST_LOG].names)
