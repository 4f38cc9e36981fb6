"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lpad

from funnelcast.llm.workers import apply_text_udf

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark):
    docs = (
        spark.newSession()
        .range(400, numPartitions=1)
        .select(lpad("id", 100_000, "x").alias("text"))
    )
    batch_bytes = apply_text_udf(
        docs,
        lambda batch: pa.array([batch.get_total_buffer_size()] * len(batch)),
        "long",
    )
    n_rows, max_batch_bytes = (
        docs.select(batch_bytes.alias("size")).agg(count("size"), F.max("size")).first()
    )
    assert n_rows == 400 and max_batch_bytes < 3 * 2**20


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    apply_text_udf(session.range(1), lambda batch: batch, "string")
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
