"""Helpers for running this package's NumPy code in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from funnelcast.sources.shipping import ship_library

# Process texts in slices of about this size, so task memory scales with the longest text rather than the batch size.
SLICE_BYTES = 2**20
_BYTES_PER_ROW = 256

# Keep Arrow batches small: the executor and its Python worker hold several off-heap copies of each batch, and both
# retain that memory for later tasks.
BATCH_BYTES = 2 * SLICE_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless a limit is already configured."""
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop = int(
            np.searchsorted(cumulative_bytes, cumulative_bytes[start] + SLICE_BYTES)
        )
        yield texts[start:stop]
        start = stop


def apply_text_udf(
    documents: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice at a time."""
    prepare_workers(documents.sparkSession)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(process_batch, return_type)(valid_utf8_text())


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Flatten an Arrow list array into a matrix with ``width`` columns."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(-1, width)
