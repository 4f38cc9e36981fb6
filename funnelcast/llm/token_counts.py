"""Exact token counts, computed map-side with a two-tier lookup.

The first tier is a broadcast hash table of token counts for the corpus's frequent pre-tokens. The second is a
per-worker cache in front of the tokenizer. Pre-tokens are never shuffled, and the contents of the tiers affect only
performance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from funnelcast.llm.tokenizer import Tokenizer
from funnelcast.llm.words import sizes_to_offsets
from funnelcast.llm.workers import (
    apply_text_udf,
    prepare_workers,
    iter_text_slices,
    valid_utf8_text,
)

# The table has four 8-byte slots per entry: 4 MiB regardless of corpus size.
LOOKUP_TABLE_SIZE = 2**17

_SUMMARY_DTYPE = np.dtype([("hash", "<u8"), ("count", "<f4"), ("length", "u1")])
_EMPTY_SUMMARY = np.empty(0, _SUMMARY_DTYPE)
_LENGTH_MASK = np.uint64(0xFF)


class TokenCountTable:
    """Token counts keyed by 64-bit pre-token hash. The slot index implies the hash's low byte, so that byte stores the count."""

    def __init__(self, summary: np.ndarray = _EMPTY_SUMMARY) -> None:
        self.slots = np.zeros(max(256, 4 << (len(summary) - 1).bit_length()), np.uint64)
        summary = summary[np.argsort(-summary["count"], kind="stable")]
        slot_indices, most_frequent = np.unique(
            self._places(summary["hash"]), return_index=True
        )
        self.slots[slot_indices] = (
            summary["hash"] & ~_LENGTH_MASK | summary["length"]
        )[most_frequent]

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.slots) - 1)).view(np.int64)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the stored token counts and a hit mask marking those that match the requested hashes."""
        entries = self.slots[self._places(hashes)]
        return (entries & _LENGTH_MASK).view(np.int64), (
            entries ^ hashes
        ) <= _LENGTH_MASK


def _summarise_pretokens(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Summarise the pre-tokens that occur more than once in ``texts`` and whose token count fits in a table slot."""
    pre_tokens, _ = tokenizer.pre_tokens(texts)
    order = np.argsort(pre_tokens.hashes)
    sorted_hashes = pre_tokens.hashes[order]
    run_starts = np.flatnonzero(np.diff(sorted_hashes, prepend=~sorted_hashes[:1]))
    counts = np.diff(run_starts, append=len(order))
    repeated = pre_tokens.take(order[run_starts[counts > 1]])
    lengths = tokenizer.lengths(repeated)
    return np.rec.fromarrays(
        [repeated.hashes, counts[counts > 1], lengths], dtype=_SUMMARY_DTYPE
    )[lengths <= _LENGTH_MASK]


def _merge_summaries(entries: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two summaries, keeping at most ``entries`` of the most frequent pre-tokens."""
    combined = np.concatenate([one, other])
    _, first_indices, inverse = np.unique(
        combined["hash"], return_index=True, return_inverse=True
    )
    merged = combined[first_indices]
    merged["count"] = np.bincount(inverse, combined["count"])
    return (
        merged
        if len(merged) <= entries
        else merged[np.sort(np.argpartition(-merged["count"], entries)[:entries])]
    )


def build_token_count_table(
    documents: DataFrame, tokenizer: Tokenizer, entries: int = LOOKUP_TABLE_SIZE
) -> TokenCountTable:
    """Build the first-tier lookup table from ``documents``. It can be reused for similar corpora.

    Each partition is reduced to a summary of at most ``entries`` hashes, and these are merged by tree aggregation.
    """
    prepare_workers(documents.sparkSession)
    bc_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    merge = partial(_merge_summaries, entries)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            _summarise_pretokens(bc_tokenizer.value, texts)
            for batch in batches
            for texts in iter_text_slices(batch["text"])
        )
        yield pa.record_batch(
            {"summary": [reduce(merge, summaries, _EMPTY_SUMMARY).tobytes()]}
        )

    summaries = documents.select(valid_utf8_text()).mapInArrow(
        summarise_partition, "summary binary"
    )
    summary_rdd = summaries.rdd.map(
        lambda row: np.frombuffer(row.summary, _SUMMARY_DTYPE)
    )
    return TokenCountTable(
        summary_rdd.treeAggregate(_EMPTY_SUMMARY, merge, merge, depth=3)
    )


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, table: TokenCountTable | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, computed over the full text. Both are 0 for null or empty text.

    ``table`` must match the tokenizer; if omitted, it is built in an extra pass over the documents. Only ``text`` is
    read, so nulls in other columns and duplicate rows pass through. Empty input returns no rows.
    """
    bc_tiers = documents.sparkSession.sparkContext.broadcast(
        (table or build_token_count_table(documents, tokenizer), tokenizer)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        lookup_table, worker_tokenizer = bc_tiers.value
        pre_tokens, text_offsets = worker_tokenizer.pre_tokens(texts)
        lengths, is_hit = lookup_table.look_up(pre_tokens.hashes)
        lengths[~is_hit] = worker_tokenizer.lengths(
            pre_tokens.take(np.flatnonzero(~is_hit))
        )
        return pa.array(np.diff(sizes_to_offsets(lengths)[text_offsets]))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return documents.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": apply_text_udf(documents, count_batch_tokens, "long"),
        }
    )
