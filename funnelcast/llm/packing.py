"""Training sequence packing using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost. With a per-document attention mask, that
cost is the sum of the squared lengths. Documents are split into pieces, which are packed longest first. Each piece is
assigned to the sequence that satisfies all three limits and is left with the smallest weighted norm of residual
capacity.

Pieces are hash-partitioned into shards of bounded size. Each shard has the same length distribution as the corpus and
is packed independently, at an overhead of less than one sequence in several thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from funnelcast.errors import InvalidInput
from funnelcast.llm.joins import skew_join
from funnelcast.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from funnelcast.llm.words import sizes_to_offsets, offsets_to_parent_indices
from funnelcast.llm.workers import prepare_workers, iter_text_slices, valid_utf8_text
from funnelcast.operators.expand import repeat_rows
from funnelcast.sources.scratch import checkpoint

PIECES_PER_SHARD = 16_384

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
_PLACEMENT_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the weight of each residual capacity fraction in the best-fit score.

    ``attention`` is a fraction of the attention cost of one full-length document. A piece that exceeds this limit
    on its own is placed in a separate sequence.
    """

    tokens: int = 2048
    documents: int = 512
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-5)

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.documents, self.attention) <= 0
            or min(self.weights) < 0
        ):
            raise InvalidInput(
                f"Capacities must be positive, and weights not negative: {self}"
            )


def tokenize_and_split(
    documents: DataFrame, tokenizer: Tokenizer, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (token ids as little-endian uint32). A null or
    empty text yields one piece containing only ``end_id``. Duplicate rows and null ids get no special handling.
    """
    prepare_workers(documents.sparkSession)
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def build_pieces(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        token_ids, token_offsets = broadcast_tokenizer.value.encode(texts)
        token_ids = np.insert(token_ids, token_offsets[1:], end_id)
        token_counts = np.diff(token_offsets) + 1
        piece_offsets = sizes_to_offsets(-(-token_counts // max_tokens))
        doc_indices = offsets_to_parent_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
        )
        byte_offsets = (TOKEN_ID_DTYPE.itemsize * sizes_to_offsets(lengths)).astype(
            np.int32
        )
        token_bytes = pa.Array.from_buffers(
            pa.binary(),
            len(doc_indices),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
        )
        columns = [
            doc_ids.take(doc_indices),
            piece_indices.astype(np.int32),
            piece_indices * max_tokens,
            lengths,
            token_bytes,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                yield build_pieces(batch["doc_id"][row_offset:], texts)
                row_offset += len(texts)

    texts = documents.select(col("doc_id").cast("long"), valid_utf8_text())
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each one's sequence index and offset within that sequence."""
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    token_weight, document_weight, attention_weight = (
        np.array(capacity.weights) / limits**2
    )
    free_tokens, free_doc_slots, free_attention = np.repeat(
        limits[:, None], len(lengths), axis=1
    )
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for i, length in enumerate(lengths.tolist()):
        candidates = np.flatnonzero(free_tokens[:n_open] >= length)
        candidates = candidates[
            (free_doc_slots[candidates] >= 1)
            & (free_attention[candidates] >= length**2)
        ]
        if len(candidates):
            residual_norms = (
                token_weight * (free_tokens[candidates] - length) ** 2
                + document_weight * (free_doc_slots[candidates] - 1) ** 2
                + attention_weight * (free_attention[candidates] - length**2) ** 2
            )
            best_sequence = candidates[residual_norms.argmin()]
        else:
            best_sequence, n_open = n_open, n_open + 1
        sequence_indices[i], offsets[i] = (
            best_sequence,
            capacity.tokens - free_tokens[best_sequence],
        )
        free_tokens[best_sequence] -= length
        free_doc_slots[best_sequence] -= 1
        free_attention[best_sequence] -= length**2
    return sequence_indices, offsets


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_sequences(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each piece from :func:`tokenize_and_split`.

    Token ids are represented by their ``ids_crc32`` checksum to avoid shuffling them. Ties in length are broken by
    ``doc_id``, duplicate pieces are placed separately, and empty input returns an empty DataFrame. A piece longer than
    a sequence raises ``InvalidInput``. The result is independent of input order and partitioning.
    """
    piece_counts = checkpoint(_with_checksum(pieces).groupBy(*_PIECE_COLUMNS).count())
    n_pieces, max_length = (
        piece_counts.agg(F.sum("count"), F.max("length")).fillna(0).first()
    )
    if max_length > capacity.tokens:
        raise InvalidInput(
            f"A piece of {max_length} tokens does not fit into a sequence of {capacity.tokens}"
        )
    shard = pmod(
        xxhash64(*_PIECE_COLUMNS, "copy"),
        lit(max(1, math.ceil(n_pieces / shard_pieces))),
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in _PIECE_COLUMNS),
            ]
        )
        sequence_indices, offsets = best_fit(rows["length"].to_numpy(), capacity)
        sequence_ids = pa.array((rows["shard"].to_numpy() << 32) + sequence_indices)
        return (
            rows.select(list(_PIECE_COLUMNS))
            .append_column("sequence_id", sequence_ids)
            .append_column("offset", [offsets])
        )

    sharded_pieces = repeat_rows(piece_counts, "count", "copy").withColumn(
        "shard", shard
    )
    return sharded_pieces.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def assemble_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    join_keys = {
        "key": xxhash64(*_PIECE_COLUMNS),
        "second_key": xxhash64(*reversed(_PIECE_COLUMNS)),
    }
    piece_tokens = (
        _with_checksum(pieces)
        .withColumns(join_keys)
        .select(*join_keys, "ids")
        .dropDuplicates([*join_keys])
    )
    return (
        skew_join(placements.withColumns(join_keys), piece_tokens, *join_keys)
        .groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
