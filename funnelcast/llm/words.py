"""Vectorised word tokenisation and hashing that operate directly on Arrow buffers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Lookup table of word bytes: everything except ASCII whitespace.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``data``, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hash_sums = mix64(uint64_windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
    if len(long_spans := np.flatnonzero(lengths > 8)):
        chunk_offsets = sizes_to_offsets((lengths[long_spans] - 1) // 8)
        parent_indices = offsets_to_parent_indices(chunk_offsets)
        span_indices = long_spans[parent_indices]
        byte_offsets = 8 * (
            np.arange(len(parent_indices)) - chunk_offsets[parent_indices] + 1
        )
        chunks = (
            uint64_windows[starts[span_indices] + byte_offsets]
            & _PREFIX_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
        )
        hash_sums[long_spans] += np.add.reduceat(
            mix64(chunks ^ mix64(byte_offsets)), chunk_offsets[:-1]
        )
    return mix64(hash_sums + lengths.astype(np.uint64))


class WordSpans(NamedTuple):
    """Words as byte spans of ``data``. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> WordSpans:
    """Tokenise each text into maximal runs of ``word_bytes``."""
    data, text_offsets = flatten_text_bytes(texts)
    is_word_byte = word_bytes[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return WordSpans(
        data, starts, inclusive_ends - starts + 1, np.searchsorted(starts, text_offsets)
    )


def compute_unit_histograms(
    row_indices: np.ndarray, bin_indices: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Return the square roots of each row's relative bin frequencies: a unit vector, or zeros for an empty row."""
    counts = np.bincount(
        row_indices * n_bins + bin_indices.astype(np.int64), minlength=n_rows * n_bins
    ).reshape(n_rows, n_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(
        np.float32
    )
