"""Tokenization with a pre-token cache, so that each worker encodes a distinct word only once.

A *pre-token* is a word with its leading whitespace, or the punctuation after a word. Most tokenizers never merge
across pre-token boundaries, so a text's token IDs are the concatenated IDs of its pre-tokens. Each tokenizer is
checked for this on first use. If the check fails, it falls back to coarser splits, up to whole texts.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable
from functools import cached_property
from itertools import chain, product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from funnelcast.errors import InvalidInput, MissingInputError
from funnelcast.llm.words import sizes_to_offsets, hash_spans, flatten_text_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each worker's cache uses at most 80 MiB. It is cleared when it reaches CACHED_IDS token IDs.
CACHE_SLOTS = 2**22
CACHED_IDS = 2**23

_PARTS_PER_BATCH = 1024
_SPACE_MARK = "▁"
# Appending this protobuf message to a SentencePiece model sets normalizer_spec.add_dummy_prefix to false.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_WORDS = (
    "The",
    "e.g.,",
    "it's",
    "(x);",
    "20.48",
    "naïve...",
    "語",
    "</s>",
    "<|endoftext|>",
    _SPACE_MARK,
    "",
)
_PROBE_SEPARATORS = (" ", "   ", "\n", "\n\n", " \n ", "\r\n", "\t ", "  ", ", ")


class _HuggingFaceBackend:
    """Backend for Hugging Face ``tokenizers`` files."""

    def __init__(self, content: bytes) -> None:
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()

    def pieces(self) -> Iterable[str]:
        return self._model.get_vocab()

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def encode_text(self, text: str) -> list[int]:
        return self._model.encode(text, add_special_tokens=False).ids

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all parts and the token count of each part."""
        encoded = self._model.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, TOKEN_ID_DTYPE), np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(parts)
        )


class _SentencePieceBackend:
    """Backend for SentencePiece models. The dummy prefix space must be added once per text, not once per part."""

    def __init__(self, content: bytes) -> None:
        self._model = self._for_parts = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        self._adds_space = (
            self._model.normalize(" a ") == f"{2 * _SPACE_MARK}a{_SPACE_MARK}"
        )
        if self._adds_space:
            self._for_parts = sentencepiece.SentencePieceProcessor(
                model_proto=content + _NO_DUMMY_PREFIX_PROTO
            )

    def pieces(self) -> Iterable[str]:
        return (
            self._model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            for token_id in range(len(self._model))
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.equal(pc.binary_length(texts), 0),
            texts,
            pc.binary_replace_slice(texts, 0, 0, " "),
        )

    def encode_text(self, text: str) -> list[int]:
        return self._model.encode(text)

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._for_parts.encode(parts, num_threads=1)
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), np.fromiter(
            map(len, encoded), np.int64
        )


_BACKENDS_BY_SUFFIX = {".json": _HuggingFaceBackend, ".model": _SentencePieceBackend}


class PreTokens(NamedTuple):
    """Pre-tokens and the 64-bit hashes used as their lookup keys."""

    texts: pa.Array
    hashes: np.ndarray

    def take(self, indices: np.ndarray) -> PreTokens:
        return PreTokens(self.texts.take(indices), self.hashes[indices])


def _pretokenize(texts: pa.Array, separators: str) -> tuple[PreTokens, np.ndarray]:
    """Split before whitespace that follows a visible character, and before punctuation that follows a letter."""
    data, text_offsets = flatten_text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for separator in separators.encode():
        is_boundary[:-1] |= data == separator
    positions = np.flatnonzero(is_boundary)
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, the SentencePiece space marker and all non-ASCII whitespace start with byte C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    is_boundary[positions] = _IS_LETTER[prev1] | after_visible & (
        data[positions] <= 0x20
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return PreTokens(
        parts, hash_spans(data, offsets[:-1], np.diff(offsets))
    ), np.searchsorted(offsets, text_offsets)


class _PreTokenCache:
    """Direct-mapped cache of token IDs by pre-token. A slot collision evicts the existing entry."""

    def __init__(self, backend: _HuggingFaceBackend | _SentencePieceBackend) -> None:
        self._engine = backend
        self._hashes = np.zeros(CACHE_SLOTS, np.uint64)
        self._places = np.zeros(CACHE_SLOTS, np.int32)
        # Entries are length-prefixed: the token count, followed by the token IDs.
        self.entries = np.zeros(CACHED_IDS, TOKEN_ID_DTYPE)
        self._used = 0

    def locate(self, pre_tokens: PreTokens) -> np.ndarray:
        """Return each pre-token's offset in ``entries``, valid until the next call. Cache misses are encoded first."""
        if self._used >= CACHED_IDS:
            self._hashes[:], self._used = 0, 0
        slots = (pre_tokens.hashes & np.uint64(len(self._hashes) - 1)).view(np.int64)
        offsets = self._places[slots]
        misses = np.flatnonzero(self._hashes[slots] != pre_tokens.hashes)
        if len(misses):
            _, first_per_hash, inverse = np.unique(
                pre_tokens.hashes[misses], return_index=True, return_inverse=True
            )
            parts = (
                pre_tokens.texts.take(misses[first_per_hash])
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            new_offsets = [
                self._add(parts[start : start + _PARTS_PER_BATCH])
                for start in range(0, len(parts), _PARTS_PER_BATCH)
            ]
            offsets[misses] = np.concatenate(new_offsets)[inverse]
            new_slots, first_idx = np.unique(slots[misses], return_index=True)
            self._hashes[new_slots], self._places[new_slots] = (
                pre_tokens.hashes[misses[first_idx]],
                offsets[misses[first_idx]],
            )
        return offsets

    def _add(self, parts: list[str]) -> np.ndarray:
        ids, counts = self._engine.encode_parts(parts)
        offsets = self._used + sizes_to_offsets(counts + 1)
        self._used = offsets[-1]
        if self._used > len(self.entries):
            self.entries = np.resize(self.entries, self._used + self._used // 8)
        self.entries[offsets[0] : self._used] = np.insert(
            ids, sizes_to_offsets(counts)[:-1], counts
        )
        return offsets[:-1]


class Tokenizer:
    """A tokenizer backed by a Hugging Face ``.json`` or SentencePiece ``.model`` file. It adds no special tokens.

    Only the file content is pickled. When broadcast, each Python worker reuses one model and one cache across all
    its tasks.
    """

    def __init__(self, content: bytes, suffix: str) -> None:
        if suffix not in _BACKENDS_BY_SUFFIX:
            raise InvalidInput(
                f"A tokenizer file ends in {' or '.join(_BACKENDS_BY_SUFFIX)}, not in {suffix!r}"
            )
        self._content, self._suffix = content, suffix

    def __reduce__(self) -> tuple[type, tuple[bytes, str]]:
        return Tokenizer, (self._content, self._suffix)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Tokenizer:
        """Load a local tokenizer file. Relative names resolve against ``directory``, or ``$TOKENIZER_DIR`` by default."""
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if not path.is_file():
            raise MissingInputError(
                f"Tokenizer not found: {path}. {TOKENIZER_DIR_ENV_VAR} names the default folder"
            )
        return cls(path.read_bytes(), path.suffix)

    @cached_property
    def _engine(self) -> _HuggingFaceBackend | _SentencePieceBackend:
        return _BACKENDS_BY_SUFFIX[self._suffix](self._content)

    @cached_property
    def _cache(self) -> _PreTokenCache:
        return _PreTokenCache(self._engine)

    @cached_property
    def separators(self) -> str:
        """The characters before which a text can be split without changing its token IDs."""
        return next(filter(self._can_cut_at, (" \n,.", " \n", " ")), "")

    def _can_cut_at(self, separators: str) -> bool:
        backend = self._engine
        if any(
            map(
                re.compile(rf"(\S(?=\s)|[A-Za-z])[{separators}]").search,
                backend.pieces(),
            )
        ):
            return False
        probe_texts = [
            "".join(parts)
            for parts in product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS)
        ]
        pre_tokens, _ = _pretokenize(backend.prepare(pa.array(probe_texts)), separators)
        ids, _ = backend.encode_parts(pre_tokens.texts.to_pylist())
        return ids.tolist() == list(
            chain.from_iterable(map(backend.encode_text, probe_texts))
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[PreTokens, np.ndarray]:
        """Return the concatenated pre-tokens of all texts and the offsets that delimit each text."""
        return _pretokenize(self._engine.prepare(texts), self.separators)

    def lengths(self, pre_tokens: PreTokens) -> np.ndarray:
        """Return the token count of each pre-token."""
        cache_offsets = self._cache.locate(pre_tokens)
        return self._cache.entries[cache_offsets]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        cache_offsets = self._cache.locate(pre_tokens)
        lengths = self._cache.entries[cache_offsets]
        token_offsets = sizes_to_offsets(lengths)
        ids = self._cache.entries[
            np.repeat(cache_offsets + 1 - token_offsets[:-1], lengths)
            + np.arange(token_offsets[-1])
        ]
        return ids, token_offsets[text_offsets]
