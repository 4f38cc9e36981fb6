"""Tests for token counting and sequence packing, using full-text encoding by the tokenizer libraries as reference."""

import math
import os
import random
import zlib
from functools import cache
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelcast.errors import InvalidInput, MissingInputError
from funnelcast.llm import tokenizer as tokenizer_module
from funnelcast.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_sequences,
)
from funnelcast.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    pack_documents,
)
from funnelcast.llm.token_counts import count_tokens, build_token_count_table
from funnelcast.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    get_query_plan,
    collect_records,
)

TEXT_FRAGMENTS = [
    *" \n\t\r,.'▁  \u0085́\x00\x1cΣé語😀1(",
    "  ",
    "the",
    "Ing",
    "'s",
    "</s>",
    "<|endoftext|>",
]

load_cached_tokenizer = cache(Tokenizer.load)


@cache
def library_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text, add_special_tokens=False).ids


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER, "byte_bpe_50k.json"]
)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_pre_tokenized_encoding_matches_full_text_encoding(name, texts):
    assert load_cached_tokenizer(name).separators
    assert encode_texts(load_cached_tokenizer(name), texts) == list(
        map(library_encoder(name), texts)
    )


def test_encoding_is_exact_after_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokenizer_module, "CACHED_IDS", 500)
    tokenizer = Tokenizer.load(COUNTING_TOKENIZER)
    rng = random.Random(1)
    for text in (prose(rng, size) for size in (20, 20, 3_000, 20, 200, 20)):
        assert encode_texts(tokenizer, [text]) == [
            library_encoder(COUNTING_TOKENIZER)(text)
        ]


def test_tokenizer_with_cross_word_merges_encodes_full_text():
    vocabulary = {"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 4}
    model = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("a", " "), ("a ", "b")])
    )
    assert encode_texts(Tokenizer(model.to_str().encode(), ".json"), ["a b b"]) == [
        [4, 1, 2]
    ]


def test_missing_tokenizer_error_includes_filename():
    with pytest.raises(MissingInputError, match="absent.json"):
        Tokenizer.load("absent.json")


def test_token_counts_are_exact_and_require_no_shuffle(spark):
    rng = random.Random(2)
    tokenizer = load_cached_tokenizer(COUNTING_TOKENIZER)
    texts = [
        *2 * EDGE_CASE_TEXTS,
        prose(rng, 200_000),
        *(prose(rng, 50, "fr") for _ in range(50)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "n_tokens", "N_BYTES", "summary"
    )
    table = build_token_count_table(docs.repartition(3), tokenizer, entries=100)
    pre_tokens, _ = tokenizer.pre_tokens(pa.array(["th unheard"]))
    assert table.look_up(pre_tokens.hashes)[1].tolist() == [True, False]
    assert np.count_nonzero(table.slots) <= 100

    counts_df = count_tokens(docs, tokenizer, table).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    non_null_texts = [text or "" for text in texts]
    encode = library_encoder(COUNTING_TOKENIZER)
    assert_rows_equal(
        counts_df,
        [
            (i, len(text.encode()), len(encode(text)))
            for i, text in enumerate(non_null_texts)
        ],
    )
    assert "Exchange" not in get_query_plan(counts_df)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    malformed_df = spark.sql("SELECT string(X'61FF2062') AS text")
    expected = len(library_encoder(COUNTING_TOKENIZER)("a\ufffd b"))
    assert_rows_equal(
        count_tokens(malformed_df, load_cached_tokenizer(COUNTING_TOKENIZER)).drop(
            "text"
        ),
        [(4, expected)],
    )


def test_best_fit_selects_tightest_sequence_within_capacity_limits():
    def assign_sequences(lengths, **limits):
        return best_fit(np.array(lengths), SequenceCapacity(tokens=10, **limits))[
            0
        ].tolist()

    assert assign_sequences([6, 7, 3, 4]) == [0, 1, 1, 0]
    assert assign_sequences([2, 2, 2, 2, 2], documents=2) == [0, 0, 1, 1, 2]
    assert assign_sequences([8, 6, 4, 2], attention=0.5) == [0, 1, 2, 1]
    assert assign_sequences([2, 2, 7, 1], documents=4) == [0, 0, 1, 1]
    assert assign_sequences([2, 2, 7, 1], documents=4, weights=(0.1, 1, 0)) == [
        0,
        0,
        1,
        0,
    ]


def test_sequence_packing_is_lossless(spark):
    rng = random.Random(3)
    capacity = SequenceCapacity(tokens=256, documents=8)
    exact_fit_text = " ".join(["the"] * 255)
    texts = [
        *EDGE_CASE_TEXTS,
        exact_fit_text,
        f"{exact_fit_text} the",
        *(prose(rng, rng.randrange(1, 90)) for _ in range(900)),
    ]
    rows = [*enumerate(texts), *[(5000, "a repeated row")] * 40, (None, "no id")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "length", "ids", "shard"
    )
    pieces = tokenize_and_split(
        docs, load_cached_tokenizer(TRAINING_TOKENIZER), capacity.tokens, end_id=0
    )
    placements = pack_sequences(pieces, capacity, shard_pieces=400)

    bytes_by_piece, expected = {}, []
    for doc_id, text in rows:
        ids = [*library_encoder(TRAINING_TOKENIZER)(text or ""), 0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            bytes_by_piece[doc_id, piece] = piece_bytes = np.array(
                ids[start : start + 256], "<u4"
            ).tobytes()
            expected.append(
                (doc_id, piece, start, len(piece_bytes) // 4, zlib.crc32(piece_bytes))
            )
    assert_rows_equal(placements.drop("sequence_id", "offset"), expected)

    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(placements, pieces))
    }
    placement_rows = sorted(
        collect_records(placements), key=itemgetter("sequence_id", "offset")
    )
    for sequence_id, (*group,) in groupby(placement_rows, itemgetter("sequence_id")):
        *offsets, total = accumulate((row["length"] for row in group), initial=0)
        assert (
            [row["offset"] for row in group] == offsets
            and total <= 256
            and len(group) <= 8
        )
        assert sequences[sequence_id]["ids"] == b"".join(
            bytes_by_piece[row["doc_id"], row["piece"]] for row in group
        )
    assert len(sequences) <= 1.05 * math.ceil(
        sum(row["length"] for row in placement_rows) / 256
    )
    assert_tables_equal(
        pack_sequences(pieces.repartition(3), capacity, shard_pieces=400), placements
    )
    with pytest.raises(InvalidInput, match="does not fit"):
        pack_sequences(pieces, SequenceCapacity(tokens=255))


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        count_tokens(documents(spark, []), load_cached_tokenizer(COUNTING_TOKENIZER)),
        [],
    )
    assert_rows_equal(pack_documents(documents(spark, [])), [])
