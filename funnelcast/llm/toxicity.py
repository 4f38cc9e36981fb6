"""Compression-based toxicity scoring using two Zstandard dictionaries.

One dictionary is trained on non-toxic text, the other on the words that distinguish toxic text. Each window of a text
is compressed with the non-toxic dictionary alone, and again with the toxic one added. The bytes saved measure how far
the window is from non-toxic text. A calibrated model converts the window counts at several savings thresholds into a
probability.

The signal is a few short words in an otherwise non-toxic document, and two effects would mask it:

- A Zstandard match costs about as many bytes as a short word. Each word is therefore first encoded as three 8-byte hash
  codes: its 4-byte prefix, its 6-byte prefix and the full word. The prefixes also match unseen forms of a known stem.
- Frequency-based training would fill the toxic dictionary with common words. Its segments are instead selected by how
  overrepresented they are in toxic documents.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode_outer,
    lit,
    log,
    pmod,
    posexplode_outer,
    when,
)

from funnelcast.functions.draws import DEFAULT_SEED, uniform
from funnelcast.llm.training import SoftmaxRegression, sample_by_label
from funnelcast.llm.words import sizes_to_offsets, hash_spans, mix64, split_words
from funnelcast.llm.workers import to_arrow_lists, to_matrix, apply_text_udf
from funnelcast.operators.projection import union_by_name
from funnelcast.operators.ranks import first_per_key
from funnelcast.sources.scratch import checkpoint

WORDS_PER_WINDOW = 8
WINDOWS_PER_SPAN = 32
THRESHOLD = 0.7

# Maximum number of full documents sampled per class for training.
MAX_NON_TOXIC_SAMPLES = 8_000
MAX_TOXIC_SAMPLES = 2_000
# Zstandard's trainer holds its input in a single process and needs about 100 times the dictionary size. This limit
# allows about twice that, sampled uniformly from all windows of the sampled non-toxic documents.
MAX_SAMPLE_WINDOWS = 32_768

DICTIONARY_BYTES = 2**15

_STEM_BYTES = (4, 6)
_CODE_BYTES = 8
_WORD_BYTES = _CODE_BYTES * (len(_STEM_BYTES) + 1)
_WINDOW_BYTES = WORDS_PER_WINDOW * _WORD_BYTES
# Zstandard stores a block raw unless compression saves several bytes. Padding makes even a single match affect the size.
_WINDOW_PADDING = bytes(32)
# Approximate bytes saved by one, two and three matched codes.
_SAVINGS_THRESHOLDS = np.array([3, 8, 16])
_N_FOLDS = 4
_MIN_RATE_RATIO = 20
_IS_WORD_BYTE = np.isin(
    np.arange(256),
    [*(string.ascii_lowercase + string.digits).encode(), *range(128, 256)],
)


def _encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as a matrix with one row of hash codes per word, ignoring case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, starts, lengths, text_offsets = split_words(normalized, _IS_WORD_BYTE)
    prefix_sizes = [
        *(np.minimum(lengths, stem_bytes) for stem_bytes in _STEM_BYTES),
        lengths,
    ]
    codes = np.column_stack(
        [
            mix64(hash_spans(data, starts, sizes) + salt)
            for salt, sizes in enumerate(prefix_sizes)
        ]
    )
    return [codes[start:stop] for start, stop in pairwise(text_offsets.tolist())]


def _split_windows(codes: np.ndarray) -> list[bytes]:
    encoded = codes.tobytes()
    return [
        encoded[start : start + _WINDOW_BYTES] + _WINDOW_PADDING
        for start in range(0, len(encoded), _WINDOW_BYTES)
    ]


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes

    def __reduce__(self) -> tuple[type, tuple[bytes, bytes]]:
        return CompressionDictionaries, (self.ordinary, self.toxic)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """Compressors without and with the toxic content. The non-toxic content has the same match offsets in both."""
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_DFAST,
            window_log=17,
            hash_log=18,
            chain_log=16,
            min_match=7,
        )
        compressors = []
        for toxic_content in (bytes(len(self.toxic)), self.toxic):
            content = _WINDOW_PADDING + toxic_content + self.ordinary + _WINDOW_PADDING
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return compressors

    def savings(self, windows: list[bytes]) -> np.ndarray:
        """Return the bytes saved on each window by adding the toxic dictionary."""
        baseline_sizes, toxic_sizes = (
            np.fromiter(map(len, map(cctx.compress, windows)), np.int64)
            for cctx in self._compressors
        )
        return baseline_sizes - toxic_sizes

    def evidence(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [
                _compute_savings_features(self.savings(_split_windows(codes)))
                for codes in _encode_words(texts)
            ]
        )


def _compute_savings_features(savings: np.ndarray) -> np.ndarray:
    """Compute a text's feature vector from its per-window savings.

    Each threshold contributes the maximum number of windows that reach it in any sliding span, and the fraction of all
    windows that do. The last feature is the span length. Using the maximum keeps a toxic passage from being diluted
    in a long document.
    """
    cum_counts = np.cumsum(
        np.append(0, savings)[:, None] >= _SAVINGS_THRESHOLDS, axis=0
    )
    span_length = min(WINDOWS_PER_SPAN, len(savings))
    max_counts = (
        cum_counts[span_length:] - cum_counts[: len(cum_counts) - span_length]
    ).max(axis=0)
    return np.hstack(
        [
            np.log1p(max_counts),
            2 * np.sqrt(cum_counts[-1] / (len(savings) + 4)),
            np.log1p(span_length) / 4,
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    calibration: SoftmaxRegression

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration.posteriors(self.dictionaries.evidence(texts))[:, 1]
        )


def _deduplicate_and_assign_folds(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label and assign a ``fold``. Duplicates would make all their words look discriminative."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        word_hashes = (codes[:, -1] for codes in _encode_words(texts))
        shingle_hashes = (
            (
                mix64(mix64(words[:-2]) + words[1:-1]) + words[2:]
                if len(words) > 2
                else words
            )
            for words in word_hashes
        )
        return pa.array(
            np.array(
                [hashes.min(initial=2**64 - 1) for hashes in shingle_hashes], np.uint64
            ).view(np.int64)
        )

    examples = examples.withColumn(
        "family", apply_text_udf(examples, compute_minhashes, "long")
    )
    deduplicated = first_per_key(examples, ["label", "family"], ["draw"])
    return checkpoint(deduplicated.withColumn("fold", pmod("family", lit(_N_FOLDS))))


def _train_non_toxic_dictionary(
    examples: DataFrame, max_windows: int, seed: int
) -> bytes:
    """Run Zstandard's dictionary trainer on up to ``max_windows`` random windows from the non-toxic examples."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        by_text = [
            [window.removesuffix(_WINDOW_PADDING) for window in _split_windows(codes)]
            for codes in _encode_words(texts)
        ]
        return pa.array(by_text, pa.list_(pa.binary()))

    exploded_windows = posexplode_outer(
        apply_text_udf(examples, extract_windows, "array<binary>")
    ).alias("place", "window")
    candidates = (
        examples.filter("label = 0").select("doc_id", exploded_windows).dropna()
    )
    with_random_key = candidates.select(
        uniform(seed, "windows", "doc_id", "place").alias("draw"), "window"
    )
    windows = sorted(
        with_random_key.orderBy("draw", "window")
        .limit(max_windows)
        .toArrow()["window"]
        .to_pylist()
    )
    if sum(map(len, windows)) <= DICTIONARY_BYTES:
        return b"".join(windows)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, windows, k=_WORD_BYTES, d=_CODE_BYTES
    ).as_bytes()


def _train_toxic_dictionaries(examples: DataFrame) -> list[bytes]:
    """Train one dictionary with each fold held out, followed by one on all folds."""

    def extract_distinct_codes(texts: pa.Array) -> pa.Array:
        code_sets = [np.unique(codes) for codes in _encode_words(texts)]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, code_sets))),
            np.concatenate(code_sets).view(np.int64),
        )

    def count_per_training_set(label: int) -> Column:
        training_filters = (
            col("fold") != holdout_fold for holdout_fold in range(_N_FOLDS + 1)
        )
        return array(
            *(
                count_if((col("label") == label) & in_training_set)
                for in_training_set in training_filters
            )
        )

    count_exprs = count_per_training_set(0).alias("ordinary"), count_per_training_set(
        1
    ).alias("toxic")
    n_non_toxic, n_toxic = examples.agg(*count_exprs).first()
    doc_codes = examples.withColumn(
        "code",
        explode_outer(apply_text_udf(examples, extract_distinct_codes, "array<long>")),
    )
    doc_freqs = checkpoint(
        doc_codes.groupBy("code").agg(*count_exprs).filter(col("toxic")[_N_FOLDS] > 1)
    ).dropna()

    def select_discriminative_codes(fold: int) -> DataFrame:
        """Select codes that are strongly overrepresented in toxic examples and pass a likelihood ratio test."""
        non_toxic_count = col("ordinary")[fold]
        toxic_count = col("toxic")[fold]
        n_examples = n_non_toxic[fold] + n_toxic[fold] + 2
        prior = (n_toxic[fold] + 1) / n_examples
        log_ratio = sum(
            when(
                count > 0,
                count * log(count / (non_toxic_count + toxic_count) / expected_share),
            ).otherwise(0)
            for count, expected_share in (
                (toxic_count, prior),
                (non_toxic_count, 1 - prior),
            )
        )
        is_candidate = (
            toxic_count / prior >= _MIN_RATE_RATIO * non_toxic_count / (1 - prior)
        ) & (log_ratio > math.log(n_examples))
        top_codes = (
            doc_freqs.filter(is_candidate)
            .orderBy(log_ratio.desc(), "code")
            .limit(DICTIONARY_BYTES // _CODE_BYTES)
        )
        return top_codes.select(lit(fold).alias("number"), "code")

    selected = (
        union_by_name(map(select_discriminative_codes, range(_N_FOLDS + 1)))
        .toArrow()
        .sort_by("code")
    )
    return [
        selected["code"].to_numpy()[selected["number"].to_numpy() == fold].tobytes()
        for fold in range(_N_FOLDS + 1)
    ]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_ordinary: int = MAX_NON_TOXIC_SAMPLES,
    max_toxic: int = MAX_TOXIC_SAMPLES,
    seed: int = DEFAULT_SEED,
    max_windows: int = MAX_SAMPLE_WINDOWS,
) -> ToxicityModel:
    """Train the dictionaries and calibrate the score on ``labels`` (``doc_id``, and ``label`` 1 for toxic, else 0).

    Both steps use a random sample of full documents: at most ``max_ordinary`` non-toxic and ``max_toxic`` toxic ones.
    The non-toxic dictionary is trained on up to ``max_windows`` windows sampled across the non-toxic documents.
    Calibration uses out-of-fold features: each document is compressed with a toxic dictionary trained without it.
    Null and conflicting labels are ignored. With no labelled documents, every score is 0.5.
    """
    sample = sample_by_label(documents, labels, {0: max_ordinary, 1: max_toxic}, seed)
    examples = _deduplicate_and_assign_folds(sample.texts)
    non_toxic = _train_non_toxic_dictionary(examples, max_windows, seed)
    *out_of_fold_dicts, final_dicts = (
        CompressionDictionaries(non_toxic, toxic)
        for toxic in _train_toxic_dictionaries(examples)
    )

    def compute_out_of_fold_features(fold: int) -> DataFrame:
        dictionaries = out_of_fold_dicts[fold]
        features = apply_text_udf(
            examples,
            lambda texts: to_arrow_lists(dictionaries.evidence(texts)),
            "array<double>",
        )
        return examples.filter(col("fold") == fold).select(
            "draw", "label", features.alias("evidence")
        )

    rows = (
        union_by_name(map(compute_out_of_fold_features, range(_N_FOLDS)))
        .toArrow()
        .sort_by("draw")
    )
    features = to_matrix(rows["evidence"], 2 * len(_SAVINGS_THRESHOLDS) + 1)
    classes = rows["label"].to_numpy()
    return ToxicityModel(
        final_dicts,
        SoftmaxRegression.fit(
            features, classes, sample.weights(classes), n_classes=2, ridge=0.1
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the document is toxic, computed over the full text.

    Null or empty text has no windows and gets the score of an all-zero feature vector. Only ``text`` is read, so nulls
    in other columns and duplicate rows pass through. Empty input returns no rows.
    """
    return documents.withColumn(
        "score", apply_text_udf(documents, model.scores, "double")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their original columns."""
    return documents.filter(
        apply_text_udf(documents, model.scores, "double") < threshold
    )
