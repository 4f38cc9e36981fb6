"""Document quality scoring using attention-based multiple-instance learning.

Each document is a bag of passages, and labels exist only at the bag level. The model encodes each passage, pools the
encodings with gated attention and scores the weighted mean, so it learns which passages matter without passage-level
labels. See Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from funnelcast.functions.draws import DEFAULT_SEED
from funnelcast.llm.training import (
    Parameters,
    minimise_with_adam,
    collect_features,
    sample_by_label,
    sigmoid,
)
from funnelcast.llm.words import (
    WordSpans,
    sizes_to_offsets,
    mix64,
    offsets_to_parent_indices,
    split_words,
    compute_unit_histograms,
)
from funnelcast.llm.workers import apply_text_udf

WORDS_PER_PASSAGE = 64

# Per-label limits on the number of full documents and passages in the training sample.
MAX_SAMPLE_DOCUMENTS = 2_000
MAX_SAMPLE_PASSAGES = 20_000

_WORD_BINS = 128
_HIDDEN, _ATTENTION = 32, 16
_STEPS = 800
_BAGS_PER_STEP = 64
_RATE = 0.02
_DECAY = 1e-4

# Byte classes, numbered from 1. All other ASCII characters belong to class 0.
_BYTE_CLASSES = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    b" \t\v\f\r",
    b"\n",
    b".,;:",
    b"!?",
    range(128, 256),
)
_BYTE_TO_CLASS = sum(
    class_id * np.isin(np.arange(256), list(members))
    for class_id, members in enumerate(_BYTE_CLASSES, 1)
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
N_FEATURES = _N_BYTE_CLASSES**2 + _WORD_BINS + 6


class PassageBags(NamedTuple):
    """Passage ``features`` grouped into bags, one row per passage. Bag ``i`` spans rows ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> PassageBags:
        bounds = sizes_to_offsets(np.diff(self.bounds)[indices])
        return PassageBags(
            self.features[
                np.arange(bounds[-1])
                + (self.bounds[indices] - bounds[:-1])[
                    offsets_to_parent_indices(bounds)
                ]
            ],
            bounds,
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


def _count_passages(words: WordSpans) -> np.ndarray:
    return np.maximum(-(-np.diff(words.bounds) // WORDS_PER_PASSAGE), 1)


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_positions]] = is_duplicate[
        order[duplicate_positions + 1]
    ] = True
    return is_duplicate


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text into evenly sized passages and extract character, word, repetition and length features."""
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    n_passages = _count_passages(words)
    bounds = sizes_to_offsets(n_passages)
    text_indices = offsets_to_parent_indices(words.bounds)
    word_positions = np.arange(len(text_indices)) - words.bounds[text_indices]
    total_passages = bounds[-1]
    passage_indices = (
        bounds[text_indices]
        + word_positions * n_passages[text_indices] // n_words[text_indices]
    )
    passage_sizes = np.bincount(passage_indices, minlength=total_passages)

    def average_by_passage(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_indices, word_values, total_passages) / np.maximum(
            passage_sizes, 1
        )

    # Assign each word the byte bigrams from its start up to the next word in the same text.
    n_bigrams = np.where(
        word_positions + 1 < n_words[text_indices],
        np.roll(words.starts, -1) - words.starts,
        words.lengths - 1,
    )
    bigram_starts = np.repeat(
        words.starts - sizes_to_offsets(n_bigrams)[:-1], n_bigrams
    ) + np.arange(n_bigrams.sum())
    bigram_bins = (
        _BYTE_TO_CLASS[words.data[bigram_starts]] * _N_BYTE_CLASSES
        + _BYTE_TO_CLASS[words.data[bigram_starts + 1]]
    )

    hashes = words.hashes()
    prev_hashes = np.where(word_positions > 0, np.roll(hashes, 1), 0)
    columns = [
        compute_unit_histograms(
            np.repeat(passage_indices, n_bigrams),
            bigram_bins,
            total_passages,
            _N_BYTE_CLASSES**2,
        ),
        compute_unit_histograms(
            passage_indices, hashes % _WORD_BINS, total_passages, _WORD_BINS
        ),
        average_by_passage(hashes == prev_hashes),
        average_by_passage(_is_repeated(hashes + mix64(passage_indices))),
        average_by_passage(
            _is_repeated(hashes + mix64(prev_hashes + mix64(text_indices)))
        ),
        np.log1p(average_by_passage(words.lengths)) / 2,
        np.log1p(passage_sizes) / 2,
        np.log1p(np.repeat(n_words, n_passages)) / 8,
    ]
    return PassageBags(np.column_stack(columns).astype(np.float32), bounds)


class _Activations(NamedTuple):
    """Forward pass activations. ``pooled`` and ``scores`` are per bag; the rest are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(params: Parameters, bags: PassageBags) -> _Activations:
    bag_indices = offsets_to_parent_indices(bags.bounds)
    encoded = np.tanh(bags.features @ params["encoder"] + params["encoder_bias"])
    content = np.tanh(encoded @ params["content"])
    gate = sigmoid(encoded @ params["gate"])
    relevance = (content * gate) @ params["relevance"]
    exp_relevance = np.exp(
        relevance - np.maximum.reduceat(relevance, bags.bounds[:-1])[bag_indices]
    )
    attention = exp_relevance / bags.sums(exp_relevance)[bag_indices]
    pooled = bags.sums(attention[:, None] * encoded)
    return _Activations(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ params["output"] + params["output_bias"]),
    )


def compute_gradients(
    params: Parameters, bags: PassageBags, labels: np.ndarray
) -> Parameters:
    """Compute the gradient of the mean bag-level log loss with respect to each parameter."""
    bag_indices = offsets_to_parent_indices(bags.bounds)
    encoded, content, gate, attention, pooled, scores = forward(params, bags)
    d_logit = (scores - labels) / len(labels)
    d_pooled = np.outer(d_logit, params["output"])[bag_indices]
    d_relevance = attention * ((encoded - pooled[bag_indices]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_relevance, params["relevance"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ params["content"].T
        + d_gate @ params["gate"].T
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": bags.features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "relevance": d_relevance @ (content * gate),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def init_network(rng: np.random.Generator) -> Parameters:
    """Initialise the hidden weights randomly and the output layer to zero, so every bag initially scores 0.5."""
    shapes = {
        "encoder": (N_FEATURES, _HIDDEN),
        "content": (_HIDDEN, _ATTENTION),
        "gate": (_HIDDEN, _ATTENTION),
        "relevance": (_ATTENTION,),
    }
    hidden_weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return hidden_weights | {
        "encoder_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }


@dataclass(frozen=True)
class QualityModel:
    net: Parameters
    feature_means: np.ndarray

    def assess(self, texts: pa.Array) -> pa.Array:
        features, bounds = extract_passage_features(texts)
        activations = forward(
            self.net, PassageBags(features - self.feature_means, bounds)
        )
        top_indices = np.lexsort(
            (-activations.attention, offsets_to_parent_indices(bounds))
        )[bounds[:-1]]
        columns = [
            activations.scores,
            np.diff(bounds),
            top_indices - bounds[:-1],
            activations.attention[top_indices],
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_passages", "top_passage", "top_attention"]
        )


def _build_training_bags(
    texts: DataFrame, max_passages: int
) -> tuple[PassageBags, np.ndarray]:
    """Collect training bags and their labels, taking documents by ascending ``draw`` up to ``max_passages`` per label."""
    passage_count = apply_text_udf(
        texts, lambda batch: pa.array(_count_passages(split_words(batch))), "long"
    )
    eligible_texts = texts.withColumn("size", passage_count).where(
        col("size") <= max_passages
    )
    sizes_pdf = (
        eligible_texts.select("label", "draw", "size")
        .toArrow()
        .to_pandas()
        .sort_values("draw")
    )
    draw_cutoffs = (
        sizes_pdf[sizes_pdf.groupby("label")["size"].cumsum() <= max_passages]
        .groupby("label")["draw"]
        .max()
    )
    sampled_texts = eligible_texts.where(
        col("draw")
        <= lit([float(draw_cutoffs.get(label, -1)) for label in (0, 1)])[col("label")]
    )

    def extract_bag_features(batch: pa.Array) -> list[np.ndarray]:
        features, bounds = extract_passage_features(batch)
        return np.split(features, bounds[1:-1])

    features, bounds, classes = collect_features(
        sampled_texts, extract_bag_features, N_FEATURES
    )
    return PassageBags(features, bounds), classes


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_passages: int = MAX_SAMPLE_PASSAGES,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Train the quality model on ``labels``, which has ``doc_id`` and ``label`` (1 for high quality, 0 for low).

    Training uses a random sample of at most ``max_documents`` full documents and ``max_passages`` passages per label.
    Null and conflicting labels are ignored. If there are no labelled documents, the model scores every text 0.5.
    """
    sample = sample_by_label(
        documents, labels, {0: max_documents, 1: max_documents}, seed
    )
    bags, classes = _build_training_bags(sample.texts, max_passages)
    rng = np.random.default_rng(seed)
    if not len(classes):
        return QualityModel(init_network(rng), np.zeros(N_FEATURES))
    feature_means = bags.features.mean(axis=0, dtype=np.float64)
    sampling_probs = sample.weights(classes)

    def compute_minibatch_gradients(params: Parameters) -> Parameters:
        batch_indices = rng.choice(len(classes), _BAGS_PER_STEP, p=sampling_probs)
        features, bounds = bags.take(batch_indices)
        gradients = compute_gradients(
            params,
            PassageBags(features - feature_means, bounds),
            classes[batch_indices],
        )
        return {
            name: gradient + _DECAY * params[name]
            for name, gradient in gradients.items()
        }

    return QualityModel(
        minimise_with_adam(
            init_network(rng), compute_minibatch_gradients, _STEPS, _RATE
        ),
        feature_means,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score each full text, adding ``score`` (0 to 1), ``n_passages``, ``top_passage`` and ``top_attention``.

    ``top_passage`` is the zero-based index of the passage with the highest attention weight, with ties going to the
    first. A null or empty text counts as one empty passage. Only ``text`` is read, so nulls in other columns and
    duplicate rows pass through. Empty input returns an empty DataFrame.
    """
    fields = {
        "score": "double",
        "n_passages": "long",
        "top_passage": "long",
        "top_attention": "double",
    }
    predictions = apply_text_udf(
        documents, model.assess, ", ".join(map(" ".join, fields.items()))
    )
    return documents.withColumns({name: predictions[name] for name in fields})
