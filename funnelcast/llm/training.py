"""Shared classifier training utilities: bounded stratified sampling and lightweight model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from itertools import chain
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    expr,
    lit,
)

from funnelcast.functions.draws import uniform
from funnelcast.llm.words import sizes_to_offsets
from funnelcast.llm.workers import apply_text_udf
from funnelcast.sources.scratch import checkpoint

Parameters = dict[str, np.ndarray]


class LabelledSample(NamedTuple):
    """A stratified sample. ``texts`` has ``doc_id``, ``label`` (the class index), a random ``draw`` and ``text``.

    ``class_sizes`` holds the approximate number of labelled documents per class before sampling.
    """

    texts: DataFrame
    class_sizes: np.ndarray

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights that sum to 1 and restore the original proportions of the classes in ``labels``."""
        weights = self.class_sizes[labels] / np.bincount(labels)[labels]
        return weights / weights.sum() if len(weights) else weights


def sample_by_label(
    documents: DataFrame, labels: DataFrame, limits: Mapping[Any, int], seed: int
) -> LabelledSample:
    """Sample up to ``limits[label]`` documents per class, independently of input order and partitioning.

    ``labels`` has ``doc_id`` and ``label``. Null ids, labels missing from ``limits``, and ids with conflicting labels
    or no matching document are dropped. Documents are deduplicated by id, keeping the text that sorts first.
    """

    def lookup_by_label(mapping: Mapping[Any, Any]) -> Column:
        return create_map(*map(lit, chain.from_iterable(mapping.items())))[col("label")]

    class_indices = {label: index for index, label in enumerate(limits)}
    indexed_labels = labels.select(
        "doc_id", lookup_by_label(class_indices).alias("label")
    ).dropna()
    counts_by_class = dict(
        indexed_labels.groupBy("label")
        .agg(approx_count_distinct("doc_id", 0.02))
        .collect()
    )
    class_sizes = np.array(
        [counts_by_class.get(index, 0) for index in range(len(limits))]
    )
    class_limits = np.array([*limits.values()])

    # Pre-filter on the random draw so that only ids likely to be sampled are collected to the driver.
    fractions = dict(
        enumerate(((1.2 * class_limits + 100) / np.maximum(class_sizes, 1)).tolist())
    )
    draw = uniform(seed, "training", "doc_id")
    candidates = indexed_labels.withColumn("draw", draw).filter(
        draw < max(fractions.values())
    )
    deduplicated = candidates.groupBy("draw", "doc_id").agg(
        expr("if(min(label) = max(label), min(label), NULL) AS label")
    )
    oversampled = (
        deduplicated.filter(draw < lookup_by_label(fractions))
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
    classes = oversampled["label"].to_numpy()
    within_limit = (
        np.arange(len(classes)) - np.searchsorted(classes, classes)
        < class_limits[classes]
    )
    sampled_ids = documents.sparkSession.createDataFrame(
        oversampled.filter(within_limit), deduplicated.schema
    )

    texts = documents.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    return LabelledSample(
        checkpoint(
            texts.groupBy("doc_id", "label", "draw").agg(F.min("text").alias("text"))
        ),
        class_sizes,
    )


def collect_features(
    texts: DataFrame,
    extract_features: Callable[[pa.Array], Iterable[np.ndarray]],
    n_features: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``extract_features`` on a sample and return the feature matrix, each text's row offsets and the labels.

    Features are collected as float16, with ``n_features`` per row. Texts are ordered by ``draw``.
    """

    def serialize_features(batch: pa.Array) -> pa.Array:
        return pa.array(
            [matrix.astype(np.float16).tobytes() for matrix in extract_features(batch)]
        )

    records = sorted(
        texts.select(
            "draw",
            "label",
            apply_text_udf(texts, serialize_features, "binary").alias("rows"),
        ).collect()
    )
    features = np.frombuffer(
        b"".join(record.rows for record in records), np.float16
    ).reshape(-1, n_features)
    offsets = sizes_to_offsets([len(record.rows) for record in records]) // (
        features.itemsize * n_features
    )
    return features, offsets, np.array([record.label for record in records], np.int64)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimise_with_adam(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
) -> Parameters:
    """Run the Adam optimiser with cosine decay of the learning rate to 0."""
    params = dict(initial_params)
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in initial_params.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate
            * (1 + math.cos(math.pi * step / steps))
            / 2
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(params).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            params[name] = params[name] - step_size * first_moment[name] / (
                np.sqrt(second_moment[name]) + 1e-9
            )
    return params


class SoftmaxRegression(NamedTuple):
    """Multinomial logistic regression."""

    slopes: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        logits = (features @ self.slopes + self.intercepts).astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        n_classes: int,
        ridge: float,
    ) -> Self:
        """Minimise the weighted log-loss plus a ``ridge`` penalty. Without examples, all classes are equally likely."""
        one_hot_labels = np.eye(n_classes)[labels]

        def compute_gradients(params: Parameters) -> Parameters:
            errors = (
                (cls(**params).posteriors(features) - one_hot_labels) * weights[:, None]
            ).astype(features.dtype)
            penalty = ridge / max(len(labels), 1) * params["slopes"]
            return {
                "slopes": features.T @ errors + penalty,
                "intercepts": errors.sum(axis=0),
            }

        initial_model = cls(
            np.zeros((features.shape[1], n_classes), features.dtype),
            np.zeros(n_classes, features.dtype),
        )
        return cls(
            **minimise_with_adam(
                initial_model._asdict(), compute_gradients, steps=400, rate=0.2
            )
        )
