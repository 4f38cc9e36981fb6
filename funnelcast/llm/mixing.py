"""Corpus resampling to target mixture weights, with soft domain assignment.

A classifier assigns each document a posterior over the domains, so its tokens count fractionally towards each one.
Per-document sampling rates are then fitted by bounded least squares, so that the expected token counts of every
domain and source match their targets. The solver is accelerated projected gradient descent, with one pass per step
over a narrow projection of the document features.

A rate update depends on only a few gradient terms: one per domain and one for the document's source. Rates are
therefore not stored between steps. Each task replays the step history for its own documents, and a failed task can
simply be retried. There may be as many sources as documents, so source gradients are kept in a DataFrame and joined
to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from funnelcast.errors import InvalidInput
from funnelcast.functions.draws import DEFAULT_SEED, uniform
from funnelcast.llm.joins import skew_join
from funnelcast.llm.token_counts import TokenCountTable, count_tokens
from funnelcast.llm.tokenizer import Tokenizer
from funnelcast.llm.training import SoftmaxRegression, collect_features, sample_by_label
from funnelcast.llm.words import (
    hash_spans,
    offsets_to_parent_indices,
    split_words,
    compute_unit_histograms,
)
from funnelcast.llm.workers import (
    to_arrow_lists,
    to_matrix,
    apply_text_udf,
    prepare_workers,
)
from funnelcast.operators.lookup import lookup_join
from funnelcast.sources.scratch import checkpoint

# Maximum number of full documents used to train the classifier, split evenly across domains.
MAX_SAMPLE_DOCUMENTS = 4_000

_FEATURE_BINS = 1024
_AFFIX_BYTES = 3
# Surrogate key (the ``place`` column) for sources that are null or not listed in the targets.
_UNLISTED_SOURCE = -1


def _extract_domain_features(texts: pa.Array) -> np.ndarray:
    """Return a hashed histogram of word prefixes and suffixes for each text."""
    data, starts, lengths, offsets = split_words(pc.ascii_lower(texts))
    affix_lengths = np.minimum(lengths, _AFFIX_BYTES)
    text_indices = offsets_to_parent_indices(offsets)
    affix_hashes = np.concatenate(
        [
            hash_spans(data, starts, affix_lengths),
            ~hash_spans(data, starts + lengths - affix_lengths, affix_lengths),
        ]
    )
    return compute_unit_histograms(
        np.tile(text_indices, 2),
        affix_hashes & np.uint64(_FEATURE_BINS - 1),
        len(texts),
        _FEATURE_BINS,
    )


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    model: SoftmaxRegression

    def posteriors(self, texts: pa.Array) -> pa.Array:
        return to_arrow_lists(
            self.model.posteriors(_extract_domain_features(texts).astype(np.float64))
        )


def train_domain_classifier(
    labelled_documents: DataFrame,
    label_column: str,
    domains: Sequence[str],
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    seed: int = DEFAULT_SEED,
) -> DomainClassifier:
    """Train a classifier on up to ``max_documents`` randomly sampled rows whose ``label_column`` is in ``domains``.

    ``labelled_documents`` must also have ``doc_id`` and ``text``. If no rows match, all posteriors are uniform.
    """
    labels = labelled_documents.select("doc_id", col(label_column).alias("label"))
    sample = sample_by_label(
        labelled_documents,
        labels,
        dict.fromkeys(domains, max_documents // len(domains)),
        seed,
    )
    features, _, classes = collect_features(
        sample.texts, _extract_domain_features, _FEATURE_BINS
    )
    model = SoftmaxRegression.fit(
        features.astype(np.float32),
        classes,
        sample.weights(classes),
        len(domains),
        ridge=0.1,
    )
    return DomainClassifier(tuple(domains), model)


def with_mixing_features(
    documents: DataFrame,
    classifier: DomainClassifier,
    tokenizer: Tokenizer,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the columns needed for mixing: ``n_bytes``, ``n_tokens``, domain ``posteriors`` and a random ``draw``.

    A null or empty text gets zero tokens and the posteriors of an all-zero feature vector.
    """
    docs_with_counts = count_tokens(documents, tokenizer, TokenCountTable())
    posteriors = apply_text_udf(documents, classifier.posteriors, "array<double>")
    return docs_with_counts.withColumns(
        {"posteriors": posteriors, "draw": uniform(seed, "mixing", "doc_id", "text")}
    )


def compute_temperature_weights(
    documents: DataFrame, column: str, exponent: float = 0.5
) -> DataFrame:
    """Compute weights that upsample rare values of ``column``: each value's document count raised to ``exponent``.

    Returns one row of ``source`` and ``weight`` per distinct value, including null.
    """
    source_counts = documents.groupBy(
        col(column).cast("string").alias("source")
    ).count()
    return source_counts.select(
        "source", F.pow("count", float(exponent)).alias("weight")
    )


def _validate_weights(total_weight: float, min_weight: float) -> None:
    if not 0 < total_weight < math.inf or min_weight < 0:
        raise InvalidInput(
            f"Weights must be finite, not negative and not all 0: the least is {min_weight}, the sum {total_weight}"
        )


@dataclass(frozen=True)
class MixTargets:
    """Target mixture. Weights are relative, and ``domains`` must follow the order of the classifier's posteriors.

    ``sources`` is a mapping or an arbitrarily large DataFrame of ``source`` and ``weight``. Null and unlisted sources
    share the weight of ``None``, which is 0 if omitted. ``token_share`` is the ratio of output tokens to corpus
    tokens, and ``max_rate`` caps the expected number of copies of a document.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] | DataFrame = field(
        default_factory=lambda: {None: 1.0}
    )
    token_share: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        for weights in (self.domains, self.sources):
            if isinstance(weights, Mapping):
                _validate_weights(
                    sum(weights.values()), min(weights.values(), default=0)
                )
        if not 0 < self.token_share <= self.max_rate:
            raise InvalidInput(
                f"Rates of up to {self.max_rate} cannot give {self.token_share} times the tokens"
            )

    def domain_shares(self) -> np.ndarray:
        return np.array([*self.domains.values()]) / sum(self.domains.values())

    def source_shares(self, spark: SparkSession) -> DataFrame:
        """Return the target ``share`` and a surrogate key, ``place``, for each listed ``source`` and for null."""
        weights = self.sources
        if isinstance(weights, Mapping):
            rows = [(name, float(weight)) for name, weight in weights.items()]
            weights = spark.createDataFrame(rows, "source string, weight double")
        typed_weights = weights.selectExpr(
            "string(source) AS source",
            "coalesce(double(weight), double('NaN')) AS weight",
        )
        with_null_source = typed_weights.union(
            spark.sql("SELECT string(NULL), double(NULL)")
        )
        source_weights = with_null_source.groupBy("source").agg(
            F.sum("weight").alias("weight"), F.min("weight").alias("least")
        )
        source_key = when(isnull("source"), _UNLISTED_SOURCE).otherwise(
            monotonically_increasing_id()
        )
        keyed_weights = checkpoint(source_weights.withColumn("place", source_key))
        total_weight, min_weight = keyed_weights.agg(
            F.sum("weight"), F.min("least")
        ).first()
        if total_weight is None:
            return keyed_weights.select("source", "place", lit(1.0).alias("share"))
        _validate_weights(total_weight, min_weight)
        return keyed_weights.select(
            "source",
            "place",
            coalesce(col("weight") / total_weight, lit(0.0)).alias("share"),
        )


class _GradientStep(NamedTuple):
    momentum: float
    domain_gradient: np.ndarray


@dataclass(frozen=True)
class _DescentState:
    """Gradient descent state shared by all documents, small enough to be serialised with every task."""

    n_domains: int
    start: float
    max_rate: float
    steps: tuple[_GradientStep, ...] = ()

    def rates(
        self,
        posteriors: np.ndarray,
        source_gradients: pa.Array,
        source_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute each document's sampling rate by replaying the gradient steps.

        ``source_gradients`` holds lists with one term per step. ``source_indices`` maps each document to its list.
        """
        gradient_matrix = (
            pc.list_flatten(source_gradients)
            .to_numpy()
            .reshape(len(source_gradients), len(self.steps))
        )
        rates = prev_rates = np.full(len(source_indices), float(self.start))
        for (momentum, domain_gradient), source_gradient in zip(
            self.steps, gradient_matrix.T
        ):
            update = posteriors @ domain_gradient + source_gradient[source_indices]
            rates, prev_rates = (
                np.clip(
                    rates + momentum * (rates - prev_rates) - update, 0, self.max_rate
                ),
                rates,
            )
        return rates


class Rates(NamedTuple):
    """Per-document sampling rates, stored as the gradient steps applied to a uniform initial rate.

    ``sources`` holds each ``source`` with its ``gradients``, its target token count (``wanted``) and its expected
    ``tokens`` at these rates. ``domain_tokens`` holds the expected token count of each domain.
    """

    descent: _DescentState
    sources: DataFrame
    domain_tokens: np.ndarray


def _blocks(doc_features: DataFrame, sources: DataFrame, n_domains: int) -> DataFrame:
    """Pack token counts and posteriors into one binary ``block`` per Arrow batch and source key (``place``).

    Each step can then join source gradients per block rather than per document, while a large source stays
    distributed across tasks.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("place")
            features = np.column_stack(
                [
                    batch["n_tokens"].to_numpy(),
                    to_matrix(batch["posteriors"], n_domains),
                ]
            )
            source_keys, starts = np.unique(
                batch["place"].to_numpy(), return_index=True
            )
            blocks = [
                features[start:stop].tobytes()
                for start, stop in pairwise([*starts, len(batch)])
            ]
            yield pa.record_batch(
                {"place": source_keys, "block": pa.array(blocks, pa.binary())}
            )

    projected = doc_features.selectExpr(
        "string(source) AS source", "double(n_tokens) AS n_tokens", "posteriors"
    )
    keyed_features = lookup_join(
        projected, sources.select("source", "place"), "source"
    ).fillna(_UNLISTED_SOURCE, ["place"])
    return checkpoint(
        keyed_features.drop("source").mapInArrow(
            pack_blocks, "place long, block binary"
        )
    )


def _with_expected_tokens(
    sources: DataFrame, blocks: DataFrame, state: _DescentState
) -> DataFrame:
    """Add each source's expected ``tokens`` at the current rates, and their per-domain breakdown, ``by_domain``."""
    sum_columns = ["tokens", *(f"domain_{i}" for i in range(state.n_domains))]

    def sum_block_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.frombuffer(b"".join(batch["block"].to_pylist())).reshape(
                -1, len(sum_columns)
            )
            block_sizes = pc.binary_length(batch["block"]).to_numpy() // (
                features.itemsize * len(sum_columns)
            )
            block_indices, posteriors = np.repeat(
                np.arange(len(batch)), block_sizes
            ), np.asfortranarray(features[:, 1:])
            tokens = features[:, 0] * state.rates(
                posteriors, batch["gradients"], block_indices
            )
            totals = (
                np.bincount(block_indices, values)
                for values in (tokens, *(tokens * posteriors.T))
            )
            yield pa.record_batch([batch["place"], *totals], ["place", *sum_columns])

    joined = skew_join(
        blocks, sources.select("place", "gradients"), "place", how="left"
    )
    partial_sums = joined.mapInArrow(
        sum_block_tokens,
        ", ".join(["place long", *(f"{name} double" for name in sum_columns)]),
    )
    passthrough_columns = [
        name for name in sources.columns if name not in ("place", "tokens", "by_domain")
    ]
    agg_exprs = [
        *(f"first({name}, true) AS {name}" for name in passthrough_columns),
        "coalesce(sum(tokens), 0D) AS tokens",
        f"array({', '.join(f'coalesce(sum({name}), 0D)' for name in sum_columns[1:])}) AS by_domain",
    ]
    combined = sources.select("place", *passthrough_columns).unionByName(
        partial_sums, allowMissingColumns=True
    )
    return checkpoint(combined.groupBy("place").agg(*map(expr, agg_exprs)))


def _compute_convergence_stats(
    sources: DataFrame, n_domains: int
) -> tuple[np.ndarray, float, float, float]:
    """Return per-domain token totals and the sources' maximum error, maximum change and sum of squared errors.

    Each source's terms are divided by its available tokens.
    """
    agg_exprs = [
        *(f"sum(by_domain[{i}])" for i in range(n_domains)),
        "max(abs(scale * (tokens - wanted)))",
        "max(abs(scale * (tokens - earlier)))",
        "sum(scale * pow(tokens - wanted, 2))",
    ]
    *totals, max_error, max_change, loss = sources.selectExpr(*agg_exprs).first()
    return np.array(totals), max_error, max_change, loss


def fit_sampling_rates(
    doc_features: DataFrame,
    targets: MixTargets,
    tolerance: float = 2e-3,
    max_steps: int = 60,
) -> Rates:
    """Fit per-document sampling rates by least squares.

    ``doc_features`` is the output of :func:`with_mixing_features` and should be read from a table or a checkpoint.

    The fit converges when the error for every target is at most ``tolerance`` times its available tokens. If the
    targets are infeasible, it runs until the totals stop changing; the totals in :class:`Rates` show how close it got.
    """
    prepare_workers(doc_features.sparkSession)
    n_domains = len(targets.domains)
    initial_rate = float(targets.token_share)
    sources = targets.source_shares(doc_features.sparkSession).withColumn(
        "gradients", array().cast("array<double>")
    )
    blocks = _blocks(doc_features, sources, n_domains)
    state = _DescentState(n_domains, initial_rate, targets.max_rate)
    sources = _with_expected_tokens(sources, blocks, state)
    tokens = col("tokens")
    token_budget = sources.agg(F.sum("tokens")).first()[0]
    # Scaling each error by its available tokens, and each rate by its document's tokens, bounds the curvature by 1
    # for each set of targets (domains and sources), so no line search is needed.
    sources = sources.withColumns(
        {
            "wanted": token_budget * col("share"),
            "scale": when(tokens > 0, initial_rate / tokens).otherwise(0),
            "earlier": tokens,
        }
    ).drop("share")
    totals, source_error, source_change, source_loss = _compute_convergence_stats(
        sources, n_domains
    )
    scale = np.divide(initial_rate, totals, out=np.zeros_like(totals), where=totals > 0)
    step_size = 1 / 2
    target_totals = token_budget * targets.domain_shares()
    prev_totals = totals
    steps_since_restart = 0
    for _ in range(max_steps):
        stalled = (
            steps_since_restart > 2
            and np.abs(scale * (totals - prev_totals)).max(initial=source_change)
            <= tolerance / 10
        )
        if (
            stalled
            or np.abs(scale * (totals - target_totals)).max(initial=source_error)
            <= tolerance
        ):
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        prev_loss = scale @ (totals - target_totals) ** 2 + source_loss
        domain_gradient = (
            step_size
            * scale
            * (totals + momentum * (totals - prev_totals) - target_totals)
        )
        source_gradient = (
            step_size
            * col("scale")
            * (tokens + momentum * (tokens - col("earlier")) - col("wanted"))
        )
        state = replace(
            state, steps=(*state.steps, _GradientStep(momentum, domain_gradient))
        )
        prev_totals = totals
        sources = sources.withColumns(
            {
                "gradients": concat("gradients", array(source_gradient)),
                "earlier": tokens,
            }
        )
        sources = _with_expected_tokens(sources, blocks, state)
        totals, source_error, source_change, source_loss = _compute_convergence_stats(
            sources, n_domains
        )
        loss_increased = (
            scale @ (totals - target_totals) ** 2 + source_loss > (1 + 1e-9) * prev_loss
        )
        steps_since_restart = 0 if loss_increased else steps_since_restart + 1
    return Rates(
        state, sources.select("source", "gradients", "wanted", "tokens"), totals
    )


def with_copy_counts(doc_features: DataFrame, rates: Rates) -> DataFrame:
    """Add each document's sampling ``rate`` and number of ``copies``: the rate stochastically rounded using ``draw``."""
    prepare_workers(doc_features.sparkSession)
    state = rates.descent
    source_gradients = rates.sources.selectExpr(
        "source AS _source", "gradients AS _gradients"
    )

    def compute_rates(posteriors: pa.Array, gradients: pa.Array) -> pa.Array:
        return pa.array(
            state.rates(
                to_matrix(posteriors, state.n_domains),
                gradients,
                np.arange(len(gradients)),
            )
        )

    default_gradients = lit(
        source_gradients.filter("_source IS NULL").first()["_gradients"]
    ).cast("array<double>")
    joined = lookup_join(
        doc_features.withColumn("_source", col("source").cast("string")),
        source_gradients,
        "_source",
    )
    docs_with_rates = joined.withColumn(
        "rate",
        arrow_udf(compute_rates, "double")(
            "posteriors", coalesce("_gradients", default_gradients)
        ),
    )
    return docs_with_rates.drop(*source_gradients.columns).withColumn(
        "copies", floor(col("rate") + col("draw")).cast("int")
    )


def resample_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    tokenizer: Tokenizer,
    targets: MixTargets,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample documents to the target mixture, returning one row per sampled copy with the original columns.

    Texts are never truncated. Documents with no tokens are sampled like others from the same source, rows with the
    same id and text share a random draw, and empty input returns an empty DataFrame.
    """
    if tuple(targets.domains) != classifier.domains:
        raise InvalidInput(
            f"The targets must name the classifier's domains, in order: {classifier.domains}"
        )
    nested_docs = documents.select(
        "doc_id", "source", "text", struct("*").dropFields("text").alias("rest")
    )
    doc_features = checkpoint(
        with_mixing_features(nested_docs, classifier, tokenizer, seed)
    )
    docs_with_counts = with_copy_counts(
        doc_features, fit_sampling_rates(doc_features, targets)
    )
    resampled = docs_with_counts.select(
        "text", explode(array_repeat("rest", "copies")).alias("rest")
    )
    return documents.limit(0).unionByName(resampled.select("text", "rest.*"))
