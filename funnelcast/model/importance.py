"""Permutation importance: the drop in ROC-AUC when one feature is permuted.

Sessions are assigned a row index (``_seat``) in random order and grouped into contiguous blocks (``bench``). A *trial*
circularly shifts one feature's values by a random offset. This keeps adjacent values together, so values and scores
go through Spark's shuffles as arrays rather than as individual rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from funnelcast.functions.draws import DEFAULT_SEED, random_bits
from funnelcast.model.classifier import (
    PROBABILITY_COLUMN,
    ConversionModel,
    feature_values,
)
from funnelcast.model.metrics import classifier_metrics
from funnelcast.model.trees import Ensemble, to_bins
from funnelcast.operators import running as R
from funnelcast.plans.sessions import SESSION_ORDER
from funnelcast.schemas import LABEL
from funnelcast.sources.scratch import checkpoint, count_rows
from funnelcast.sources.shipping import ship_library

N_REPEATS = 5

# Rows per block and per score band. A task holds one block, or one band of a trial. Neither size affects the result.
BENCH_SEATS = 2**15
BAND_ROWS = 500_000

_BASELINE_FEATURE = ""
_MISSING_LABEL = 2
_TRIAL_KEYS = ("feature", "repeat")


class _PermutationTrial(NamedTuple):
    """A circular shift of one feature. ``column`` is the feature index, or ``None`` for the baseline."""

    column: int | None
    shift: int


def _build_trials(
    spark: SparkSession, features: Sequence[str], n_rows: int, seed: int
) -> DataFrame:
    n_repeats = when(col("feature") == _BASELINE_FEATURE, 1).otherwise(N_REPEATS)
    return (
        spark.range(1, numPartitions=1)
        .select(
            posexplode(lit([*features, _BASELINE_FEATURE])).alias("column", "feature")
        )
        .withColumn("repeat", explode(sequence(lit(1), n_repeats)))
        .select(
            *_TRIAL_KEYS,
            (col("column") * N_REPEATS + col("repeat")).alias("trial"),
            when(col("feature") != _BASELINE_FEATURE, col("column")).alias("column"),
            pmod(random_bits(seed, "shuffle", *_TRIAL_KEYS), lit(n_rows)).alias(
                "shift"
            ),
        )
    )


def _to_list_array(arrays: Sequence[np.ndarray], kind: type) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]), np.concatenate(arrays).astype(kind)
    )


def _split_by_block(
    values: np.ndarray, start_row: int, n_rows: int, block_size: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(block_id, offset, chunk)`` for ``values`` placed at ``start_row``, wrapping around at ``n_rows``."""
    while len(values):
        start_row %= n_rows
        block_id, offset = divmod(start_row, block_size)
        capacity = min(block_size - offset, n_rows - start_row)
        yield block_id, offset, values[:capacity]
        values = values[capacity:]
        start_row = start_row + capacity


def _permute_block(
    trees: Ensemble,
    trials: dict[int, _PermutationTrial],
    n_rows: int,
    block_size: int,
    rows: pa.Table,
) -> pa.Table:
    """Return a block's shifted bins by trial and destination block. Trial 0 holds its unshifted bins, then its labels."""
    rows = rows.sort_by("_seat")
    start_row = rows["_seat"][0].as_py()
    bins = to_bins(rows["values"], trees.edges)
    chunks = [(0, start_row // block_size, 0, np.append(bins, rows[LABEL].to_numpy()))]
    for trial_id, (feature_index, shift) in trials.items():
        if feature_index is not None:
            chunks += [
                (trial_id, *chunk)
                for chunk in _split_by_block(
                    bins[feature_index], start_row + shift, n_rows, block_size
                )
            ]
    trial_id, block_id, offset, values = map(list, zip(*chunks))
    return pa.table(
        {
            "trial": trial_id,
            "bench": block_id,
            "place": offset,
            "bins": _to_list_array(values, np.int32),
        }
    )


def _aggregate_by_score(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct ``scores`` in ascending order, with the sums of their ``positives`` and ``negatives``."""
    distinct_scores, inverse_indices = np.unique(scores, return_inverse=True)
    return (
        distinct_scores,
        np.bincount(inverse_indices, positives),
        np.bincount(inverse_indices, negatives),
    )


def _score_block(
    trees: Ensemble,
    trials: dict[int, _PermutationTrial],
    boundaries: dict[int | None, np.ndarray],
    parts: pa.Table,
) -> pa.Table:
    """Score a block for every trial and return the class counts per distinct score, grouped into score bands."""
    parts = parts.sort_by("place")
    chunks_by_trial = {}
    bin_dtype = np.min_scalar_type(max(map(len, trees.edges)))
    for trial_id, chunk in zip(parts["trial"].to_pylist(), parts["bins"]):
        chunks_by_trial.setdefault(trial_id, []).append(
            chunk.values.to_numpy().astype(bin_dtype)
        )
    *original_bins, labels = chunks_by_trial[0][0].reshape(len(trees.edges) + 1, -1)
    bands = []
    for feature_index in (None, *range(len(original_bins))):
        bins, trial_ids = list(original_bins), [
            trial_id
            for trial_id, trial in trials.items()
            if trial.column == feature_index
        ]
        if feature_index is not None:
            bins[feature_index] = np.array(
                [np.concatenate(chunks_by_trial[trial_id]) for trial_id in trial_ids]
            )
        for trial_id, scores in zip(
            trial_ids, np.atleast_2d(trees.predict_binned(bins)), strict=True
        ):
            score_counts = _aggregate_by_score(scores, labels == 1, labels == 0)
            band_ranges = pairwise(
                [
                    0,
                    *np.searchsorted(
                        score_counts[0], boundaries.get(feature_index, [])
                    ),
                    len(score_counts[0]),
                ]
            )
            bands += [
                (trial_id, band, *(array[lo:hi] for array in score_counts))
                for band, (lo, hi) in enumerate(band_ranges)
                if lo < hi
            ]
    trial_id, band, scores, positives, negatives = map(list, zip(*bands))
    counts = {
        "positives": _to_list_array(positives, np.int32),
        "negatives": _to_list_array(negatives, np.int32),
    }
    return pa.table(
        {
            "trial": trial_id,
            "band": band,
            "scores": _to_list_array(scores, np.float64),
            **counts,
        }
    )


def _count_concordant_pairs(parts: pa.Table) -> pa.Table:
    """Count the positives, negatives and concordant pairs in a score band. Tied pairs count as 0.5."""
    columns = (
        parts[name].combine_chunks().flatten().to_numpy()
        for name in ("scores", "positives", "negatives")
    )
    _, positives, negatives = _aggregate_by_score(*columns)
    concordant_pairs = positives * (negatives.cumsum() - negatives / 2)
    sums = {
        "positives": [positives.sum()],
        "negatives": [negatives.sum()],
        "in_order": [concordant_pairs.sum()],
    }
    return pa.table({"trial": parts["trial"][:1], "band": parts["band"][:1], **sums})


def _estimate_score_boundaries(
    trees: Ensemble, indexed_df: DataFrame, n_bands: int
) -> dict[int | None, np.ndarray]:
    """Estimate score quantiles that split each feature's trials into equal bands, using the first block as a random sample."""
    if n_bands == 1:
        return {}
    sample_bins = to_bins(
        indexed_df.filter(col("_seat") < BENCH_SEATS).toArrow()["values"], trees.edges
    )
    boundaries = {}
    for feature_index in (None, *range(len(sample_bins))):
        bins = np.array(
            [
                np.roll(feature_bins, int(i == feature_index))
                for i, feature_bins in enumerate(sample_bins)
            ]
        )
        boundaries[feature_index] = np.quantile(
            trees.predict_binned(bins), np.arange(1, n_bands) / n_bands
        )
    return boundaries


def _roc_auc_by_bench(
    model: ConversionModel, rows: DataFrame, n_rows: int, trials: DataFrame
) -> DataFrame:
    """Compute each trial's exact ROC-AUC, counting within-band pairs directly and cross-band pairs from band totals."""
    ship_library(rows.sparkSession)
    trials_by_id = {
        row.trial: _PermutationTrial(row.column, row.shift) for row in trials.collect()
    }
    indexed_df = rows.select(
        "_seat",
        expr(f"_seat div {BENCH_SEATS} AS bench"),
        feature_values(model.features).alias("values"),
        coalesce((col(LABEL) == 1).cast("int"), lit(_MISSING_LABEL)).alias(LABEL),
    )
    trees, block_size = model.trees, BENCH_SEATS
    boundaries = _estimate_score_boundaries(
        trees, indexed_df, math.ceil(n_rows / BAND_ROWS)
    )

    def permute(block: pa.Table) -> pa.Table:
        return _permute_block(trees, trials_by_id, n_rows, block_size, block)

    def score(parts: pa.Table) -> pa.Table:
        return _score_block(trees, trials_by_id, boundaries, parts)

    bands = (
        indexed_df.groupBy("bench")
        .applyInArrow(permute, "trial long, bench long, place long, bins array<int>")
        .repartition(math.ceil(n_rows / BENCH_SEATS), "bench")
        .groupBy("bench")
        .applyInArrow(
            score,
            "trial long, band long, scores array<double>, positives array<int>, negatives array<int>",
        )
        .groupBy("trial", "band")
        .applyInArrow(
            _count_concordant_pairs,
            "trial long, band long, positives double, negatives double, in_order double",
        )
    )
    positives = col("positives")
    negatives = col("negatives")
    concordant_pairs = F.sum(col("in_order") + positives * col("below"))
    return (
        bands.withColumn(
            "below",
            F.sum(negatives).over(Window.partitionBy("trial").orderBy("band"))
            - negatives,
        )
        .groupBy("trial")
        .agg(
            F.sum(positives + negatives).cast("long").alias("n_rows"),
            try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
                "roc_auc"
            ),
        )
        .join(broadcast(trials), "trial")
    )


def _roc_auc_spark_ml(
    model: ConversionModel, rows: DataFrame, n_rows: int, trials: DataFrame
) -> DataFrame:
    """Compute each trial's ROC-AUC for a Spark ML model, which requires one row per session and trial."""
    conditions = {name: col("feature") == name for name in model.features}
    shifted_values = rows.crossJoin(broadcast(trials)).select(
        *_TRIAL_KEYS,
        ((col("_seat") + col("shift")) % n_rows).alias("_seat"),
        coalesce(
            *(
                when(is_permuted, col(name).cast("double"))
                for name, is_permuted in conditions.items()
            )
        ).alias("_value"),
    )
    permuted_df = (
        shifted_values.repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_seat"
        )
        .join(rows, "_seat")
        .withColumns(
            {
                name: when(is_permuted, col("_value")).otherwise(col(name))
                for name, is_permuted in conditions.items()
            }
        )
    )
    return classifier_metrics(model.score(permuted_df), PROBABILITY_COLUMN, _TRIAL_KEYS)


def permutation_importance(
    model: ConversionModel, test_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the mean, standard deviation and rank of each feature's drop in ROC-AUC over all of ``test_df``."""
    random_sort_key = random_bits(seed, "seating", *SESSION_ORDER).alias("_lot")
    keyed_df = test_df.select(*SESSION_ORDER, *model.features, LABEL, random_sort_key)
    indexed_df = checkpoint(
        R.running(
            keyed_df, [], ["_lot", *SESSION_ORDER], _seat=R.count(inclusive=False)
        )
    )
    n_rows = count_rows(indexed_df) or 1
    compute_roc_auc = (
        _roc_auc_by_bench if isinstance(model.trees, Ensemble) else _roc_auc_spark_ml
    )

    is_baseline = col("feature") == _BASELINE_FEATURE
    all_trials_window = Window.partitionBy("n_rows")
    return (
        compute_roc_auc(
            model,
            indexed_df,
            n_rows,
            _build_trials(test_df.sparkSession, model.features, n_rows, seed),
        )
        .withColumn(
            "drop",
            F.max(when(is_baseline, col("roc_auc"))).over(all_trials_window)
            - col("roc_auc"),
        )
        .filter(~is_baseline)
        .groupBy("feature", "n_rows")
        .agg(
            avg("drop").alias("importance_mean"),
            stddev_pop("drop").alias("importance_std"),
        )
        .withColumn(
            "importance_rank",
            row_number().over(
                all_trials_window.orderBy(desc("importance_mean"), "feature")
            ),
        )
    )
