"""Histogram-based training of gradient-boosted trees.

Sessions are cached in blocks, using one byte per feature and eight for the current margin. Each tree level takes one
aggregation over all blocks. Only its histograms are collected to the driver, and their size is independent of the
row count.

The algorithm follows Spark ML's ``GBTClassifier``: least-squares regression trees, with the first fitted to the labels
encoded as -1 and 1, and each later one to the gradient of the deviance.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, count_if, lit, posexplode

from funnelcast.errors import InvalidInput
from funnelcast.functions.draws import DEFAULT_SEED, uniform
from funnelcast.model.classifier import ConversionModel, feature_values
from funnelcast.model.trees import (
    MISSING,
    Ensemble,
    Split,
    Tree,
    add_tree_margins,
    group_batches,
    find_leaf_indices,
    margins_to_probabilities,
    to_bins,
)
from funnelcast.schemas import FEATURES, LABEL, validate_required_columns
from funnelcast.sources.scratch import checkpoint, ensure_checkpoint_folder
from funnelcast.sources.shipping import ship_library

# Every tree level scans all partitions, so avoid tiny partitions and use more partitions than cores only when needed.
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 8_000_000
# Bin edges are computed on a sample of max_bins squared sessions, with this as the minimum. Training is not sampled.
MIN_EDGE_SAMPLE_ROWS = 10_000

# Large blocks amortise overhead: every pass makes hundreds of NumPy calls per block, regardless of its size.
_BATCHES_PER_BLOCK = 48
_TREES_PER_CACHE = 4
_TREES_PER_CHECKPOINT = 40
_PARTITIONS_PER_SUM = 64
_RETAINED_HEAP_BYTES = 62 * 2**20
_MIN_RELEVANT_LOSS = 0.005
_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training stops early once the relative drop in holdout loss is at most ``tolerance``."""

    max_depth: int = 6
    learning_rate: float = 0.08
    max_trees: int = 200
    min_leaf_rows: int = 40
    max_bins: int = 255
    holdout_fraction: float = 0.15
    tolerance: float = 1e-7
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        too_small = (
            self.max_depth < 0
            or self.max_trees < 1
            or self.min_leaf_rows < 1
            or self.max_bins < 2
        )
        if too_small or self.tolerance < 0 or not 0 < self.learning_rate <= 1:
            raise InvalidInput(f"A boosting setting is out of range: {self}")


@dataclass(frozen=True)
class FitResult:
    """A fitted model, with its training and holdout ``losses`` after each tree."""

    spark: SparkSession
    model: ConversionModel
    losses: Sequence[tuple[float, float]]
    n_rows: int

    def loss_trace(self) -> DataFrame:
        """Return the class-weighted log loss on the training and holdout sets after each tree."""
        train_losses, holdout_losses = map(list, zip(*self.losses))
        losses = arrays_zip(
            lit(train_losses).alias("fit_loss"),
            lit(holdout_losses).alias("holdout_loss"),
        )
        return (
            self.spark.range(1)
            .select(posexplode(losses))
            .select(
                (col("pos") + 1).alias("round_no"),
                lit(self.n_rows).cast("long").alias("n_train"),
                "col.*",
                (col("pos") == holdout_losses.index(min(holdout_losses))).alias(
                    "is_best"
                ),
            )
        )


class _TrainingBlock(NamedTuple):
    """Binned sessions that share a label and belong to the same set (training or holdout)."""

    label: int
    held_out: bool
    bins: np.ndarray
    margins: np.ndarray


class _PassTotals(NamedTuple):
    """Aggregates from one pass over the blocks.

    ``histograms`` holds negative counts, positive counts and weighted residual sums, each indexed by node, feature and
    bin. The root's class counts never change, so they are computed for the first tree only.
    ``losses`` holds the weighted loss and the total weight, each for the training and holdout sets.
    """

    histograms: np.ndarray
    losses: np.ndarray

    def plus(self, other: _PassTotals) -> _PassTotals:
        return _PassTotals(
            self.histograms + other.histograms, self.losses + other.losses
        )


@cache
def _tune_worker_memory() -> None:
    """Reduce per-pass garbage collection and allocation overhead in a Python worker.

    Workers run GC after every task, and scanning imported objects takes longer than a pass, so freeze them. glibc
    returns free memory above twice the largest array ever freed to the OS, causing page faults on reuse, so allocate
    and free a large array to raise that trim threshold.
    """
    gc.freeze()
    np.empty(_RETAINED_HEAP_BYTES // 2, np.uint8)


@dataclass(frozen=True)
class _BlockAggregator:
    """Per-partition block aggregator. Terms are rounded to multiples of ``unit`` so that sums are exact in any order."""

    weights: tuple[float, float]
    n_bins: int
    unit: float

    def _weighted_units(self, terms: np.ndarray, label: int) -> np.ndarray:
        return np.rint(terms * (self.weights[label] / self.unit))

    def __call__(
        self,
        pending_trees: Sequence[Tree],
        first: bool,
        splits: Sequence[Split],
        wanted: np.ndarray,
        blocks: Iterator[_TrainingBlock],
    ) -> Iterator[_PassTotals]:
        _tune_worker_memory()
        n_nodes = np.count_nonzero(wanted)
        n_cells = n_nodes * self.n_bins
        histograms = np.zeros((3, len(FEATURES), n_cells))
        losses = np.zeros((2, 2))
        for label, is_holdout, bins, margins in blocks:
            if splits and is_holdout:
                continue
            sign, cell_offset = 2 * label - 1, 0
            if splits:
                nodes = find_leaf_indices(splits, bins)
                row_indices = np.flatnonzero(wanted.take(nodes))
                bins = bins.take(row_indices, axis=1)
                margins = margins.take(row_indices)
                cell_offset = (nodes.take(row_indices) >> 1).astype(
                    np.min_scalar_type(n_cells)
                ) * self.n_bins
            odds = np.exp(2 * sign * add_tree_margins(margins, pending_trees, bins))
            if not splits:
                loss = self._weighted_units(np.log(1 + 1 / odds), label).sum()
                weight = len(odds) * self._weighted_units(np.float64(1), label)
                losses[:, int(is_holdout)] += loss * self.unit, weight * self.unit
            if not is_holdout:
                abs_residuals = self._weighted_units(
                    np.ones(len(odds)) if first else 4 / (1 + odds), label
                )
                for feature_index, feature_bins in enumerate(bins):
                    cells = (
                        cell_offset + feature_bins if n_nodes > 1 else feature_bins
                    ).astype(np.intp)
                    if splits or first:
                        histograms[label, feature_index] += np.bincount(
                            cells, minlength=n_cells
                        )
                    histograms[2, feature_index] += (
                        sign * self.unit * np.bincount(cells, abs_residuals, n_cells)
                    )
        yield _PassTotals(
            histograms.reshape(3, len(FEATURES), n_nodes, self.n_bins).swapaxes(1, 2),
            losses,
        )


class _TrainingState:
    """Cached blocks and the trees fitted so far. The latest trees are applied on the fly, which is cheaper than re-caching."""

    def __init__(
        self, blocks: RDD[_TrainingBlock], aggregator: _BlockAggregator
    ) -> None:
        self.trees: list[Tree] = []
        self._tally, self._n_applied = aggregator, 0
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._superseded: list[RDD[_TrainingBlock]] = []
        self._depth = math.ceil(
            math.log(max(blocks.getNumPartitions(), 2), _PARTITIONS_PER_SUM)
        )

    def totals(
        self, splits: Sequence[Split] = (), wanted: Sequence[bool] = (True,)
    ) -> _PassTotals:
        """Aggregate histograms for the ``wanted`` nodes below ``splits``, one per sibling pair, plus losses at the root."""
        aggregate_partition = partial(
            self._tally,
            self.trees[self._n_applied :],
            not self.trees,
            splits,
            np.array(wanted),
        )
        partial_sums = self._blocks.mapPartitions(aggregate_partition)
        totals = (
            partial_sums.treeReduce(_PassTotals.plus, self._depth)
            if self._depth > 1
            else reduce(_PassTotals.plus, partial_sums.collect())
        )
        while self._superseded:
            self._superseded.pop().unpersist()
        return totals

    def add(self, tree: Tree) -> None:
        self.trees.append(tree)
        pending_trees = self.trees[self._n_applied :]
        if len(pending_trees) < _TREES_PER_CACHE:
            return
        self._superseded.append(self._blocks)
        updated_blocks = self._blocks.map(
            lambda block: block._replace(
                margins=add_tree_margins(block.margins, pending_trees, block.bins)
            )
        )
        self._blocks, self._n_applied = updated_blocks.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        ), len(self.trees)
        if len(self.trees) % _TREES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def close(self) -> None:
        for blocks in (*self._superseded, self._blocks):
            blocks.unpersist()


def _compute_feature_edges(
    values: np.ndarray, weights: np.ndarray, n_bins: int
) -> list[float]:
    """Return midpoints of the sorted distinct ``values`` as bin edges, reduced to weighted quantiles if there are too many."""
    edges = midpoints = (values[:-1] / 2 + values[1:] / 2).tolist()
    if len(values) > n_bins:
        edges = []
        weight_per_bin = float(weights.sum()) / n_bins
        for midpoint, (cum_weight, next_cum_weight) in zip(
            midpoints, pairwise(weights.cumsum().tolist())
        ):
            if (cum_weight + next_cum_weight) / 2 > weight_per_bin * (len(edges) + 1):
                edges.append(midpoint)
    return sorted({MISSING, *edges})


def _compute_bin_edges(
    train_df: DataFrame, weights: tuple[float, float], settings: BoostingSettings
) -> list[list[float]]:
    sample_fraction = max(settings.max_bins**2, MIN_EDGE_SAMPLE_ROWS) / train_df.count()
    counts = (
        train_df.filter(
            uniform(settings.seed, "edges", "session_id", "values") < sample_fraction
        )
        .select(LABEL, posexplode(array("values.*")))
        .groupBy("pos", "col")
        .agg(
            weights[0] * count_if(col(LABEL) == 0)
            + weights[1] * count_if(col(LABEL) == 1)
        )
    )
    feature, value, weight = (
        column.to_numpy() for column in counts.toArrow().sort_by("col").columns
    )
    return [
        _compute_feature_edges(
            value[feature == i], weight[feature == i], settings.max_bins
        )
        for i in range(len(FEATURES))
    ]


def _choose_partition_count(n_rows: int, n_cores: int) -> int:
    """Return a multiple of ``n_cores``, unless there are too few rows to fill that many partitions."""
    return min(
        math.ceil(n_rows / MIN_PARTITION_ROWS),
        n_cores * math.ceil(n_rows / n_cores / MAX_PARTITION_ROWS),
    )


def _blocks(
    examples: DataFrame, edges: Sequence[Sequence[float]]
) -> RDD[_TrainingBlock]:
    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(
            pa.Table.from_batches, group_batches(batches, _BATCHES_PER_BLOCK)
        ):
            bins = to_bins(table["values"], edges)
            group_keys = table["kind"].to_numpy()
            for group_key in np.unique(group_keys).tolist():
                block_bins = bins.compress(group_keys == group_key, axis=1)
                yield pa.record_batch(
                    {
                        "kind": [group_key],
                        "dtype": [block_bins.dtype.str],
                        "bins": [block_bins.tobytes()],
                    }
                )

    def deserialize_block(row: Row) -> _TrainingBlock:
        bins = np.frombuffer(row.bins, row.dtype).reshape(len(FEATURES), -1)
        return _TrainingBlock(
            row.kind % 2, row.kind >= 2, bins, np.zeros(bins.shape[1])
        )

    group_key = col(LABEL).cast("int") + 2 * col("held_out").cast("int")
    serialized = examples.select("values", group_key.alias("kind")).mapInArrow(
        serialize_blocks, "kind long, dtype string, bins binary"
    )
    return serialized.rdd.map(deserialize_block)


def _compute_weight_and_mean(
    sums: np.ndarray, weights: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    weight = weights[0] * sums[0] + weights[1] * sums[1]
    return weight, np.divide(
        sums[2], weight, out=np.zeros_like(weight), where=weight > 0
    )


def _find_best_splits(
    histograms: np.ndarray, weights: tuple[float, float], min_leaf_rows: int
) -> tuple[list[Split], np.ndarray]:
    """Return each node's best split by squared-error reduction (the first on ties) and the sums of its two children."""
    left = histograms.cumsum(axis=3)
    right = left[..., -1:] - left
    (left_weight, left_mean), (right_weight, right_mean) = (
        _compute_weight_and_mean(side, weights) for side in (left, right)
    )
    gains = left_weight * right_weight * (left_mean - right_mean) ** 2
    gains[np.minimum(left[0] + left[1], right[0] + right[1]) < min_leaf_rows] = 0
    gains[np.abs(left_mean - right_mean) < _ROUNDING_TOLERANCE] = 0
    splits = [
        (
            divmod(int(node_gains.argmax()), node_gains.shape[1])
            if node_gains.any()
            else None
        )
        for node_gains in gains
    ]
    best_indices = (
        slice(None),
        range(len(splits)),
        *zip(*(split or (0, -1) for split in splits)),
    )
    return splits, np.stack([left[best_indices], right[best_indices]], axis=2)


def _grow(
    histograms: np.ndarray,
    totals: Callable[..., _PassTotals],
    weights: tuple[float, float],
    settings: BoostingSettings,
) -> tuple[list[Split], np.ndarray]:
    """Grow a tree from its root ``histograms`` and return its splits and the mean residual of each leaf.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the other is derived from the parent.
    """
    splits: list[Split] = []
    for depth in range(1, settings.max_depth + 1):
        level_splits, child_sums = _find_best_splits(
            histograms, weights, settings.min_leaf_rows
        )
        splits = splits + level_splits
        if depth == settings.max_depth or not any(level_splits):
            return (
                splits,
                _compute_weight_and_mean(child_sums.reshape(3, -1), weights)[1],
            )
        is_smaller = (child_sums[0] + child_sums[1]).argmin(axis=1)[
            :, None
        ] == np.arange(2)
        smaller_histograms = totals(splits, is_smaller.ravel()).histograms[:, :, None]
        child_histograms = np.where(
            is_smaller[..., None, None],
            smaller_histograms,
            histograms[:, :, None] - smaller_histograms,
        )
        histograms = child_histograms.reshape(3, -1, *histograms.shape[2:])
    return splits, _compute_weight_and_mean(histograms[:, :, 0].sum(axis=2), weights)[1]


def _boost(
    state: _TrainingState, weights: tuple[float, float], settings: BoostingSettings
) -> list[tuple[float, float]]:
    """Add trees to ``state`` and return the losses after each, excluding a tree that triggers early stopping."""
    root_totals, losses = state.totals(), []
    root_counts = root_totals.histograms[:2]
    while len(losses) < settings.max_trees:
        splits, leaf_means = _grow(
            np.concatenate([root_counts, root_totals.histograms[2:]]),
            state.totals,
            weights,
            settings,
        )
        state.add(
            Tree(
                splits,
                (leaf_means * (settings.learning_rate if losses else 1)).tolist(),
            )
        )
        root_totals = state.totals()
        train_loss, holdout_loss = (
            root_totals.losses[0] / root_totals.losses[1]
        ).tolist()
        if losses and losses[-1][1] - holdout_loss <= settings.tolerance * max(
            holdout_loss, _MIN_RELEVANT_LOSS
        ):
            break
        losses.append((train_loss, holdout_loss))
    return losses


def fit(
    sessions: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> FitResult:
    """Train a model on the nine features of all ``sessions``, with balanced class weights and early stopping.

    Rows with missing features are kept. The result is independent of the cluster and of the order and partitioning
    of ``sessions``. The training and holdout sets always contain at least one session each.
    """
    spark = sessions.sparkSession
    columns = ["session_id", *FEATURES, LABEL]
    input_df = checkpoint(
        validate_required_columns(sessions, columns, "the training sessions").select(
            *columns
        )
    )
    draw = uniform(settings.seed, "holdout", "session_id")
    n_rows, *class_counts, min_draw, max_draw = input_df.agg(
        F.count("*"),
        count_if(col(LABEL) == 0),
        count_if(col(LABEL) == 1),
        F.min(draw),
        F.max(draw),
    ).first()
    if min_draw == max_draw:
        raise InvalidInput(
            "There are no sessions to train on"
            if n_rows == 0
            else "One session is too few to train on"
        )
    if sum(class_counts) < n_rows:
        raise InvalidInput(
            f"{LABEL} must be 0 or 1, but is not in {n_rows - sum(class_counts)} training sessions"
        )
    is_holdout = (draw == min_draw) | (draw < min(settings.holdout_fraction, max_draw))
    examples = input_df.select(
        "session_id",
        feature_values(FEATURES).alias("values"),
        LABEL,
        is_holdout.alias("held_out"),
    )

    ship_library(spark)
    ensure_checkpoint_folder(spark)
    weights = tuple(n_rows / (2 * max(count, 1)) for count in class_counts)
    edges = _compute_bin_edges(examples.filter("NOT held_out"), weights, settings)
    repartitioned = examples.repartition(
        _choose_partition_count(n_rows, spark.sparkContext.defaultParallelism),
        "session_id",
        "values",
    )
    # Weights sum to n_rows and no residual exceeds 4, so every sum fits in the 53-bit significand of a double.
    aggregator = _BlockAggregator(
        weights, max(map(len, edges)) + 1, 2.0 ** (n_rows.bit_length() - 50)
    )
    with closing(_TrainingState(_blocks(repartitioned, edges), aggregator)) as state:
        losses = _boost(state, weights, settings)
    return FitResult(
        spark,
        ConversionModel(Ensemble(edges, state.trees[: len(losses)])),
        losses,
        n_rows,
    )
