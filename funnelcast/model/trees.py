"""Boosted trees over binned features."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import islice
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

# Sentinel for missing values. It is also every feature's first bin edge, so missing values get their own bin.
MISSING = -1e30

_BATCHES_PER_GROUP = 16

Batch = TypeVar("Batch")

# (feature index, last bin routed to the left child). None means no split: all rows go left.
Split = tuple[int, int] | None


def group_batches(
    batches: Iterator[Batch], group_size: int = _BATCHES_PER_GROUP
) -> Iterator[list[Batch]]:
    """Yield Arrow batches in groups, since a single batch is too small to amortise a NumPy call per node."""
    while group := list(islice(batches, group_size)):
        yield group


def to_bins(values: pa.ChunkedArray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Return bin indices (the number of ``edges`` below each value), with one row per feature field of ``values``."""
    dtype = np.min_scalar_type(max(map(len, edges)))
    fields = zip(edges, values.flatten(), strict=True)
    return np.array(
        [
            np.searchsorted(feature_edges, field.to_numpy()).astype(dtype)
            for feature_edges, field in fields
        ]
    )


def _broadcast_shape(bins: Sequence[np.ndarray]) -> tuple[int, ...]:
    return np.broadcast_shapes(*{feature_bins.shape for feature_bins in bins})


def _make_leaf_finder(
    bins: Sequence[np.ndarray],
) -> Callable[[Sequence[Split]], np.ndarray]:
    """Build a :func:`find_leaf_indices` reusable across trees, with bit-packed sample masks cached per split."""
    shape = _broadcast_shape(bins)
    empty_mask = np.packbits(np.zeros(shape[-1], bool))

    @cache
    def evaluate_split(feature_index: int, last_left_bin: int) -> np.ndarray:
        return np.packbits(bins[feature_index] > last_left_bin, axis=-1)

    def find_leaves(splits: Sequence[Split]) -> np.ndarray:
        leaf_indices = np.zeros(shape, np.min_scalar_type(len(splits)))
        node_masks = {0: ~empty_mask}
        for remaining_levels in reversed(range(len(splits).bit_length())):
            parent_masks = node_masks
            node_masks = {}
            level_right_mask = empty_mask
            for node, mask in parent_masks.items():
                if splits[node] is None:
                    node_masks[2 * node + 1] = mask
                    continue
                right_mask = mask & evaluate_split(*splits[node])
                level_right_mask = level_right_mask | right_mask
                if remaining_levels:
                    node_masks[2 * node + 1], node_masks[2 * node + 2] = (
                        mask ^ right_mask,
                        right_mask,
                    )
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(level_right_mask, axis=-1, count=shape[-1])
        return leaf_indices

    return find_leaves


def find_leaf_indices(
    splits: Sequence[Split], bins: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each sample's leaf index, numbered from the left. ``splits`` describes a complete tree in level order.

    Evaluating all samples at every node is faster than traversing the tree per sample. A feature may have multiple
    rows in ``bins``, each of which produces a row of results.
    """
    return _make_leaf_finder(bins)(splits)


class Tree(NamedTuple):
    splits: Sequence[Split]
    leaf_values: Sequence[float]


def add_tree_margins(
    margins: np.ndarray, trees: Sequence[Tree], bins: Sequence[np.ndarray]
) -> np.ndarray:
    if not trees:
        return margins
    find_leaves = _make_leaf_finder(bins)
    margins = margins.copy()
    for tree in trees:
        margins += np.take(tree.leaf_values, find_leaves(tree.splits), mode="clip")
    return margins


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert margins (half the log odds) to probabilities."""
    return 1 / (1 + np.exp(-2 * margins))


class Ensemble(NamedTuple):
    edges: Sequence[Sequence[float]]
    trees: Sequence[Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match Spark ML's ensemble API."""
        return len(self.trees)

    def predict(self, values: pa.ChunkedArray) -> np.ndarray:
        return self.predict_binned(to_bins(values, self.edges))

    def predict_binned(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        return margins_to_probabilities(
            add_tree_margins(np.zeros(_broadcast_shape(bins)), self.trees, bins)
        )
