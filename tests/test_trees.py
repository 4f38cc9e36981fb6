"""Compare vectorized traversal of synthetic trees with a per-sample reference implementation."""

import numpy as np
import pytest

from funnelcast.model.trees import (
    Ensemble,
    Tree,
    find_leaf_indices,
    margins_to_probabilities,
)


def find_leaf_index(splits, sample):
    node = 0
    while node < len(splits):
        node = (
            2 * node
            + 1
            + bool(splits[node] and sample[splits[node][0]] > splits[node][1])
        )
    return node - len(splits)


@pytest.mark.parametrize("depth", [0, 1, 6, 8, 9])
def test_find_leaf_indices_broadcasts_over_feature_variants(depth):
    rng = np.random.default_rng(depth)
    splits = [
        None if node % 7 == 5 else (node % 3, int(rng.integers(9)))
        for node in range(2**depth - 1)
    ]
    first_feature, last_feature, *variants = rng.integers(
        10, size=(5, 200), dtype=np.uint8
    )
    expected = [
        [
            find_leaf_index(splits, sample)
            for sample in zip(first_feature, variant, last_feature)
        ]
        for variant in variants
    ]
    assert (
        find_leaf_indices(
            splits, np.array([first_feature, variants[0], last_feature])
        ).tolist()
        == expected[0]
    )
    assert (
        find_leaf_indices(
            splits, [first_feature, np.array(variants), last_feature]
        ).tolist()
        == expected
    )


def test_split_shared_across_trees_is_evaluated_once():
    class SpyArray(np.ndarray):
        def __gt__(self, threshold):
            comparisons.append(threshold)
            return np.asarray(self) > threshold

    rng, comparisons = np.random.default_rng(0), []
    trees = [
        Tree(rng.integers(3, size=(7, 2)).tolist(), rng.normal(size=8).tolist())
        for _ in range(20)
    ]
    bins = rng.integers(4, size=(3, 101), dtype=np.uint8)
    margins = sum(
        np.array(
            [
                tree.leaf_values[find_leaf_index(tree.splits, sample)]
                for sample in bins.T
            ]
        )
        for tree in trees
    )
    assert (
        Ensemble([], trees).predict_binned(bins.view(SpyArray)).tolist()
        == margins_to_probabilities(margins).tolist()
    )
    assert len(comparisons) == len(
        {tuple(split) for tree in trees for split in tree.splits}
    )
