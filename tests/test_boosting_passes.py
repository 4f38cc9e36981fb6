"""Tests for individual boosting passes over synthetic training blocks."""

import resource
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from funnelcast.model import boosting
from funnelcast.schemas import FEATURES

N_ROWS = 300_000
HISTOGRAM_AGGREGATOR = boosting._BlockAggregator(
    (0.75, 1.5), 256, 2.0 ** (N_ROWS.bit_length() - 50)
)


def make_block(label):
    rng = np.random.default_rng(label)
    bins = rng.integers(256, size=(len(FEATURES), N_ROWS), dtype=np.uint8)
    return boosting._TrainingBlock(
        label, False, bins, rng.normal(scale=10, size=N_ROWS)
    )


def compute_root_totals(block):
    return next(HISTOGRAM_AGGREGATOR([], False, (), np.array([True]), iter([block])))


def page_faults_of_ten_later_passes():
    block, faults = make_block(1), []
    for _ in range(12):
        compute_root_totals(block)
        faults.append(resource.getrusage(resource.RUSAGE_SELF).ru_minflt)
    return faults[-1] - faults[1]


def test_worker_reuses_memory_across_passes():
    script = "from tests import test_boosting_passes as passes; print(passes.page_faults_of_ten_later_passes())"
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
            )
        )
        < 1_000
    )


@pytest.mark.parametrize("label", [0, 1])
def test_losses_and_residuals_match_binomial_deviance(label):
    block = make_block(label)
    sign = 2 * label - 1
    weight = HISTOGRAM_AGGREGATOR.weights[label]
    actual = compute_root_totals(block)
    loss = weight * np.logaddexp(0, -2 * sign * block.margins).sum()
    residuals = weight * sign * 4 / (1 + np.exp(2 * sign * block.margins))
    assert actual.losses[:, 0] == pytest.approx([loss, weight * N_ROWS], rel=1e-9)
    assert actual.histograms[2, 0, 0] == pytest.approx(
        np.bincount(block.bins[0], residuals), rel=1e-9
    )
