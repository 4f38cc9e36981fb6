"""Tests for sampling the text windows used to train the non-toxic Zstandard dictionary."""

import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from funnelcast.llm import toxicity
from tests.llm.corpus import documents, prose
from tests.support import make_df

N_TEXTS, N_WINDOWS = 20, 100


@pytest.fixture
def places_trained_on(spark, monkeypatch):
    """Provide a function that trains on synthetic texts and returns each sample's (text index, window index)."""
    rng = random.Random(6)
    original_train = zstandard.train_dictionary
    recorded_windows = []
    texts = [prose(rng, N_WINDOWS * toxicity.WORDS_PER_WINDOW) for _ in range(N_TEXTS)]
    window_positions = {
        window.tobytes(): (text_idx, window_idx)
        for text_idx, codes in enumerate(toxicity._encode_words(pa.array(texts)))
        for window_idx, window in enumerate(np.split(codes, N_WINDOWS))
    }

    def train_dictionary_spy(size, windows, **options):
        recorded_windows.extend(windows)
        return original_train(size, windows, **options)

    def run_training(n_partitions=1, **limits):
        recorded_windows.clear()
        labels = make_df(
            spark, "doc_id long, label int", [(i, 0) for i in range(N_TEXTS)]
        )
        toxicity.train_toxicity(
            documents(spark, texts).repartition(n_partitions), labels, **limits
        )
        return sorted(window_positions[window] for window in recorded_windows)

    monkeypatch.setattr(zstandard, "train_dictionary", train_dictionary_spy)
    return run_training


def test_non_toxic_dictionary_trains_on_all_windows(places_trained_on):
    assert places_trained_on() == [
        (text_idx, window_idx)
        for text_idx in range(N_TEXTS)
        for window_idx in range(N_WINDOWS)
    ]


def test_sampling_above_max_windows_is_uniform_and_deterministic(places_trained_on):
    sampled = places_trained_on(max_windows=800)
    assert len(set(sampled)) == len(sampled) == 800
    assert np.bincount(
        [4 * window_idx // N_WINDOWS for _, window_idx in sampled]
    ) == pytest.approx([200] * 4, abs=40)
    assert places_trained_on(n_partitions=3, max_windows=800) == sampled
