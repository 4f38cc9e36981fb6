"""Test batched permutation importance against a row-per-(session, trial) baseline on synthetic sessions and trees."""

import random

import pytest

from funnelcast.model import importance
from funnelcast.model.classifier import ConversionModel
from funnelcast.model.trees import MISSING, Ensemble, Tree
from funnelcast.schemas import FEATURE_ROWS, FEATURES, LABEL, SCHEMAS
from funnelcast.sources.scratch import checkpoint
from tests.support import (
    assert_tables_equal,
    at,
    make_df,
    recorded_work,
    collect_records,
)

N_SESSIONS = 1_003


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    trees = [
        Tree(
            [(rng.randrange(8), rng.randrange(3)) for _ in range(7)],
            [rng.uniform(-1, 1) for _ in range(8)],
        )
        for _ in range(3)
    ]
    return ConversionModel(Ensemble([[MISSING, 0.5, 1.5]] * len(FEATURES), trees))


@pytest.fixture(scope="module")
def sessions(spark):
    random_choice = random.Random(1).choice
    rows = [
        {
            "session_id": f"s{i}",
            "session_ts": at(),
            LABEL: random_choice([0, 0, 1, 1, None]),
        }
        | {name: random_choice([None, 0, 1, 2]) for name in FEATURES}
        for i in range(N_SESSIONS)
    ]
    return checkpoint(make_df(spark, SCHEMAS[FEATURE_ROWS], rows))


def test_batched_importance_matches_spark_ml(model, sessions, monkeypatch):
    monkeypatch.setattr(importance, "BENCH_SEATS", 100)
    monkeypatch.setattr(importance, "BAND_ROWS", 150)
    actual = importance.permutation_importance(model, sessions).toArrow()
    monkeypatch.setattr(importance, "_roc_auc_by_bench", importance._roc_auc_spark_ml)
    assert actual.num_rows == len(FEATURES)
    assert_tables_equal(actual, importance.permutation_importance(model, sessions))


def test_sessions_are_not_shuffled_once_per_trial(spark, model, sessions, tmp_path):
    with recorded_work(spark, tmp_path) as job_metrics:
        importance.permutation_importance(model, sessions).collect()
    assert job_metrics.rows_shuffled < 4 * N_SESSIONS


def test_importance_requires_both_classes(model, sessions):
    ranked = collect_records(
        importance.permutation_importance(model, sessions.filter(f"{LABEL} = 1"))
    )
    assert [(row["importance_mean"], row["importance_std"]) for row in ranked] == [
        (None, None)
    ] * len(FEATURES)
    assert importance.permutation_importance(
        model, sessions.filter(f"{LABEL} = 2")
    ).isEmpty()
