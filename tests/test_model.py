import math
import random
from datetime import date, datetime
from statistics import fmean

import pytest
from pyspark.sql.functions import col, concat_ws, explode, lit, sequence, when

from funnelcast.errors import QualityGateError, InvalidInput, MissingInputError
from funnelcast.jobs.train import (
    IMPORTANCE_FILE,
    TrainedModel,
    TrainingOptions,
    save_importance,
    split_and_fit,
    top_features,
)
from funnelcast.model import gate, metrics
from funnelcast.model.backtest import backtest
from funnelcast.model.boosting import BoostingSettings, fit
from funnelcast.model.classifier import PROBABILITY_COLUMN, ConversionModel
from funnelcast.model.importance import permutation_importance
from funnelcast.schemas import FEATURE_ROWS, FEATURES, LABEL, SCHEMAS
from funnelcast.sources.scratch import checkpoint
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    at,
    make_df,
    collect_records,
)

SMALL_MODEL_SETTINGS = BoostingSettings(max_depth=2, max_trees=3)
SCORED_SCHEMA = f"p double, {LABEL} int"


@pytest.fixture(scope="module")
def sessions(spark):
    """Generate a year of sessions where only checkout (strong) and a missing cart value (weaker) predict conversion."""
    rng, rows = random.Random(0), []
    for i in range(2_000):
        checkout_started = rng.randint(0, 1)
        cart_value = rng.choice([None, math.nan, math.inf, 5.0, 50.0, 70.0])
        conversion_prob = (
            0.05
            + 0.6 * checkout_started
            + 0.3 * (cart_value is None or not math.isfinite(cart_value))
        )
        rows.append(
            {
                "session_id": f"s{i}",
                "session_ts": at(hours=-4 * i),
                "checkout_started": checkout_started,
                "session_cart_value": cart_value,
                "minutes_since_last_event": rng.random(),
                "user_total_orders": 3,
                LABEL: int(rng.random() < conversion_prob),
            }
        )
    return checkpoint(make_df(spark, SCHEMAS[FEATURE_ROWS], rows))


@pytest.fixture(scope="module")
def fitted(sessions):
    return fit(sessions)


def test_metrics_match_definitions_with_tied_scores(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([0.0, 0.5, 1.0, round(rng.random(), 2)]), rng.randint(0, 1))
        for _ in range(400)
    ]
    positives, negatives = ([p for p, y in rows if y == label] for label in (1, 0))
    expected = (
        fmean((p > q) + (p == q) / 2 for p in positives for q in negatives),
        fmean(fmean(y for q, y in rows if q >= p) for p in positives),
        fmean(
            -math.log(min(max(p if y else 1 - p, 2**-52), 1 - 2**-52)) for p, y in rows
        ),
        fmean((p - y) ** 2 for p, y in rows),
        fmean(y for p, y in rows if p >= 0.5),
        fmean(p >= 0.5 for p in positives),
        fmean(p >= 0.5 for p, _ in rows),
        fmean(y for _, y in rows),
    )
    assert_rows_equal(
        metrics.classifier_metrics(make_df(spark, SCORED_SCHEMA, rows), "p").select(
            *metrics.METRICS
        ),
        [expected],
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, None, None, None, 0.0, 0.0)),
        ([(0.25, 0)], (1, None, None, 0.0625, 0.0, 0.0)),
    ],
)
def test_metrics_on_empty_or_single_class_input(spark, rows, expected):
    metrics_df = metrics.classifier_metrics(make_df(spark, SCORED_SCHEMA, rows), "p")
    assert_rows_equal(
        metrics_df.select(
            "n_rows", "roc_auc", "pr_auc", "brier", "precision", "recall"
        ),
        [expected],
    )


def test_quality_gate_threshold_is_inclusive():
    gate.require_passed(0.65)
    for roc_auc in (None, 0.6499):
        with pytest.raises(QualityGateError):
            gate.require_passed(roc_auc)


def test_boosting_stops_early_and_reports_weighted_log_loss(fitted, sessions):
    trace = collect_records(fitted.loss_trace())
    assert [row["round_no"] for row in trace] == list(
        range(1, fitted.model.trees.getNumTrees + 1)
    )
    assert len(trace) < 200
    assert [row for row in trace if row["is_best"]] == [
        min(trace, key=lambda row: row["holdout_loss"])
    ]

    scored = collect_records(fitted.model.score(sessions))
    losses_by_label = [
        [
            -math.log(abs(1 - y - row[PROBABILITY_COLUMN]))
            for row in scored
            if row[LABEL] == y
        ]
        for y in (0, 1)
    ]
    weighted_loss = 0.85 * trace[-1]["fit_loss"] + 0.15 * trace[-1]["holdout_loss"]
    assert fmean(map(fmean, losses_by_label)) == pytest.approx(weighted_loss, abs=0.005)


def test_reloaded_model_scores_match_including_all_null_features(
    spark, fitted, sessions, tmp_path
):
    with pytest.raises(MissingInputError, match="Trained model"):
        ConversionModel.load(spark, str(tmp_path))
    fitted.model.save(spark, str(tmp_path))
    input_df = sessions.unionByName(
        make_df(spark, SCHEMAS[FEATURE_ROWS], [{"session_id": "empty"}])
    )
    expected_df, actual_df = (
        model.score(input_df).drop(*FEATURES)
        for model in (fitted.model, ConversionModel.load(spark, str(tmp_path)))
    )
    assert_tables_equal(actual_df, expected_df)
    assert all(
        0 <= row[PROBABILITY_COLUMN] <= 1
        and row["will_purchase"] == (row[PROBABILITY_COLUMN] >= 0.5)
        for row in collect_records(actual_df)
    )
    with pytest.raises(InvalidInput, match="checkout_started"):
        fitted.model.score(sessions.drop("checkout_started"))


def test_model_is_independent_of_test_labels_and_row_order(sessions):
    is_recent = col("session_ts") > lit("2024-12-01T00:00:00Z").cast("timestamp")
    perturbed_df = sessions.withColumn(
        LABEL, when(is_recent, 1 - col(LABEL)).otherwise(col(LABEL))
    ).repartition(5)
    scores = [
        split_and_fit(df, TrainingOptions(SMALL_MODEL_SETTINGS)).scored().drop(LABEL)
        for df in (sessions, perturbed_df)
    ]
    assert_tables_equal(*scores)


def test_importance_ranks_predictive_features_first(fitted, sessions):
    ranked = collect_records(
        permutation_importance(fitted.model, sessions).orderBy("importance_rank")
    )
    assert [row["importance_rank"] for row in ranked] == list(range(1, 10))
    assert [row["feature"] for row in ranked[:2]] == [
        "checkout_started",
        "session_cart_value",
    ]
    assert ranked[0]["importance_mean"] > 0.2 and ranked[0]["importance_std"] > 0
    (constant_feature,) = (
        row for row in ranked if row["feature"] == "user_total_orders"
    )
    assert (
        constant_feature["n_rows"],
        constant_feature["importance_mean"],
        constant_feature["importance_std"],
    ) == (2_000, 0, 0)


def test_training_computes_importance_on_full_test_set(
    spark, fitted, sessions, tmp_path
):
    replicated_df = sessions.withColumn("copy", explode(sequence(lit(1), lit(5))))
    test_df = replicated_df.withColumns(
        {"session_id": concat_ws("-", "session_id", "copy"), "split": lit("test")}
    )
    importance_df = save_importance(
        TrainedModel(fitted.model, checkpoint(test_df)), str(tmp_path / IMPORTANCE_FILE)
    )
    assert {row["n_rows"] for row in collect_records(importance_df)} == {10_000}
    top_ranked = top_features(spark, str(tmp_path))
    assert top_ranked == collect_records(
        importance_df.filter("importance_rank <= 5")
        .drop("n_rows")
        .orderBy("importance_rank")
    )


def test_two_sessions_are_enough_for_train_validation_split(spark):
    sessions_df = make_df(
        spark,
        SCHEMAS[FEATURE_ROWS],
        [{"session_id": str(label), LABEL: label} for label in (0, 1)],
    )
    assert_rows_equal(
        fit(sessions_df).loss_trace().select("round_no", "n_train", "is_best"),
        [(1, 2, True)],
    )
    with pytest.raises(InvalidInput, match="too few"):
        fit(sessions_df.limit(1))


def test_backtest_evaluates_only_quarters_with_train_and_test_data(sessions):
    quarters = [date(2024, 1, 1), date(2024, 7, 1), date(2025, 1, 1)]
    first, middle, last = collect_records(
        backtest(sessions, quarters, SMALL_MODEL_SETTINGS).orderBy("quarter_start")
    )
    assert (first["n_train"], first["roc_auc"], first["passed"]) == (0, None, False)
    assert (last["n_train"], last["n_test"], last["base_rate"], last["passed"]) == (
        2_000,
        0,
        None,
        False,
    )
    assert middle["n_train"] == sum(
        row["session_ts"] < datetime(2024, 7, 1) for row in collect_records(sessions)
    )
    assert middle["n_test"] == 92 * 6 and middle["roc_auc"] > 0.8 and middle["passed"]
