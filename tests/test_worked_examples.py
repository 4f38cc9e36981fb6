"""Test built-in queries against hand-computed results on small datasets, and check model quality thresholds."""

import math
from datetime import date

import pytest

from funnelcast.monitoring.drift import drift_scores
from funnelcast.monitoring.drift_methods import TESTS
from funnelcast.plans.feature_views import SESSION_VIEW
from funnelcast.plans.serving import model_inputs
from funnelcast.queries import events, features, models, service
from funnelcast.schemas import (
    DRIFT_BASELINE,
    IDS,
    IN_SESSION_FEATURES,
    MESSAGES,
    ORDER_TABLES,
    REQUEST_LOG,
    SCHEMAS,
    SCORE_REQUESTS,
    SESSIONS,
)
from funnelcast.session import run_in_parallel
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    make_message,
    collect_records,
    write_table,
)


def make_call_record(call_id, end_time, latency=0.0, status="ok"):
    return {
        "call_id": call_id,
        "ts": end_time,
        "latency_seconds": latency,
        "status": status,
        "source": "online",
    }


def test_peak_in_flight(spark, tmp_path):
    intervals = [(10, 20), (20, 30), (15, 25), (18, 18), (50, 120), (70, 71)]
    calls = [
        make_call_record(call_id, at(seconds=end), end - start)
        for call_id, (start, end) in enumerate(intervals)
    ]
    write_table(tmp_path, REQUEST_LOG, [*calls, calls[0]])
    assert_rows_equal(
        service.peak_in_flight(spark, str(tmp_path)),
        [(at(), 2, 4), (at(minutes=1), 2, 2)],
    )


def test_error_alarm_periods(spark, tmp_path):
    initial_calls = [
        make_call_record(n, at(seconds=-30), status="ok" if n else "error")
        for n in range(20)
    ]
    later_calls = [
        make_call_record(20, at(minutes=2)),
        make_call_record(21, at(minutes=10), status="error"),
    ]
    write_table(tmp_path, REQUEST_LOG, [*initial_calls, initial_calls[1], *later_calls])
    assert_rows_equal(
        service.error_alarm_periods(spark, str(tmp_path)),
        [(at(), at(minutes=2), 3, 0.05), (at(minutes=11), at(minutes=15), 5, 1.0)],
    )


def test_event_lateness(spark, tmp_path):
    arrivals = [
        ("s", 10, 12),
        ("s", 10, 13),
        ("s", 4, 14),
        ("s", 5, 15),
        ("fast", 60, 16),
        ("s", 4, 3604.5),
    ]
    messages = [
        make_message(
            offset, session_id, "page_view", at(seconds=sent), at(seconds=received)
        )
        for offset, (session_id, sent, received) in enumerate(arrivals)
    ]
    write_table(tmp_path, MESSAGES, messages)
    assert_rows_equal(
        events.event_lateness(spark, str(tmp_path)),
        [
            (at(), 5, 1, 1, (2 + 3 + 10 + 10 + 0) / 5, 10.0),
            (at(hours=1), 1, 1, 1, 3600.5, 3600.5),
        ],
    )


def test_feature_freshness(spark, tmp_path):
    for table in ORDER_TABLES:
        write_table(tmp_path, table, [])
    snapshot = {
        "session_id": "s",
        "product_id": "p",
        "session_ts": at(hours=1),
        "purchased_within_session": 0,
    }
    write_table(tmp_path, SESSIONS, [snapshot])
    request_specs = [(0, "p"), (1, ""), (7, None), (8, "p")]
    requests = [
        {
            "request_id": h,
            "requested_at": at(hours=h),
            "session_id": "s",
            "product_id": p,
        }
        for h, p in request_specs
    ]
    write_table(
        tmp_path,
        SCORE_REQUESTS,
        [{**request, "customer_id": "new"} for request in requests],
    )
    day = date(2024, 12, 29)
    assert_rows_equal(
        features.feature_freshness(spark, str(tmp_path)),
        [
            (day, "user_features", 0, 4, 0, 0, None),
            (day, "product_features", 2, 1, 0, 1, 7 * 3600.0),
            (day, "seller_features", 4, 0, 0, 0, None),
            (day, "session_features", 0, 1, 1, 2, 3 * 3600.0),
        ],
    )


def test_any_feature_override_bypasses_store_lookup(spark, workspace):
    stored_row = {
        **dict.fromkeys(IDS, "s"),
        "event_timestamp": at(),
        "session_page_views": 7,
        "session_cart_value": 9.5,
    }
    workspace.store.backfill(
        SESSION_VIEW, make_df(spark, SESSION_VIEW.schema, [stored_row])
    )
    overrides = [
        None,
        {},
        {"session_page_views": 1.0},
        {"Session_Page_Views": 1.0},
        {"session_cart_value": math.nan},
    ]
    requests = [
        {"request_id": request_id, "session_id": "s", "features": override}
        for request_id, override in enumerate(overrides)
    ]
    inputs_df = model_inputs(
        make_df(spark, SCHEMAS[SCORE_REQUESTS], requests), workspace.store.look_up
    )
    assert_rows_equal(
        inputs_df.filter("status = 'ok'").select(
            "request_id", "source", "seller_id", *IN_SESSION_FEATURES[:2]
        ),
        [
            (0, "online", "s", 7.0, 9.5),
            (1, "online", "s", 7.0, 9.5),
            (2, "override", None, 1.0, None),
            (3, "override", None, None, None),
            (4, "override", None, None, None),
        ],
    )


def test_mid_range_p_values_match_hand_computed_values(spark):
    """Compare reference [0, 1] with current [1, 2]. With two degrees of freedom, chi-square and t have closed-form tails."""
    sample_dfs = (
        make_df(
            spark, SCHEMAS[DRIFT_BASELINE], [{"user_total_orders": v} for v in values]
        )
        for values in ((0, 1), (1, 2))
    )
    scores = collect_records(
        drift_scores(*sample_dfs, TESTS).filter("feature = 'user_total_orders'")
    )
    assert {row["method"]: row["p_value"] for row in scores} == pytest.approx(
        {
            "chisquare": math.exp(-2 / 2),
            "g_test": math.exp(-4 * math.log(2) / 2),
            "t_test": 1 - math.sqrt(2) / math.sqrt(2 + 2),
            "z": math.erfc(1),
            "mannw": math.erfc((3.5 - 2 - 0.5) / math.sqrt(2 * 1.5)),
            "ks": 0.9639452,
        }
    )


def test_models_meet_quality_thresholds_on_sample_data(spark, sample_data):
    queries = (
        models.training_summary,
        models.train_test_metrics,
        models.boosting_early_stop,
        models.retrain_backtest,
    )
    jobs = (
        lambda query=query: collect_records(query(spark, str(sample_data / "sf0.01")))
        for query in queries
    )
    summary, split_metrics, loss_history, backtest_results = run_in_parallel(
        spark, *jobs
    )

    assert [row["importance_rank"] for row in summary] == [1, 2, 3, 4, 5]
    top_row = summary[0]
    assert (
        top_row["feature"] in IN_SESSION_FEATURES
        and top_row["importance_mean"] > 0
        and top_row["test_roc_auc"] >= 0.65
    )
    assert top_row["n_train"] == 4 * (top_row["n_train"] + top_row["n_test"]) // 5
    assert len(split_metrics) == 2 and all(
        row["roc_auc"] >= 0.65 and row["pr_auc"] > row["base_rate"]
        for row in split_metrics
    )
    assert (
        min(row["holdout_loss"] for row in loss_history) < 0.68
        and loss_history[-1]["fit_loss"] <= loss_history[0]["fit_loss"]
    )
    pass_flags = [
        row["passed"]
        for row in backtest_results
        if min(row["n_train"], row["n_test"]) >= 500
    ]
    assert pass_flags and all(pass_flags)
