"""Test feature marts, point-in-time retrieval, the online store and session reconstruction."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import desc

from funnelcast.errors import InvalidInput
from funnelcast.plans import marts, orders, reconstruction, retrieval, staging
from funnelcast.plans.feature_views import (
    FEATURE_VIEWS,
    PRODUCT_VIEW,
    SESSION_VIEW,
    validate_views,
)
from funnelcast.queries import reconstruction as queries
from funnelcast.schemas import FEATURES, IDS, LABEL, ORDERS, REVIEWS, SCHEMAS
from funnelcast.sources.scratch import checkpoint
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    at,
    make_df,
    collect_records,
)

PRODUCT_MART_SCHEMA = (
    "session_id string, product_id string, event_timestamp timestamp, "
    "product_view_count_7d int, product_conversion_rate_7d double"
)


def january(day):
    return datetime(2018, 1, day)


def test_order_grain_uses_only_prior_reviews_and_requires_no_item_or_review_ids(spark):
    orders_df = orders.order_grain(
        make_df(
            spark,
            staging.STAGING_MODELS[ORDERS].columns,
            [
                ("o1", "c1", "delivered", january(1)),
                ("o2", "c2", "shipped", january(20)),
            ],
        ),
        make_df(
            spark,
            "order_id string, product_id string, seller_id string, price double",
            [("o1", "p", "s", 10.0), ("o2", "p", "s", 20.0)],
        ),
        make_df(
            spark,
            "customer_id string, customer_unique_id string",
            [("c1", "u"), ("c2", "u")],
        ),
        make_df(
            spark,
            "order_id string, review_score int, review_creation_date timestamp",
            [("o1", 2, january(10)), ("o2", 5, january(20))],
        ),
    )
    history_df = orders_df.select(
        "order_id",
        "user_total_orders",
        "user_avg_order_value",
        "seller_avg_review_score",
    )
    assert_rows_equal(history_df, [("o1", 0, None, None), ("o2", 1, 10.0, 2.0)])


def test_product_features_use_seven_day_lookback_window(spark):
    sessions_df = make_df(
        spark,
        f"session_id string, product_id string, session_ts timestamp, {LABEL} int",
        [
            ("a", "p", january(1), 1),
            ("b", "p", january(8), 0),
            ("c", "p", january(14), 1),
        ],
    )
    features_df = marts.product_features(sessions_df).drop(
        "product_id", "event_timestamp"
    )
    assert_rows_equal(features_df, [("a", 0, None), ("b", 1, 1.0), ("c", 1, 0.0)])


def test_strict_parsing_reports_invalid_column_and_value(spark):
    raw_tables = {
        ORDERS: make_df(
            spark,
            SCHEMAS[ORDERS],
            [{"order_purchase_timestamp": text} for text in ("", None)],
        ),
        REVIEWS: make_df(
            spark, SCHEMAS[REVIEWS], [{"review_creation_date": "soon"}] * 2
        ),
    }
    assert staging.count_unparsed_times(raw_tables) == 2
    with pytest.raises(InvalidInput, match="review_creation_date holds 'soon'"):
        staging.count_unparsed_times(raw_tables, strict=True)


def test_point_in_time_join_includes_ttl_bounds_and_preserves_nulls(spark):
    mart_df = make_df(
        spark,
        PRODUCT_MART_SCHEMA,
        [
            ("old", "p", at(days=-1), 9, 0.9),
            ("b", "p", at(), 2, 0.5),
            ("a", "p", at(), 1, None),
        ],
    )
    timestamps = [at(microseconds=-1), at(), at(days=7), at(days=7, microseconds=1)]
    spine_df = make_df(
        spark,
        "id int, time timestamp, product_id string",
        [(i, ts, "p") for i, ts in enumerate(timestamps)],
    )
    joined_df = retrieval.point_in_time_join(
        spine_df, "id", "time", {PRODUCT_VIEW.mart: mart_df}, [PRODUCT_VIEW]
    )
    assert_rows_equal(
        joined_df.select("id", *PRODUCT_VIEW.fields.names),
        [(0, 0.9, 9), (1, None, 1), (2, None, 1), (3, None, None)],
    )


def test_validate_views_reports_all_schema_mismatches(spark):
    assert [
        view.name for view in FEATURE_VIEWS if view.definition()["accepts_pushes"]
    ] == [SESSION_VIEW.name]
    mart_df = make_df(
        spark,
        "product_id string, event_timestamp timestamp, product_view_count_7d double",
        [],
    )
    with pytest.raises(InvalidInput) as exc_info:
        validate_views({PRODUCT_VIEW.mart: mart_df})
    for expected_error in (
        "fct_user_features is missing",
        "rate_7d is missing",
        "session_id is missing",
        "is double, not bigint",
    ):
        assert expected_error in str(exc_info.value)


def test_materialize_resumes_from_previous_end_time(spark, workspace):
    rows = [
        ("a", "stale", at(days=-8), 1, 0.1),
        ("b", "kept", at(days=-7), 2, 0.2),
        ("c", "changed", at(), 3, 0.3),
    ]
    mart_df = make_df(
        spark, PRODUCT_MART_SCHEMA, [*rows, ("d", "changed", at(days=1), 4, None)]
    )
    store = workspace.store
    end_times = [at(), at(days=30), at(days=30), at(days=2)]
    assert [
        store.materialize(PRODUCT_VIEW, mart_df, end_time) for end_time in end_times
    ] == [True, True, False, False]
    assert store.end_time(PRODUCT_VIEW) == at(days=30).replace(tzinfo=UTC)
    stored_df = store.read(PRODUCT_VIEW).select(
        "product_id", *PRODUCT_VIEW.fields.names, "run_end"
    )
    assert_rows_equal(
        stored_df, [("kept", 0.2, 2, at()), ("changed", None, 4, at(days=30))]
    )


@pytest.fixture(scope="module")
def grain(spark, awkward_data):
    return checkpoint(queries.order_grain(spark, awkward_data))


def test_abandoned_sessions_match_resampled_orders(grain):
    orders_by_id = {
        row["order_id"]: row
        for row in collect_records(reconstruction.resample_orders(grain))
    }
    sessions = collect_records(reconstruction.abandoned_sessions(grain))
    assert sorted(row["session_id"] for row in sessions) == [
        f"s-drop-{i:07d}" for i in range(2 * len(orders_by_id))
    ]

    copy_counts = Counter(row["order_id"] for row in sessions)
    total_weight = sum(row["weight"] for row in orders_by_id.values())
    for order_id, order in orders_by_id.items():
        score = (
            4
            if order["seller_avg_review_score"] is None
            else order["seller_avg_review_score"]
        )
        assert order["weight"] == pytest.approx(
            min(max((6 - score) / 5, 0.05), 1) / (1 + order["user_total_orders"])
        )
        assert order["expected_copies"] == pytest.approx(
            len(sessions) * order["weight"] / total_weight
        )
        assert (
            copy_counts[order_id]
            == order["copies"]
            == pytest.approx(order["expected_copies"], abs=1)
        )
    for session in sessions:
        order = orders_by_id[session["order_id"]]
        assert (order["order_purchase_timestamp"] - session["session_ts"]) / timedelta(
            hours=1
        ) in range(1, 72)
        assert all(
            session[name] == order[name] for name in session.keys() & order.keys()
        )
        assert (session["customer_id"], session[LABEL]) == (
            order["customer_unique_id"],
            0,
        )


def test_funnel_snapshots_match_stage_distributions(spark):
    sessions_df = spark.range(60_000).selectExpr(
        "string(id) AS session_id", f"int(id % 2) AS {LABEL}", "10.126D AS order_value"
    )
    snapshots_pdf = reconstruction.with_funnel_snapshot(sessions_df).toPandas()
    for label, expected_proportions in {
        1: [0.20, 0.30, 0.50],
        0: [0.55, 0.30, 0.15],
    }.items():
        actual_proportions = (
            snapshots_pdf[snapshots_pdf[LABEL] == label]
            .stage.value_counts(normalize=True)
            .sort_index()
        )
        assert list(actual_proportions) == pytest.approx(
            expected_proportions, abs=0.015
        )
    for stage, (min_views, mean_extra_views, mean_idle_minutes, cart_value) in {
        "browse": (1, 2, 6, 0),
        "cart": (2, 4, 4, 10.13),
        "checkout": (3, 6, 1.5, 10.13),
    }.items():
        group = snapshots_pdf[snapshots_pdf.stage == stage]
        tolerance = 6 / math.sqrt(len(group))
        idle_minutes = group.minutes_since_last_event
        assert group.session_page_views.min() == min_views
        assert group.session_page_views.mean() == pytest.approx(
            min_views + mean_extra_views, abs=tolerance * math.sqrt(mean_extra_views)
        )
        assert idle_minutes.mean() == pytest.approx(
            mean_idle_minutes, abs=tolerance * mean_idle_minutes
        )
        assert idle_minutes.between(0.05, 45).all() and idle_minutes.equals(
            idle_minutes.round(3)
        )
        assert set(group.session_cart_value) == {cart_value} and set(
            group.checkout_started
        ) == {stage == "checkout"}


def test_session_table_is_consistent_and_deterministic(grain):
    table = reconstruction.session_table(grain).toArrow()
    sessions = collect_records(table)
    assert table.column_names == [*IDS, "session_ts", *FEATURES, LABEL]
    assert (
        len({row["session_id"] for row in sessions})
        == len(sessions)
        == 3 * sum(row[LABEL] for row in sessions)
    )
    for row in sessions:
        window_bounds = (row["session_ts"] - timedelta(days=7), ""), (
            row["session_ts"],
            row["session_id"],
        )
        product_sessions = (
            other
            for other in sessions
            if other["product_id"] == row["product_id"] is not None
        )
        labels = [
            other[LABEL]
            for other in product_sessions
            if window_bounds[0]
            <= (other["session_ts"], other["session_id"])
            < window_bounds[1]
        ]
        assert row["product_view_count_7d"] == len(labels)
        assert row["product_conversion_rate_7d"] == (
            sum(labels) / len(labels) if labels else None
        )
    assert_tables_equal(
        reconstruction.session_table(grain.repartition(5).orderBy(desc("order_id"))),
        table,
    )
