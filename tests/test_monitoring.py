"""Test drift methods against their textbook formulas, and sketch estimates against exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, randn, timestamp_seconds

from funnelcast.errors import QualityGateError, InvalidInput, MissingInputError
from funnelcast.functions.times import SECOND
from funnelcast.jobs.drift import (
    DriftCheckConfig,
    check_file_drift,
    check_session_drift,
    run_drift_check,
    save_reference,
)
from funnelcast.model.split import split_by_time
from funnelcast.monitoring import served, service, traffic
from funnelcast.monitoring.drift import drift_bins, drift_distances, drift_scores
from funnelcast.monitoring.drift_methods import DISTANCES, METHODS, TESTS
from funnelcast.queries.drift import approx_feature_quantiles
from funnelcast.queries.service import approx_latency_percentiles
from funnelcast.schemas import (
    DRIFT_BASELINE,
    FEATURE_ROWS,
    FEATURES,
    LABEL,
    REQUEST_LOG,
    SCHEMAS,
)
from funnelcast.sources import files
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    at,
    make_df,
    collect_records,
    run_sql,
    run_reference_sql,
)


def test_drift_methods_match_reference_formulas(spark):
    ref_counts = np.array([40, 30, 20, 10])
    cur_counts = np.array([10, 20, 20, 30])
    points = np.array([0.0, 1.0, 3.0, 7.0])
    x = np.repeat(points, ref_counts)
    y = np.repeat(points, cur_counts)
    schema = "moved double, constant double, lost double"
    scores_df = drift_scores(
        make_df(spark, schema, [(value, 0.1, 1.0) for value in x]),
        make_df(spark, schema, [(value, 0.1, math.nan) for value in y]),
        list(METHODS),
        ["moved", "constant", "lost"],
    )
    actual = {
        (row["feature"], row["method"]): row for row in collect_records(scores_df)
    }

    p = ref_counts / ref_counts.sum()
    q = cur_counts / cur_counts.sum()
    observed = np.array([ref_counts, cur_counts])
    expected_counts = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    cdf_diff = abs(np.cumsum(p - q))[:-1]
    mean_diff = y.mean() - x.mean()
    size_factor = 1 / len(x) + 1 / len(y)
    expected = {
        "psi": sum((p - q) * np.log(p / q)),
        "kl_div": sum(p * np.log(p / q)),
        "jensenshannon": math.sqrt(
            sum(p * np.log(2 * p / (p + q)) + q * np.log(2 * q / (p + q))) / 2
        ),
        "hellinger": math.sqrt(1 - sum(np.sqrt(p * q))),
        "total_variation": sum(abs(p - q)) / 2,
        "wasserstein": sum(cdf_diff * np.diff(points)) / x.std(),
        "energy": math.sqrt(
            sum(
                k * abs(np.subtract.outer(a, b)).mean()
                for k, a, b in [(2, x, y), (-1, x, x), (-1, y, y)]
            )
        ),
        "chisquare": ((observed - expected_counts) ** 2 / expected_counts).sum(),
        "g_test": 2 * (observed * np.log(observed / expected_counts)).sum(),
        "ks": cdf_diff.max(),
        "mannw": (np.sign(np.subtract.outer(y, x)) + 1).sum() / 2,
        "t_test": mean_diff
        / math.sqrt(
            (x.var() * len(x) + y.var() * len(y)) / (observed.sum() - 2) * size_factor
        ),
        "z": mean_diff / math.sqrt(np.concatenate([x, y]).var() * size_factor),
    }
    assert {
        method: actual["moved", method]["statistic"] for method in METHODS
    } == pytest.approx(expected)
    assert all(
        0 < actual["moved", test]["p_value"] < 0.001
        and actual["constant", test]["p_value"] == 1
        for test in TESTS
    )
    assert all(actual["constant", distance]["statistic"] == 0 for distance in DISTANCES)
    assert all(
        actual["lost", method]["statistic"] is actual["lost", method]["p_value"] is None
        for method in METHODS
    )
    assert all(
        row["drifted"] == (feature == "moved") for (feature, _), row in actual.items()
    )


def generate_normal_features(spark, mean, seed, n=3_000):
    features = [
        (randn(10 * seed + index) * 0.4 + mean).alias(name)
        for index, name in enumerate(FEATURES)
    ]
    key_cols = [
        col("id").cast("string").alias("session_id"),
        timestamp_seconds("id").alias("event_timestamp"),
    ]
    return spark.range(n, numPartitions=1).select(*key_cols, *features)


def test_drift_check_detects_mean_shift_and_writes_report_before_failing(
    spark, tmp_path
):
    ref_path = str(tmp_path / "reference")
    config = DriftCheckConfig(str(tmp_path / "report.json"), fail_on_drift=True)
    summary = check_session_drift(
        generate_normal_features(spark, 1, seed=1), "file", ref_path, config
    ).summary
    assert (summary["source"], summary["n_current"], summary["failed_checks"]) == (
        "file_time_split",
        600,
        [],
    )

    save_reference(generate_normal_features(spark, 1, seed=1), ref_path, max_rows=500)
    assert spark.read.parquet(ref_path).dtypes == [
        (name, "double") for name in FEATURES
    ]
    string_df = generate_normal_features(spark, 6, seed=2).select(
        *(col(name).cast("string") for name in FEATURES)
    )
    with pytest.raises(QualityGateError, match="9 of 9"):
        check_session_drift(string_df, "file", ref_path, config)
    report = files.read_json(spark, config.report_path)
    assert (report["source"], report["n_reference"], report["label"]) == (
        "file_vs_reference",
        500,
        LABEL,
    )
    assert (
        list(report["column_scores"]) == list(FEATURES)
        and report["n_failed_checks"] == 10
    )


def test_drift_check_rejects_invalid_input(spark, tmp_path):
    df = generate_normal_features(spark, 1, seed=1)
    config = DriftCheckConfig(str(tmp_path / "report.json"))
    with pytest.raises(InvalidInput, match="user_total_orders, checkout_started"):
        run_drift_check(
            df, df.drop("user_total_orders", "checkout_started"), "file", config
        )
    with pytest.raises(InvalidInput, match="both sides"):
        run_drift_check(df.limit(0), df, "file", config)
    with pytest.raises(InvalidInput, match="Unknown drift method"):
        run_drift_check(
            df, df, "file", DriftCheckConfig(config.report_path, method="guess")
        )
    with pytest.raises(MissingInputError, match="Drift reference"):
        check_file_drift(spark, str(tmp_path / "absent"), str(tmp_path), config)


def test_single_session_yields_no_bins_and_null_distances(spark):
    splits = split_by_time(generate_normal_features(spark, 1, seed=1, n=1))
    assert drift_bins(*splits).count() == 0
    assert_rows_equal(
        drift_distances(*splits), [(feature, 0, 1, None, None) for feature in FEATURES]
    )


def assert_near_quantile(values, estimate, quantile):
    values = sorted(values)
    first = bisect_left(values, estimate) + 1
    last = bisect_right(values, estimate)
    tolerance = 0.001 * len(values) + 1
    assert (
        first <= last
        and first - tolerance <= quantile * len(values) <= last + tolerance
    )


def test_feature_deciles_are_within_rank_tolerance(spark, awkward_data):
    values = defaultdict(list)
    for side, table in {"reference": DRIFT_BASELINE, "current": FEATURE_ROWS}.items():
        for row in collect_records(
            run_sql(awkward_data, f"SELECT {', '.join(FEATURES)} FROM {table}")
        ):
            for feature in (
                name
                for name in FEATURES
                if row[name] is not None and math.isfinite(row[name])
            ):
                values[side, feature].append(row[feature])
    deciles = collect_records(approx_feature_quantiles(spark, awkward_data))
    assert len(deciles) == 9 * len(values)
    for row in deciles:
        assert row["n_values"] == len(values[row["side"], row["feature"]])
        assert_near_quantile(
            values[row["side"], row["feature"]],
            row["quantile_value"],
            row["decile"] / 10,
        )


def test_latency_percentiles_are_within_rank_tolerance(spark, awkward_data):
    latencies = defaultdict(list)
    for call in collect_records(run_reference_sql(awkward_data, "calls")):
        latencies[
            call["ts"].replace(minute=0, second=0, microsecond=0), call["source"]
        ].append(call["latency_seconds"])
    for row in collect_records(approx_latency_percentiles(spark, awkward_data)):
        group_latencies = latencies.pop((row["hour_start"], row["source"]))
        assert row["n_calls"] == len(group_latencies)
        for percentile in (50, 95, 99):
            assert_near_quantile(
                group_latencies, row[f"p{percentile}"], percentile / 100
            )
    assert not latencies


@pytest.fixture
def many_events(spark):
    """Return events whose key cardinality far exceeds the sketch capacity.

    One session accounts for a third of the events, one product for 1% and another for 0.4%.
    """
    return spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'crawler', string(id)) AS session_id",
        "string(id % 50000) AS customer_id",
        "CASE WHEN id % 100 = 0 THEN 'common' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END AS product_id",
        "'' AS seller_id",
        "timestamp_seconds(id % 3600) AS event_timestamp",
    )


def test_detects_hot_keys_in_high_cardinality_data(many_events):
    actual = {
        (row["entity"], row["entity_key"], row["total_events"]): row["n_events"]
        for row in collect_records(traffic.hot_keys(many_events))
    }
    expected = {
        ("session", "crawler", 300_000): 100_000,
        ("product", "common", 300_000): 3_000,
    }
    assert actual == pytest.approx(expected, abs=300)
    assert traffic.hot_keys(many_events.filter("id < 0")).count() == 0


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(many_events):
    hourly_df = traffic.active_entities(
        many_events.withColumn("product_id", lit(""))
    ).drop("n_events")
    assert tuple(hourly_df.drop("hour_start").first()) == pytest.approx(
        (200_001, 50_000, 1), rel=0.03
    )
    dup_df = (
        many_events.unionByName(many_events.filter("id % 7 = 0"))
        .repartition(3)
        .withColumn("product_id", lit(""))
    )
    assert_tables_equal(traffic.active_entities(dup_df).drop("n_events"), hourly_df)


def test_dashboard_supports_refresh_interval_that_does_not_divide_window(spark):
    calls = [(1, at(seconds=10), "error", 1.0), (2, at(seconds=500), "ok", 1e300)]
    log_df = make_df(
        spark,
        SCHEMAS[REQUEST_LOG],
        [dict(zip(["call_id", "ts", "status", "latency_seconds"], c)) for c in calls],
    )
    metrics_df = service.dashboard(log_df, 200 * SECOND).select(
        "window_end", "error_ratio", "in_flight"
    )
    assert_rows_equal(
        metrics_df,
        [
            (at(seconds=200), 1.0, 1),
            (at(seconds=600), 0.0, 0),
            (at(seconds=800), 0.0, 0),
        ],
    )


def test_served_model_quality_gate_checks_only_latest_day(spark):
    calls = [
        (at(), 0.1, 1),
        (at(), 0.9, 0),
        (at(days=1), 0.9, 1),
        (at(days=1), 0.1, 0),
        (at(days=2), 0.5, 1),
    ]
    daily_df = served.daily_gate(
        make_df(spark, f"ts timestamp, probability double, {LABEL} int", calls)
    )
    served.require_latest_day_passed(daily_df.filter("n_calls = 2"))
    with pytest.raises(QualityGateError, match="2024-12-31: missing"):
        served.require_latest_day_passed(daily_df)
