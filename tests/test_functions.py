import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from funnelcast.functions import divergences, draws, significance, times, values
from funnelcast.functions.histograms import Buckets
from tests.support import make_df, collect_records, settings


def evaluate(spark, data_type, inputs, expression):
    df = make_df(spark, f"n int, x {data_type}", enumerate(inputs))
    return [
        row["y"]
        for row in sorted(
            collect_records(df.select("n", expression.alias("y"))),
            key=lambda row: row["n"],
        )
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_export_timestamp_requires_exact_format(spark, ansi):
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023-02-29 00:00:00",
                "0000-01-01 00:00:00",
                "2024-01-01 23:59:60",
                "2024-01-01",
            ]
        ),
        **dict.fromkeys(
            [
                " 2024-01-01 00:00:00",
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:00\n",
                "",
                None,
            ]
        ),
    }
    with settings(spark, ansi__enabled=ansi):
        assert evaluate(
            spark, "string", cases, times.parse_export_timestamp("x")
        ) == list(cases.values())


def test_parse_iso_timestamp_requires_timezone(spark):
    cases = {
        "2024-01-01T10:00:00Z": datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00.5-03:30": datetime(2024, 1, 1, 13, 30, 0, 500_000),
        "2024-01-01T10:00:00.000001+23:59": datetime(2023, 12, 31, 10, 1, 0, 1),
        "2024-01-01T10:00:00-00:30": datetime(2024, 1, 1, 10, 30),
        **dict.fromkeys(
            [
                "2024-01-01T10:00:00",
                "2024-01-01T10:00:00z",
                "2024-01-01T10:00:00+0100",
                "Z",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-01T10:00:00.1234567Z",
                "2024-04-31T10:00:00Z",
                "2024-01-01T10:00:00+24:00",
            ]
        ),
    }
    assert evaluate(
        spark, "string", cases, times.parse_iso_timestamp(col("x"))
    ) == list(cases.values())


def test_timestamp_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
        datetime(800, 1, 1, 0, 0, 1, 50),
    ]
    assert evaluate(
        spark, "timestamp", timestamps, times.format_iso_timestamp(col("x"))
    ) == [f"{ts.isoformat()}+00:00" for ts in timestamps]
    assert evaluate(spark, "timestamp", timestamps, times.utc_month("x")) == [
        ts.date().replace(day=1) for ts in timestamps
    ]
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert (
        evaluate(
            spark, "timestamp", timestamps, times.truncate_to_period("x", times.HOUR)
        )
        == expected_hours
    )


def test_parse_double_accepts_only_finite_decimal_literals(spark):
    cases = {"1": 1.0, "-.5": -0.5, "+2.E2": 200.0, "1e-999": 0.0}
    cases |= dict.fromkeys(
        [
            "",
            ".",
            "1e",
            " 1",
            "1\n",
            "1d",
            "0x1p3",
            "nan",
            "Infinity",
            "1e999",
            "3,5",
            "٣",
        ]
    )
    assert evaluate(spark, "string", cases, values.parse_double(col("x"))) == list(
        cases.values()
    )


def test_clamp_preserves_null(spark):
    assert evaluate(
        spark, "double", [-1.0, 0.5, 2.0, None], values.clamp(col("x"), 0.0, 1.0)
    ) == [0.0, 0.5, 1.0, None]


def test_random_samples_match_expected_distributions(spark):
    n = 40_000
    uniform_df = spark.range(n).withColumns(
        {"a": draws.uniform(7, "a", "id"), "b": draws.uniform(7, "b", "id")}
    )
    samples_pdf = uniform_df.select(
        "a",
        "b",
        draws.poisson("a", 6).alias("count"),
        draws.exponential("a", 4.0).alias("wait"),
        draws.uniform_int(col("b"), 1, 71).alias("hours"),
    ).toPandas()
    tolerance = 6 / math.sqrt(n)
    assert abs(samples_pdf["a"].corr(samples_pdf["b"])) < tolerance
    assert samples_pdf["count"].mean() == pytest.approx(6, abs=tolerance * math.sqrt(6))
    assert samples_pdf["count"].var() == pytest.approx(6, rel=0.05)
    assert samples_pdf["wait"].mean() == pytest.approx(4, abs=tolerance * 4)
    hour_counts = Counter(samples_pdf["hours"])
    assert sorted(hour_counts) == list(range(1, 72))
    assert all(
        abs(count - n / 71) < 6 * math.sqrt(n / 71) for count in hour_counts.values()
    )


def test_bucket_quantiles_interpolate_and_clamp_to_last_bound(spark):
    buckets = Buckets((1.0, 2.0, 4.0))
    counts_df = make_df(spark, "x double", [(0.5,), (1.0,), (3.0,), (9.0,)]).agg(
        *buckets.counts(col("x"))
    )
    quantiles_df = counts_df.select(
        *(buckets.quantile(q, lit(4)) for q in (0.25, 0.5, 0.625, 0.99))
    )
    assert tuple(quantiles_df.first()) == (0.5, 1.0, 3.0, 4.0)


def test_smoothing_keeps_empty_bins_below_nonempty_bins(spark):
    typical, skewed = evaluate(
        spark,
        "array<long>",
        [[1, 0, 3], [1, 0, 9_999]],
        divergences.smoothed_proportions(col("x")),
    )
    assert typical == [0.25, 0.0001, 0.75]
    assert skewed == pytest.approx([1e-4, 1e-10, 0.9999], rel=1e-12)


def test_p_values_match_statistical_tables(spark):
    p_values_df = spark.range(1).select(
        significance.normal_p(lit(-1.959964)),
        significance.student_t_p_value(lit(2.228139), lit(10)),
        significance.chi_square_p_value(lit(11.070498), lit(5)),
        significance.kolmogorov_p_value(lit(1.358099)),
    )
    assert list(p_values_df.first()) == pytest.approx([0.05] * 4, abs=1e-6)
