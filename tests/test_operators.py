"""Test the generic operators against brute-force results on data with key skew, ties and nulls."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from funnelcast.errors import InvalidInput
from funnelcast.operators import expand, ranks, sampling
from funnelcast.operators import running as R
from funnelcast.operators.asof import asof_join, sum_prior_values
from funnelcast.operators.trailing import trailing_totals
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    at,
    make_df,
    collect_records,
)

SCHEMA = "id int, key string, time timestamp, value int"


def generate_random_rows(n, seed):
    choice = random.Random(seed).choice
    keys = ["hot"] * 8 + [None] * 4 + ["", "a", "b", "c"]
    return [
        (
            id_,
            choice(keys),
            at(hours=choice([0] * 8 + list(range(16)))),
            choice([None, -3, 1, 8]),
        )
        for id_ in range(n)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("n", [0, 1, 700])
def test_running_aggregates(spark, keys, n):
    rows = generate_random_rows(n, seed=n)
    result_df = R.running(
        make_df(spark, SCHEMA, rows),
        keys,
        ["time", "id"],
        number=R.count(),
        earlier=R.total("value", inclusive=False),
        low=R.minimum("value"),
        high=R.largest("value"),
        first=R.first("value"),
        previous=R.previous("value"),
    )
    expected, history_by_key = [], {}
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        history = history_by_key.setdefault(row[1] if keys else "all", [])
        prior = [value for value in history if value is not None]
        history.append(row[3])
        frame = [value for value in history if value is not None] or [None]
        expected.append(
            (
                *row,
                len(history),
                sum(prior),
                min(frame),
                max(frame),
                frame[0],
                (prior or [None])[-1],
            )
        )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    ("strict", "forward", "hours"),
    [(False, False, 2), (True, False, None), (False, True, 1)],
)
def test_asof_join(spark, strict, forward, hours):
    left = generate_random_rows(300, seed=1) + [(-1, "hot", None, 0)]
    right = generate_random_rows(120, seed=2)
    tolerance = hours and timedelta(hours=hours)
    joined_df = asof_join(
        make_df(spark, SCHEMA, left),
        make_df(spark, SCHEMA, right),
        ["key"],
        "time",
        "time",
        prefer=["id"],
        strict=strict,
        forward=forward,
        within=tolerance,
    )

    def find_match(key, time):
        if key is None or time is None:
            return None, None
        candidates = [
            ((t - time) * (1 if forward else -1), id_, t, value)
            for id_, k, t, value in right
            if k == key
        ]
        matches = [
            row
            for row in candidates
            if timedelta(microseconds=strict) <= row[0] <= (tolerance or timedelta.max)
        ]
        return min(matches)[2:] if matches else (None, None)

    assert_rows_equal(
        joined_df.select("id", "match.time", "match.value"),
        [(row[0], *find_match(*row[1:3])) for row in left],
    )


def test_sum_prior_values_excludes_equal_timestamps(spark):
    left = generate_random_rows(200, seed=3)
    right = generate_random_rows(300, seed=4)
    result_df = sum_prior_values(
        make_df(spark, SCHEMA, left),
        make_df(spark, SCHEMA, right),
        ["key"],
        "time",
        "time",
        total=col("value"),
    )
    expected = [
        (
            id_,
            sum(
                v or 0
                for _, k, t, v in right
                if k is not None and k == key and t < time
            ),
        )
        for id_, key, time, _ in left
    ]
    assert_rows_equal(result_df.select("id", "total"), expected)


def test_trailing_totals_include_window_start_and_earlier_ties(spark):
    rows = generate_random_rows(500, seed=5)
    window = timedelta(hours=3)
    result_df = trailing_totals(
        make_df(spark, SCHEMA, rows),
        ["key"],
        "time",
        "id",
        window,
        n=lit(1),
        total=col("value"),
    )
    expected = []
    for id_, key, time, _ in rows:
        window_values = [
            v or 0
            for i, k, t, v in rows
            if k is not None and k == key and (time - window, -1) < (t, i) < (time, id_)
        ]
        expected.append((id_, len(window_values), sum(window_values)))
    assert_rows_equal(result_df.select("id", "n", "total"), expected)


@pytest.mark.parametrize(
    ("n", "fraction", "n_head"),
    [(2, 0.2, 1), (180, 0.25, 135), (10, 0.9, 1), (999, 0.2, 799)],
)
def test_tail_boundary_splits_exactly_with_tied_timestamps(spark, n, fraction, n_head):
    rows = generate_random_rows(n, seed=n)
    df = make_df(spark, SCHEMA, rows)
    head_ids = {
        row[0] for row in sorted(rows, key=lambda row: (row[2], row[0]))[:n_head]
    }
    split_df = df.select(
        "id", *ranks.find_tail_boundary(df, ["time", "id"], fraction)
    ).toDF("id", "head", "tail")
    assert_rows_equal(
        split_df, [(id_, id_ in head_ids, id_ not in head_ids) for id_ in range(n)]
    )


@pytest.mark.parametrize("n_head", [2, 7])
def test_nulls_rank_first(spark, n_head):
    df = make_df(
        spark,
        "id int, value int",
        [(id_, id_ if id_ > 3 else None) for id_ in range(10)],
    )
    split_df = df.select(
        "id", *ranks.find_boundary_after(df, ["value", "id"], n_head)
    ).toDF("id", "head", "tail")
    assert_rows_equal(
        split_df, [(id_, id_ < n_head, id_ >= n_head) for id_ in range(10)]
    )


@pytest.mark.parametrize(("n", "fraction"), [(0, 0.2), (1, 0.2), (5, 0.0)])
def test_tail_boundary_rejects_empty_split(spark, n, fraction):
    with pytest.raises(InvalidInput, match="one side empty"):
        ranks.find_tail_boundary(spark.range(n), ["id"], fraction)


@pytest.mark.parametrize("n", [3, ranks.TOP_K_ROWS + 1, 50_000])
def test_get_last_n_rows(spark, n):
    tail_df = ranks.get_last_n_rows(spark.range(30_000), ["id"], n)
    assert tuple(tail_df.agg(F.count("*"), F.min("id")).first()) == (
        min(n, 30_000),
        max(30_000 - n, 0),
    )


def test_sample_is_exact_uniform_and_deterministic(spark):
    df = spark.range(60_000)
    sample_df = sampling.sample_exactly(df, "id", 20_000, seed=1)
    ids = [row["id"] for row in collect_records(sample_df)]
    assert len(set(ids)) == len(ids) == 20_000
    assert all(
        abs(count - 2_000) < 6 * math.sqrt(2_000)
        for count in Counter(id_ // 6_000 for id_ in ids).values()
    )
    assert_tables_equal(
        sampling.sample_exactly(df.repartition(3), "id", 20_000, seed=1), sample_df
    )


def test_systematic_resample_is_exact_weighted_and_deterministic(spark):
    df = spark.range(3_001).withColumn("weight", 1 / (1.0 + col("id") % 4) ** 3)
    resampled_df = sampling.systematic_resample(df, "id", "weight", 1.5, seed=3)
    pdf = resampled_df.toPandas()
    draw_indices = [
        first + copy
        for first, copies in zip(pdf.first_draw, pdf.copies)
        for copy in range(copies)
    ]
    assert sorted(draw_indices) == list(range(round(3_001 * 1.5)))
    for _, group in pdf.groupby("weight"):
        assert group.copies.sum() == pytest.approx(
            group.expected_copies.sum(), abs=3 * math.sqrt(len(group))
        )
    assert_tables_equal(
        sampling.systematic_resample(df.repartition(5), "id", "weight", 1.5, seed=3),
        resampled_df,
    )


def test_repeat_rows_assigns_index_to_each_copy(spark):
    counts = [-1, 0, 1, expand.CHUNK_ROWS, expand.CHUNK_ROWS + 1, 3 * expand.CHUNK_ROWS]
    repeated_df = expand.repeat_rows(
        make_df(spark, "n int", [(n,) for n in counts]), "n", "copy"
    )
    summary_df = repeated_df.groupBy("n").agg(
        F.count("*"), count_distinct("copy"), F.max("copy")
    )
    assert_rows_equal(summary_df, [(n, n, n, n - 1) for n in counts if n > 0])
