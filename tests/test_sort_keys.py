"""Test that large sorts use a hash as the leading sort key.

Spark's fast prefix comparison covers only the first eight bytes of a string.
"""

import re

import pytest

from funnelcast.operators.lookup import lookup_join
from funnelcast.operators.ranks import last_per_key
from funnelcast.plans.feature_views import SESSION_VIEW
from funnelcast.plans.retrieval import point_in_time_join
from tests.support import assert_rows_equal, at, make_df, get_query_plan, settings


@pytest.fixture
def visits(spark):
    return make_df(
        spark,
        "key string, n int",
        [("session-1", 1), ("session-1", 2), ("session-2", 3), (None, 4)],
    )


def sorts_by_hash(df):
    leading_keys = re.findall(
        r"\) Sort\nInput.*\nArguments: \[(\w+)", get_query_plan(df)
    )
    return bool(leading_keys) and all(
        re.fullmatch("xxhash64|_hash|_groupingexpression", name)
        for name in leading_keys
    )


def test_last_per_key_sorts_by_hash(visits):
    latest_df = last_per_key(visits, ["key"], ["n"])
    assert sorts_by_hash(latest_df)
    assert_rows_equal(latest_df, [("session-1", 2), ("session-2", 3), (None, 4)])


def test_non_broadcast_lookup_join_sorts_by_hash(spark, visits):
    lookup_df = make_df(spark, "key string, found int", [("session-1", 7), (None, 8)])
    with settings(spark, autoBroadcastJoinThreshold=-1):
        joined_df = lookup_join(visits, lookup_df, "key")
        assert sorts_by_hash(joined_df)
        assert_rows_equal(
            joined_df.select("n", "found"), [(1, 7), (2, 7), (3, None), (4, None)]
        )


def test_point_in_time_join_sorts_by_hash(spark):
    spine_df = make_df(
        spark,
        "session_id string, time timestamp",
        [("session-1", at()), ("session-2", at())],
    )
    snapshot = {
        "session_id": "session-1",
        "event_timestamp": at(),
        "session_page_views": 3,
    }
    marts = {SESSION_VIEW.mart: make_df(spark, SESSION_VIEW.schema, [snapshot])}
    with settings(spark, autoBroadcastJoinThreshold=-1):
        features_df = point_in_time_join(
            spine_df, "session_id", "time", marts, [SESSION_VIEW]
        )
        assert sorts_by_hash(features_df)
        assert_rows_equal(
            features_df.select("session_id", "session_page_views"),
            [("session-1", 3), ("session-2", None)],
        )
