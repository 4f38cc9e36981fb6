"""Test point-in-time retrieval from a feature view that shares the spine's join key, using synthetic snapshots."""

import re
from dataclasses import replace

import pytest

from funnelcast.plans.feature_views import SESSION_VIEW
from funnelcast.plans.retrieval import point_in_time_join
from tests.support import assert_rows_equal, at, make_df, get_query_plan, settings

COLUMNS = ("session_id", "event_timestamp", "session_page_views", "session_cart_value")
SNAPSHOTS = [
    ("a", at(hours=-2), 9, 5.0),
    ("a", at(hours=-1), 3, None),
    ("a", at(hours=1), 7, 1.0),
    ("b", at(hours=-7), 1, 1.0),
]


def retrieve_features(spark, view, snapshots):
    spine_df = make_df(
        spark, "session_id string, time timestamp", [("a", at()), ("b", at())]
    )
    marts = {
        view.mart: make_df(
            spark, view.schema, [dict(zip(COLUMNS, row)) for row in snapshots]
        )
    }
    return point_in_time_join(spine_df, "session_id", "time", marts, [view]).select(
        "session_id", *COLUMNS[2:]
    )


@pytest.mark.parametrize(
    ("tie_break", "tied"),
    [(None, SNAPSHOTS[1]), ("session_page_views", ("a", at(hours=-1), 4, 2.0))],
)
def test_all_features_come_from_latest_unexpired_snapshot(spark, tie_break, tied):
    features_df = retrieve_features(
        spark, replace(SESSION_VIEW, tie_break=tie_break), [tied, *SNAPSHOTS, tied]
    )
    assert_rows_equal(features_df, [("a", 3, None), ("b", None, None)])


def test_snapshot_selection_adds_no_shuffle_or_sort_beyond_joins(spark):
    with settings(spark, autoBroadcastJoinThreshold=-1):
        plan = get_query_plan(retrieve_features(spark, SESSION_VIEW, SNAPSHOTS))
    assert len(re.findall(r"\d\) Exchange", plan)) == 4
    assert "SortAggregate" not in plan
