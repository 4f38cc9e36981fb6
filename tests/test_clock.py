"""Tests for the streaming consumer's clock on synthetic events, using a Python running maximum as reference."""

from datetime import UTC
from itertools import accumulate

import pytest

from funnelcast.streaming import consumer
from tests.support import assert_rows_equal, at, make_df, settings

EVENT_SCHEMA = "log_offset long, received_at timestamp, session_id string"


def make_events_with_clock(spark, events, initial_clock=None):
    micros = (
        initial_clock and int(initial_clock.replace(tzinfo=UTC).timestamp()) * 10**6
    )
    return consumer.ConsumerStep(
        make_df(spark, EVENT_SCHEMA, events), 0, micros, "step", {}
    ).with_clock()


@pytest.mark.parametrize(
    "minutes", [[0, 1, 3, 3, 4], [0, 5, 3, 5, 4, 9, 1, 2, 8, 10, 0]]
)
def test_clock_is_monotonic_and_duplicate_events_are_preserved(spark, minutes):
    events = sorted(
        2
        * [
            (offset, at(minutes=minute), f"s{offset}")
            for offset, minute in enumerate(minutes)
        ]
    )
    _, *expected_clocks = accumulate(
        (received_at for _, received_at, _ in events), max, initial=at(minutes=2)
    )
    with settings(spark, autoBroadcastJoinThreshold=-1):
        actual = make_events_with_clock(spark, events[::-1], at(minutes=2))
    assert_rows_equal(
        actual, [(*event, clock) for event, clock in zip(events, expected_clocks)]
    )


def test_in_order_events_are_not_checkpointed(spark, monkeypatch):
    def checkpoint_spy(df, original=consumer.checkpoint):
        checkpointed_dfs.append(original(df))
        return checkpointed_dfs[-1]

    checkpointed_dfs = []
    events = [(offset, at(minutes=offset), "s") for offset in range(5)]
    monkeypatch.setattr(consumer, "checkpoint", checkpoint_spy)
    assert_rows_equal(
        make_events_with_clock(spark, events), [(*event, event[1]) for event in events]
    )
    assert sum(df.count() for df in checkpointed_dfs) == 0
