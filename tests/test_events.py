"""Test event decoding, funnel state and replay against plain Python, using synthetic valid and malformed payloads."""

import json
import random
from collections import defaultdict
from datetime import UTC, timedelta

import pytest

from funnelcast.errors import InvalidInput, MissingInputError
from funnelcast.jobs.replay import publish_session
from funnelcast.jobs.reports import quarantine_rejects
from funnelcast.plans import cart, events, funnel
from funnelcast.queries import events as queries
from funnelcast.schemas import (
    IDS,
    IN_SESSION_FEATURES,
    LABEL,
    MESSAGES,
    PARENT_IDS,
    SCHEMAS,
    SESSIONS,
)
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.tables import table_path
from funnelcast.sources.topics import FolderTopic
from tests.carts import cancelling_session
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    make_message,
    get_query_plan,
    collect_records,
    settings,
    run_reference_sql,
    write_table,
)


def make_payload(**fields):
    return make_message(0, "s", "page_view", at(), **fields)["payload"]


def parse(spark, payloads):
    messages_df = make_df(
        spark,
        SCHEMAS[MESSAGES],
        [(offset, at(), None, payload) for offset, payload in enumerate(payloads)],
    )
    return collect_records(events.parse_messages(messages_df).orderBy("log_offset"))


def test_reject_reason_is_first_failed_validation(spark):
    valid = make_payload()
    cases = {
        None: [
            valid,
            f"\t{valid}\r\n",
            make_payload(price=""),
            make_payload(extra={"a": [1, {}]}),
            make_payload(_corrupt="x", _seal=1),
        ],
        "bad_json": [
            None,
            "",
            "null",
            "7",
            f"[{valid}]",
            valid[:-1],
            valid + "}",
            valid + valid,
            valid.replace('"', "'"),
            make_payload(price=float("nan")),
        ],
        "missing_field": [
            "{}",
            "{ }",
            make_payload(session_id=None, event_ts="x"),
            valid.replace("product_id", "Product_id"),
        ],
        "naive_time": [make_payload(event_ts="2024-01-01T10:00:00.25", price="x")],
        "bad_time": [
            make_payload(event_ts="2024-02-30T10:00:00"),
            make_payload(event_ts=1700000000),
        ],
        "bad_price": [
            make_payload(price=" 1", event_type="x"),
            make_payload(price=True),
            valid[:-1] + ', "price": 1e999}',
        ],
        "unknown_type": [
            make_payload(event_type="Purchase"),
            make_payload(event_type=""),
        ],
    }
    parsed = parse(
        spark, [payload for payloads in cases.values() for payload in payloads]
    )
    assert [(row["payload"], row["reason"]) for row in parsed] == [
        (payload, reason) for reason in cases for payload in cases[reason]
    ]


def test_fields_are_read_as_json_text_and_duplicate_keys_keep_last_value(spark):
    (row,) = parse(
        spark,
        [
            make_payload(session_id=12, customer_id=True, price=1)[:-1]
            + ', "price": "-2e1"}'
        ],
    )
    assert [row[name] for name in (*IDS, "price", "reason")] == [
        "12",
        "true",
        "p1",
        "",
        -20.0,
        None,
    ]


def test_json_validation_matches_python_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    payloads = []
    for _ in range(4_000):
        chars = list(make_payload(price=1.5, extra={"list": [1, "\\", None]}))
        for _ in range(rng.randint(1, 3)):
            index = rng.choice(
                [0, len(chars), rng.randrange(len(chars)), rng.randrange(len(chars))]
            )
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*'{}[]",:\\ \t0e-', "", "}{"]
            )
        payloads.append("".join(chars))

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    assert [
        row["payload"]
        for row in parse(spark, payloads)
        if (row["reason"] != "bad_json") != is_json_object(row["payload"])
    ] == []


def test_strict_quarantine_reports_first_rejected_offset(spark, tmp_path):
    log_path = write_table(
        tmp_path,
        MESSAGES,
        [
            make_message(9, "s", "wave", at()),
            make_message(4, "s", "purchase", at(), price="x"),
        ],
    )
    with pytest.raises(InvalidInput, match="offset 4 .* bad_price"):
        quarantine_rejects(spark, log_path, str(tmp_path / "rejects"), strict=True)


def build_funnel_history(spark, messages, order_by):
    decoded_df = checkpoint(
        events.decode_events(make_df(spark, SCHEMAS[MESSAGES], messages))
    )
    return funnel.funnel_history(decoded_df, order_by).select(
        "log_offset", "product_id", *IN_SESSION_FEATURES
    )


def test_funnel_history_for_simple_session(spark):
    steps = [
        ("page_view", 0, 0),
        ("page_view", 2, 0),
        ("add_to_cart", 3, 49.9),
        ("checkout_start", 4, 49.9),
    ]
    messages = [
        make_message(offset, "s", event_type, at(minutes=minute), price=price)
        for offset, (event_type, minute, price) in enumerate(steps)
    ]
    assert_rows_equal(
        build_funnel_history(spark, messages, funnel.ARRIVAL_ORDER),
        [
            (0, "p1", 1, 0.0, 0.0, 0),
            (1, "p1", 2, 0.0, 2.0, 0),
            (2, "p1", 2, 49.9, 1.0, 0),
            (3, "p1", 2, 49.9, 1.0, 1),
        ],
    )


@pytest.mark.parametrize(
    ("prices", "view_share", "n_events"),
    [
        pytest.param([-8, -2.5, 0, 1, 9.5], 0.2, 12_000, id="mixed prices"),
        pytest.param([-3, -1, 0.5], 0.2, 12_000, id="falling cart"),
        pytest.param(
            [-0.3, 0.1, 0.2], 0.2, 1_000, id="sums that round to either side of zero"
        ),
        pytest.param([-1, 0, 4], 0.995, 3_000, id="pieces without cart events"),
        pytest.param([5], 1.0, 3_000, id="views only"),
    ],
)
def test_chunked_long_sessions_match_sequential_fold(
    spark, prices, view_share, n_events
):
    rng = random.Random(2)
    messages, expected, states = [], [], {}
    for offset in range(n_events):
        session_id = rng.choice(["crawler", "crawler", "bot", f"s{rng.randrange(150)}"])
        event_type = (
            "page_view"
            if rng.random() < view_share
            else rng.choice(events.EVENT_TYPES[1:])
        )
        event_ts = at(seconds=offset + rng.randint(-5, 5))
        price = rng.choice(prices)
        messages.append(
            make_message(
                offset,
                session_id,
                event_type,
                event_ts,
                price=price,
                product_id=f"p{offset}",
            )
        )

        product_id, views, cart_value, checkout_started, previous_ts = states.get(
            session_id, (f"p{offset}", 0, 0.0, 0, event_ts)
        )
        views = {"page_view": views + 1, "add_to_cart": views or 1}.get(
            event_type, views
        )
        cart_value = {"page_view": cart_value, "add_to_cart": cart_value + price}.get(
            event_type, cart_value if cart_value > 0 else float(price)
        )
        checkout_started |= event_type in ("checkout_start", "purchase")
        states[session_id] = product_id, views, cart_value, checkout_started, event_ts
        expected.append(
            (
                offset,
                product_id,
                views,
                cart_value,
                max((event_ts - previous_ts) / timedelta(minutes=1), 0.0),
                checkout_started,
            )
        )
    rng.shuffle(messages)
    assert_rows_equal(
        build_funnel_history(spark, messages, funnel.ARRIVAL_ORDER), expected
    )


@pytest.mark.parametrize("partitions", [3, 8])
def test_cart_values_with_offsetting_prices_match_sequential_fold(spark, partitions):
    messages, expected_values = cancelling_session()
    with settings(spark, shuffle__partitions=partitions):
        history_df = build_funnel_history(
            spark, messages, funnel.EVENT_TIME_ORDER
        ).orderBy("log_offset")
        assert [
            row["session_cart_value"] for row in collect_records(history_df)
        ] == expected_values
        final_states_df = funnel.final_states(
            checkpoint(
                events.decode_events(make_df(spark, SCHEMAS[MESSAGES], messages))
            )
        )
        assert (
            collect_records(final_states_df)[0]["session_cart_value"]
            == expected_values[-1]
        )


def test_folds_only_cart_events_in_sessions_with_negative_price(spark):
    steps = [("plain", 1, cart.ADD, 5.0), ("plain", 2, cart.KEEP, -1.0)]
    steps += [
        ("refund", 1, cart.ADD, -5.0),
        ("refund", 2, cart.KEEP, 0.0),
        ("refund", 3, cart.CHECK_OUT, 2.0),
    ]
    cart_values_df = cart.fold_cart_values(
        make_df(spark, "key string, at int, _action int, price double", steps),
        "key",
        ["at"],
    )
    assert_rows_equal(cart_values_df, [("refund", 1, -5.0), ("refund", 3, 2.0)])


def test_numeric_ids_preserve_original_text(spark):
    numeric_ids = [
        "17",
        "1.50",
        "1e2",
        "-0",
        "-2.5E+3",
        "12345678901234567890.1",
        "12345678901234567890.2",
    ]
    payloads = [
        make_payload(session_id="?", note='"session_id": 1.0').replace('"?"', raw_id)
        for raw_id in (*numeric_ids, "1.", "01.5")
    ]
    actual = {
        row["payload"]: row["reason"] or row["session_id"]
        for row in parse(spark, payloads)
    }
    assert [actual[payload] for payload in payloads] == [
        *numeric_ids,
        "bad_json",
        "bad_json",
    ]


def events_by_session(events_df):
    session_events = defaultdict(list)
    for row in sorted(collect_records(events_df), key=lambda row: row["event_no"]):
        assert row.pop("event_no") == len(session_events[row["session_id"]])
        assert json.loads(row.pop("payload")) == row
        session_events[row["session_id"]].append(row)
    return session_events


def expected_events(snapshot):
    price = snapshot["session_cart_value"] or 0.0
    counts = (
        max(snapshot["session_page_views"], 1),
        price > 0,
        snapshot["checkout_started"],
        snapshot[LABEL],
    )
    event_types = [
        event_type
        for event_type, count in zip(events.EVENT_TYPES, counts)
        for _ in range(count)
    ]
    start_ts = snapshot["session_ts"].replace(tzinfo=UTC)
    ids = {name: snapshot[name] for name in IDS}
    return [
        {
            **ids,
            "price": price,
            "event_type": event_type,
            "event_ts": (start_ts + timedelta(seconds=i)).isoformat(),
        }
        for i, event_type in enumerate(event_types)
    ]


def test_replay_generates_expected_events_for_each_session(spark, awkward_data):
    snapshots = collect_records(run_reference_sql(awkward_data, "last_snapshots"))
    replayed = events_by_session(queries.replay_sessions(spark, awkward_data))
    assert replayed == {
        snapshot["session_id"]: expected_events(snapshot) for snapshot in snapshots
    }

    latest_snapshot = max(
        snapshots,
        key=lambda snapshot: (snapshot["session_ts"], snapshot["session_id"].encode()),
    )
    assert events_by_session(queries.publish_one_session(spark, awkward_data)) == {
        latest_snapshot["session_id"]: expected_events(latest_snapshot)
    }


def test_publish_session_matches_exact_id(spark, awkward_data, tmp_path):
    sessions_path = table_path(awkward_data, SESSIONS)
    topic = FolderTopic(str(tmp_path / "topic"))
    with pytest.raises(MissingInputError, match="Hot"):
        publish_session(spark, sessions_path, topic, "Hot")
    with pytest.raises(MissingInputError, match="absent"):
        publish_session(spark, str(tmp_path / "absent"), topic)

    published = publish_session(
        spark, sessions_path, topic, "hot", str(tmp_path / "requests")
    )
    (snapshot,) = (
        row
        for row in collect_records(run_reference_sql(awkward_data, "last_snapshots"))
        if row["session_id"] == "hot"
    )
    messages = collect_records(
        topic.read(spark).filter("session_key = 'hot'").orderBy("log_offset")
    )
    assert [json.loads(row["payload"]) for row in messages] == expected_events(snapshot)
    assert published.n_events == len(messages)
    request_df = spark.read.parquet(str(tmp_path / "requests")).select(
        *PARENT_IDS, "features"
    )
    assert_rows_equal(request_df, [(*(snapshot[name] for name in PARENT_IDS), None)])


def test_trims_only_payloads_without_trailing_brace(spark):
    rows = [make_message(offset, "s", events.PAGE_VIEW, at()) for offset in range(4)]
    for row, suffix in zip(rows, ["", " \t\r\n", " }", "x "]):
        row["payload"] += suffix
    parsed_df = events.parse_messages(
        checkpoint(make_df(spark, SCHEMAS[MESSAGES], rows))
    )
    assert "WHEN EndsWith(payload" in get_query_plan(parsed_df)
    assert_rows_equal(
        parsed_df.select("log_offset", "reason"),
        [(0, None), (1, None), (2, "bad_json"), (3, "bad_json")],
    )
