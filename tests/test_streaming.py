"""Streaming jobs must match their batch reference queries across micro-batches, crashes and restarts."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from funnelcast.errors import InvalidInput, MissingInputError
from funnelcast.functions.times import HOUR
from funnelcast.model.boosting import fit
from funnelcast.plans.feature_views import PARENT_VIEWS, SESSION_VIEW
from funnelcast.schemas import (
    DRIFT_BASELINE,
    FEATURE_ROWS,
    IDS,
    LABEL,
    MESSAGES,
    REQUEST_LOG,
    SCHEMAS,
    SCORE_REQUESTS,
    STORE_REPLIES,
)
from funnelcast.sources.tables import stream_parquet, table_path
from funnelcast.sources.versioned import VersionedTable
from funnelcast.streaming import expiry, outcomes, progress, sessions, visits, windows
from funnelcast.streaming.consumer import ConsumerConfig, read_appended
from funnelcast.streaming.requests import serve_requests
from funnelcast.streaming.runner import StreamConfig, run_stream
from tests.carts import cancelling_session, refunded_session
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    at,
    crashing,
    make_df,
    make_message,
    get_query_plan,
    recorded_work,
    collect_records,
    settings,
    run_reference_sql,
)


def make_stream(spark, base_dir, table_name, batches):
    """Create a file stream that reads each Arrow table as one micro-batch, in the given order."""
    (base_dir / table_name).mkdir()
    for index, batch in enumerate(batches):
        path = base_dir / table_name / f"{index}.parquet"
        pq.write_table(batch, path)
        os.utime(path, (path.stat().st_atime, path.stat().st_mtime - 100 + index))
    return stream_parquet(
        spark, str(base_dir / table_name), SCHEMAS[table_name], files_per_batch=1
    )


@pytest.fixture
def in_three_batches(spark, awkward_data, tmp_path):
    def stream_table(name, sort_key=None):
        table = pq.read_table(table_path(awkward_data, name))
        table, size = (
            table.sort_by(sort_key) if sort_key else table
        ), table.num_rows // 3 + 1
        return make_stream(
            spark,
            tmp_path,
            name,
            [table.slice(index * size, size) for index in range(3)],
        )

    return stream_table


@pytest.fixture
def run(tmp_path):
    return ConsumerConfig(str(tmp_path / "checkpoint"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def crash_before_second_write(table_name):
    return crashing(
        VersionedTable,
        "upsert",
        lambda table, *_: Path(table.path).name == table_name and table.exists(),
    )


def crash_after_second_write(table_name):
    original_upsert = VersionedTable.upsert

    def upsert_before_crash(table, *args):
        if is_second_write := Path(table.path).name == table_name and table.exists():
            original_upsert(table, *args)
        return is_second_write

    return crashing(VersionedTable, "upsert", upsert_before_crash)


def save_small_model(spark, workspace):
    train_df = make_df(
        spark,
        SCHEMAS[FEATURE_ROWS],
        [{"session_id": str(label), LABEL: label} for label in (0, 1)],
    )
    fit(train_df).model.save(spark, workspace.model_folder)


@pytest.mark.parametrize(
    ("session", "n_batches", "partitions"),
    [(cancelling_session, 1, 8), (cancelling_session, 3, 3), (refunded_session, 3, 8)],
)
def test_cart_values_match_sequential_reference(
    spark, tmp_path, run, output, session, n_batches, partitions
):
    messages, expected_cart_values = session()
    size = len(messages) // n_batches + 1
    batches = [
        make_arrow_table(SCHEMAS[MESSAGES], messages[n * size : (n + 1) * size])
        for n in range(n_batches)
    ]
    with settings(spark, shuffle__partitions=partitions):
        sessions.track_sessions(
            make_stream(spark, tmp_path, MESSAGES, batches),
            run,
            None,
            {output: sessions.change_log},
        )
    updates = collect_records(
        read_appended(spark, output, sessions.SESSION_UPDATE_SCHEMA).orderBy(
            "log_offset"
        )
    )
    assert [row["session_cart_value"] for row in updates] == expected_cart_values


def test_unordered_backlog_is_committed_in_bounded_steps(spark, tmp_path, output):
    event_types = ["page_view"] * 10 + ["wave"] * 12 + ["page_view"] * 18
    backlog = make_arrow_table(
        SCHEMAS[MESSAGES],
        [
            make_message(n, "s", event_type, at())
            for n, event_type in enumerate(event_types)
        ][::-1],
    )
    config = ConsumerConfig(str(tmp_path / "checkpoint"), step_messages=10)
    args = (
        make_stream(spark, tmp_path, MESSAGES, [backlog]),
        config,
        None,
        {output: sessions.change_log},
    )
    with crash_before_second_write("sessions"):
        sessions.track_sessions(*args)
    assert VersionedTable(spark, config.path("sessions")).notes["n_events"] == 10

    assert sessions.track_sessions(*args) == sessions.ConsumerReport(28, 1)
    page_views_df = read_appended(spark, output, sessions.SESSION_UPDATE_SCHEMA).select(
        "session_page_views", "log_offset"
    )
    assert_rows_equal(page_views_df, enumerate([*range(10), *range(22, 40)], 1))
    assert_rows_equal(
        spark.read.parquet(config.quarantine_path).select("log_offset"),
        [(n,) for n in range(10, 22)],
    )


def test_out_of_order_offset_within_session_raises(spark, tmp_path, run):
    arrivals = [(5, "s"), (4, "other"), (3, "s")]
    batches = [
        make_arrow_table(SCHEMAS[MESSAGES], [make_message(*arrival, "page_view", at())])
        for arrival in arrivals
    ]
    with pytest.raises(
        InvalidInput, match="Offset 3 of session 's' arrived after its offset 5"
    ):
        sessions.track_sessions(make_stream(spark, tmp_path, MESSAGES, batches), run)


def test_small_batch_avoids_full_state_scan_and_shuffle(
    spark, tmp_path, run, output, workspace
):
    n_stored = 1_000_000

    def make_state_df(schema):
        id_col = col("id").cast("int")
        return spark.range(n_stored, numPartitions=4).select(
            *(id_col.cast(c.dataType).alias(c.name) for c in schema)
        )

    state_table = run.state_table(spark, "sessions", sessions.SESSION_STATE_SCHEMA)
    state_table.upsert(
        make_state_df(sessions.SESSION_STATE_SCHEMA), {"n_sessions": n_stored}
    )
    workspace.store.backfill(
        PARENT_VIEWS[0],
        make_state_df(PARENT_VIEWS[0].schema).withColumn("order_id", lit("o")),
    )
    save_small_model(spark, workspace)
    batch = [
        make_message(
            n_stored + n, str(n), "page_view", at(), customer_id=str(n), seller_id="v"
        )
        for n in range(10)
    ]
    messages = make_stream(
        spark, tmp_path, MESSAGES, [make_arrow_table(SCHEMAS[MESSAGES], batch)]
    )

    with recorded_work(spark, tmp_path) as metrics, settings(
        spark, autoBroadcastJoinThreshold=-1
    ):
        report = sessions.score_live(
            messages, run, workspace.model_folder, workspace.store, output
        )
    assert report.active_sessions == n_stored
    scores_df = read_appended(spark, output, sessions.LIVE_SCORE_SCHEMA).select(
        "user_total_orders", "session_page_views"
    )
    assert_rows_equal(scores_df, [(n + 0.0, n + 1.0) for n in range(10)])
    assert sum(metrics.read_by_task) < n_stored / 10 and metrics.rows_shuffled < 1_000


@pytest.mark.parametrize(
    "delays",
    [{MESSAGES: 1}, {SCORE_REQUESTS: 2}],
    ids=["requests first", "events first"],
)
def test_requests_use_state_as_of_request_time(
    spark, tmp_path, run, output, workspace, delays
):
    def make_page_view(offset, session_id, minute):
        return make_message(
            offset,
            session_id,
            "page_view",
            at(),
            received=at(minutes=minute),
            seller_id="live",
        )

    def make_request(request_id, session_id, minute, **extra_fields):
        return {
            "request_id": request_id,
            "session_id": session_id,
            "requested_at": at(minutes=minute),
            **extra_fields,
        }

    batches_by_table = {
        MESSAGES: [
            [make_page_view(1, "s", 10), make_page_view(2, "other", 30)],
            [make_page_view(3, "s", 20), make_page_view(4, "s", 25)],
        ],
        SCORE_REQUESTS: [
            [
                *(make_request(minute, "s", minute) for minute in (9, 10, 29, 30)),
                make_request(1, "other", 29),
                make_request(2, "s", 40, features={"session_page_views": 99.0}),
            ]
        ],
    }
    messages, requests = (
        make_stream(
            spark,
            tmp_path,
            name,
            [
                make_arrow_table(SCHEMAS[name], b)
                for b in [[]] * delays.get(name, 0) + batches
            ],
        )
        for name, batches in batches_by_table.items()
    )
    initial_state = {
        **dict.fromkeys(IDS, "stored"),
        "session_id": "s",
        "event_timestamp": at(),
        "session_page_views": 7,
    }
    workspace.store.backfill(
        SESSION_VIEW, make_df(spark, SESSION_VIEW.schema, [initial_state])
    )
    args = requests, messages, run, workspace.model_folder, workspace.store, output
    with pytest.raises(MissingInputError, match="Trained model"):
        serve_requests(*args)
    save_small_model(spark, workspace)
    with crash_before_second_write("responses"):
        serve_requests(*args)

    assert_rows_equal(
        serve_requests(*args).select(
            "request_id", "state_offset", "session_page_views", "seller_id", "missing"
        ),
        [
            (9, None, 7.0, "stored", ""),
            (10, 1, 1.0, "live", ""),
            (29, 1, 1.0, "live", ""),
            (30, 4, 3.0, "live", ""),
            (1, None, None, None, "customer_id, product_id, seller_id"),
            (2, None, 99.0, None, ""),
        ],
    )
    request_log_df = (
        VersionedTable(spark, f"{output}/request_log")
        .read()
        .selectExpr("call_id", "probability IS NULL")
    )
    assert_rows_equal(
        request_log_df, [(call_id, call_id == 1) for call_id in (1, 2, 9, 10, 29, 30)]
    )
    assert_rows_equal(
        workspace.store.read(SESSION_VIEW).select("session_id", "session_page_views"),
        [("s", 3), ("other", 1)],
    )


def test_pushes_are_upserted_without_shuffle_and_last_wins_timestamp_ties(
    spark, tmp_path, run, output, workspace, monkeypatch
):
    def spy_upsert(table, df, *args, original_upsert=VersionedTable.upsert):
        plans[Path(table.path).name] = get_query_plan(df)
        original_upsert(table, df, *args)

    tables = {
        SCORE_REQUESTS: [{"request_id": 1, "session_id": "s", "requested_at": at()}],
        MESSAGES: [
            make_message(offset, "s", "page_view", at(), seller_id="v")
            for offset in (1, 2, 3, 3)
        ],
    }
    streams = [
        make_stream(spark, tmp_path, name, [make_arrow_table(SCHEMAS[name], rows)])
        for name, rows in tables.items()
    ]
    save_small_model(spark, workspace)
    plans = {}
    monkeypatch.setattr(VersionedTable, "upsert", spy_upsert)
    responses_df = serve_requests(
        *streams, run, workspace.model_folder, workspace.store, output
    )
    assert_rows_equal(
        responses_df.select("state_offset", "session_page_views"), [(3, 4.0)]
    )
    assert "Exchange" not in plans["pushes"]


def test_scores_and_rejects_are_written_exactly_once_after_partial_replay(
    spark, tmp_path, run, output, workspace
):
    event_types = ["page_view", "page_view", "wave", "purchase"]
    batch = make_arrow_table(
        SCHEMAS[MESSAGES],
        [
            make_message(n, "s", event_type, at(), seller_id="v")
            for n, event_type in enumerate(event_types)
        ],
    )
    messages = make_stream(spark, tmp_path, MESSAGES, [batch])
    scoring_args = (workspace.model_folder, workspace.store, output)
    with pytest.raises(MissingInputError, match="Trained model"):
        sessions.score_live(messages, run, *scoring_args)
    save_small_model(spark, workspace)

    with crashing(
        VersionedTable, "upsert", lambda table, *_: Path(table.path).name == "sessions"
    ):
        sessions.score_live(messages, run, *scoring_args)
    assert (
        sessions.score_live(
            messages, ConsumerConfig(run.checkpoint, max_events=1), *scoring_args
        ).events_pushed
        == 1
    )
    assert sessions.score_live(messages, run, *scoring_args).events_pushed == 3
    scores_df = read_appended(spark, output, sessions.LIVE_SCORE_SCHEMA).filter(
        "conversion_probability IS NOT NULL"
    )
    assert_rows_equal(
        scores_df.select("log_offset", "session_page_views"),
        [(0, 1.0), (1, 2.0), (3, 2.0)],
    )
    assert_rows_equal(
        spark.read.parquet(run.quarantine_path).select("log_offset"), [(2,)]
    )


def test_strict_consumer_aborts_entire_batch_on_invalid_message(
    spark, tmp_path, workspace
):
    batch = make_arrow_table(
        SCHEMAS[MESSAGES],
        [make_message(1, "s", "page_view", at()), make_message(2, "s", "wave", at())],
    )
    config = ConsumerConfig(str(tmp_path / "checkpoint"), strict=True)
    with pytest.raises(InvalidInput, match="offset 2 .* unknown_type"):
        sessions.track_sessions(
            make_stream(spark, tmp_path, MESSAGES, [batch]), config, workspace.store
        )
    assert workspace.store.read(SESSION_VIEW).isEmpty()


def test_expired_session_runs_are_evicted_from_state(
    spark, awkward_data, in_three_batches, run, output
):
    messages = in_three_batches(MESSAGES, "log_offset")
    with crash_before_second_write("open_runs"):
        expiry.track_session_runs(messages, run, output)
    expected = run_reference_sql(awkward_data, "stream_session_expiry")
    assert_tables_equal(expiry.track_session_runs(messages, run, output), expected)
    clocks = [
        row["clock"]
        for row in collect_records(VersionedTable(spark, run.path("open_runs")).read())
    ]
    assert 0 < len(clocks) < expected.num_rows and max(clocks) - min(clocks) <= 6 * HOUR


def test_session_expiry_uses_monotonic_clock(spark, tmp_path, run, output):
    arrivals = [
        [(1, "s", 0), (2, "s", 6), (3, "other", 13)],
        [(4, "s", 7), (5, "s", 19), (6, "s", 20)],
    ]
    batches = [
        make_arrow_table(
            SCHEMAS[MESSAGES],
            [
                make_message(n, session_id, "page_view", at(hours=hour))
                for n, session_id, hour in batch
            ],
        )
        for batch in arrivals
    ]
    runs_df = expiry.track_session_runs(
        make_stream(spark, tmp_path, MESSAGES, batches), run, output
    )
    assert_rows_equal(
        runs_df.select("first_offset", "n_events"), [(1, 2), (3, 1), (4, 3)]
    )
    assert_rows_equal(
        VersionedTable(spark, run.path("open_runs")).read().select("first_offset"),
        [(4,)],
    )


def test_progress_resumes_after_mid_batch_stop(
    awkward_data, in_three_batches, run, output
):
    messages = in_three_batches(MESSAGES, "log_offset")
    partial_df = progress.track_progress(
        messages, ConsumerConfig(run.checkpoint, max_events=123), output
    )
    assert_rows_equal(partial_df.select("pushed"), [(50,), (100,), (123,)])
    with crash_before_second_write("seen_sessions"):
        progress.track_progress(messages, run, output)
    assert_tables_equal(
        progress.track_progress(messages, run, output),
        run_reference_sql(awkward_data, "stream_consumer_progress"),
    )


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (windows.count_product_events, [MESSAGES], "stream_event_windows"),
        (windows.count_requests, [REQUEST_LOG], "stream_request_metrics"),
        (visits.track_visits, [MESSAGES], "stream_shopper_visits"),
        (
            outcomes.track_outcomes,
            [REQUEST_LOG, MESSAGES],
            "stream_prediction_outcomes",
        ),
    ],
)
def test_results_are_independent_of_arrival_order(
    awkward_data, in_three_batches, run, output, job, tables, statement
):
    streams = [in_three_batches(table) for table in tables]
    with crash_after_second_write("output"):
        job(*streams, run, output)
    assert_tables_equal(
        job(*streams, run, output), run_reference_sql(awkward_data, statement)
    )


def test_drift_monitor_reuses_baseline_bins_from_first_run(
    awkward_data, in_three_batches, run, output
):
    replies = in_three_batches(STORE_REPLIES)
    with pytest.raises(MissingInputError, match="Drift reference"):
        windows.monitor_drift(replies, output + "-absent", run, output)
    with crash_after_second_write("output"):
        windows.monitor_drift(
            replies, table_path(awkward_data, DRIFT_BASELINE), run, output
        )
    hourly_drift_df = windows.monitor_drift(replies, output + "-absent", run, output)
    assert_tables_equal(
        hourly_drift_df, run_reference_sql(awkward_data, "stream_drift_monitor")
    )


def test_follow_mode_processes_new_files(spark, tmp_path):
    first_batch, second_batch = (
        make_arrow_table(
            SCHEMAS[MESSAGES], [make_message(offset, "s", "purchase", at())]
        )
        for offset in (1, 2)
    )
    seen_offsets = []

    def process_batch(batch_df, batch_id):
        seen_offsets.extend(row.log_offset for row in batch_df.collect())
        if batch_id:
            raise SimulatedCrash
        pq.write_table(second_batch, tmp_path / "late.parquet")
        os.link(tmp_path / "late.parquet", tmp_path / MESSAGES / "late.parquet")

    with pytest.raises(SimulatedCrash):
        run_stream(
            make_stream(spark, tmp_path, MESSAGES, [first_batch]),
            StreamConfig(str(tmp_path / "run"), follow=True),
            process_batch,
        )
    assert seen_offsets == [1, 2]


def test_max_delay_drops_late_events_for_closed_windows(spark, tmp_path, run, output):
    batches = [
        make_arrow_table(
            SCHEMAS[MESSAGES], [make_message(n, "s", "purchase", at(hours=h))]
        )
        for n, h in enumerate([0, 9, 9, 0])
    ]
    counts_df = windows.count_product_events(
        make_stream(spark, tmp_path, MESSAGES, batches), run, output, max_delay=HOUR
    )
    assert_rows_equal(
        counts_df.select("hour_start", "purchases"), [(at(), 1), (at(hours=9), 2)]
    )


def test_late_events_merge_visits_without_rewriting_unaffected_rows(
    spark, tmp_path, run, output
):
    minutes_by_batch = [[60 * hour for hour in range(200)], [90], [-30, 0]]
    offsets = count()
    batches = [
        [
            make_message(next(offsets), "s", "page_view", at(minutes=minute))
            for minute in batch
        ]
        for batch in minutes_by_batch
    ]
    stream = make_stream(
        spark,
        tmp_path,
        MESSAGES,
        [make_arrow_table(SCHEMAS[MESSAGES], batch) for batch in batches],
    )
    visits_df = visits.track_visits(stream, run, output)

    assert [
        visit["n_events"] for visit in collect_records(visits_df.orderBy("visit_start"))
    ] == [3, 3, *[1] * 197]
    written_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name in VersionedTable(spark, output).current().folders
    ]
    assert [df.count() for df in written_dfs] == [200, 2, 2]


def test_track_visits_rejects_output_table_with_mismatched_key(
    spark, tmp_path, run, output
):
    VersionedTable(spark, output, ["customer_id"]).replace(
        make_df(spark, visits.VISIT_SCHEMA, [])
    )
    with pytest.raises(InvalidInput):
        visits.track_visits(make_stream(spark, tmp_path, MESSAGES, []), run, output)
