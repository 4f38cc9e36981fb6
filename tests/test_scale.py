"""Test cluster scalability: skew handling, partition sizes, scan pruning and checkpoint storage."""

from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    when,
)

from funnelcast.errors import InvalidInput
from funnelcast.jobs.workspace import Workspace
from funnelcast.model.split import split_by_time
from funnelcast.operators import expand, lookup
from funnelcast.operators import running as R
from funnelcast.plans import replay
from funnelcast.plans.feature_views import ROW_TIME, SESSION_VIEW
from funnelcast.queries import events, service, warehouse
from funnelcast.schemas import FEATURE_ROWS, SCHEMAS, SESSIONS
from funnelcast.sources import files, scratch
from funnelcast.sources.tables import read_table
from funnelcast.sources.warehouse import MARTS
from tests.support import (
    assert_tables_equal,
    at,
    make_df,
    get_query_plan,
    read_plan_field,
    recorded_work,
    settings,
)

N_ROWS = 900_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and timestamp."""
    is_hot_key = col("id") % 3 == 0
    return spark.range(N_ROWS).select(
        "id",
        when(is_hot_key, "hot")
        .otherwise((col("id") % 5_000).cast("string"))
        .alias("key"),
        timestamp_seconds(when(is_hot_key, 0).otherwise(col("id"))).alias("time"),
    )


def max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [["key"], []])
def test_chunking_limits_window_and_partition_skew(spark, skewed, keys):
    chunks = R.split_into_chunks(skewed, keys, ["time", "id"])
    assert max_group_size(chunks.rows, *keys, R.CHUNK_COLUMN) < N_ROWS / 10
    with settings(
        spark, shuffle__partitions=64, adaptive__coalescePartitions__enabled=False
    ):
        numbered_df = chunks.running(n=R.count()).rows.filter("n > 0")
        assert max_group_size(numbered_df, spark_partition_id()) < N_ROWS / 5


def test_running_count_is_exact_at_max_chunks(spark, monkeypatch):
    monkeypatch.setattr(R, "_piece_size", lambda df, n_rows: n_rows // R.MAX_CHUNKS)
    chunks = R.split_into_chunks(spark.range(8 * R.MAX_CHUNKS), [], ["id"])
    numbered_df = chunks.running(n=R.count()).rows
    n_chunks, n_mismatches = numbered_df.agg(
        count_distinct(R.CHUNK_COLUMN), count_if(col("n") != col("id") + 1)
    ).first()
    assert n_chunks >= R.MAX_CHUNKS and n_mismatches == 0


def test_lookup_against_aggregate_uses_adaptive_skew_join(spark, skewed):
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive__skewJoin__skewedPartitionThresholdInBytes="100k",
        adaptive__skewJoin__skewedPartitionFactor=2,
        adaptive__advisoryPartitionSizeInBytes="100k",
    ):
        joined_df = lookup.lookup_join(
            skewed.select("id", "key"), skewed.groupBy("key").count(), "key"
        )
        assert joined_df.toArrow().num_rows == N_ROWS
        assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(
    ("n_wanted", "broadcast_bytes"), [(0, 10**6), (3, 10**6), (300, 10**6), (9_000, 0)]
)
def test_key_filter_keeps_all_matches_for_any_key_count(
    spark, monkeypatch, n_wanted, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEY_BYTES", broadcast_bytes)
    keys_df = spark.range(20_000).select("id", col("id").cast("string").alias("key"))
    bucketed_df = keys_df.withColumn(
        lookup.BUCKET_COLUMN, when(col("id") % 7 > 0, lookup.hash_bucket("key"))
    )
    assert (
        lookup.build_key_filter(keys_df.filter(col("id") < n_wanted), "key")(
            bucketed_df
        ).count()
        == n_wanted
    )


def test_incremental_materialization_scans_small_fraction_of_mart(
    spark, workspace, tmp_path
):
    n_rows = 730 * 720
    view = SESSION_VIEW
    end = datetime(1971, 1, 1)
    row_time = timestamp_seconds(col("id") * 7919 % n_rows * 120)
    columns = {
        column.name: (col("id") % 1000).cast(column.dataType) for column in view.schema
    } | {ROW_TIME: row_time}
    df = spark.range(n_rows, numPartitions=4).withColumns(columns)
    workspace.warehouse.replace(MARTS, view.mart, df, order=ROW_TIME)
    mart_df = workspace.warehouse.table(MARTS, view.mart)
    workspace.store.materialize(view, mart_df.limit(0), end - timedelta(days=1))

    with recorded_work(spark, tmp_path) as metrics:
        workspace.store.materialize(view, mart_df, end)
    assert 720 <= sum(metrics.read_by_task) < n_rows / 50
    increment_df = df.filter(
        unix_seconds(ROW_TIME).between(364 * 86_400 + 1, 365 * 86_400)
    )
    assert_tables_equal(
        workspace.store.read(view).select(*view.schema.names),
        view.latest_rows(increment_df),
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = expand.repeat_rows(
        spark.range(1).select(lit(N_ROWS).alias("n")), "n", "copy"
    )
    assert max_group_size(repeated_df, spark_partition_id()) < N_ROWS / 3


def test_replay_limits_events_per_partition(spark):
    rows = [
        {
            "session_id": f"s{n}",
            "session_ts": at(seconds=n),
            "session_page_views": 1_000,
        }
        for n in range(900)
    ]
    replayed_df = replay.session_events(make_df(spark, SCHEMAS[SESSIONS], rows))
    assert max_group_size(replayed_df, spark_partition_id()) <= 250_000
    assert replayed_df.agg(count("*"), count_distinct("position")).first() == (
        900_000,
        900_000,
    )


def test_scans_prune_columns_and_push_down_filters(spark, awkward_data):
    histogram_df = service.probability_histogram(spark, awkward_data)
    assert read_plan_field(histogram_df, "ReadSchema") == [
        "struct<call_id:bigint,status:string,probability:double>"
    ]
    assert "EqualTo(status,ok)" in read_plan_field(histogram_df, "PushedFilters")[0]
    assert "review_comment_message" not in get_query_plan(
        warehouse.stg_reviews(spark, awkward_data)
    )


def test_time_split_pushes_down_filters_for_both_splits(spark, awkward_data):
    for split_df in split_by_time(read_table(spark, awkward_data, FEATURE_ROWS)):
        assert "Than" in read_plan_field(split_df, "PushedFilters")[0]
        assert "Exchange" not in get_query_plan(split_df)


def test_each_payload_is_parsed_once(spark, awkward_data):
    assert (
        get_query_plan(events.decode_events(spark, awkward_data)).count("from_json")
        == 1
    )


def test_checkpoint_observes_row_count_during_write(spark):
    df = scratch.checkpoint(spark.range(3))
    empty_df = scratch.checkpoint(spark.range(3).limit(0))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert (
        scratch.get_observed_row_count(df, df),
        scratch.get_observed_row_count(empty_df),
    ) == (6, 0)
    assert scratch.get_observed_row_count(df, df.filter("id > 0")) is None


def test_checkpoints_use_checkpoint_root_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        path, *_ = scratch.checkpoint(spark.range(3)).inputFiles()
        assert files.qualify_path(spark, path).startswith(
            files.qualify_path(spark, scratch.get_checkpoint_root(spark))
        )
    assert not files.exists(spark, path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInput, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.get_checkpoint_root(configured_spark) == "hdfs:///shared"


def test_cluster_rejects_or_warns_on_local_workspace_path(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InvalidInput, match="own disk"):
        Workspace(spark, "workspace")
    with pytest.warns(UserWarning, match="mounted on every machine"):
        Workspace(spark, str(tmp_path))
