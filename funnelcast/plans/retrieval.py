"""Point-in-time retrieval: look up feature values as of each row's timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from funnelcast.functions.times import to_micros, add_interval
from funnelcast.functions.values import empty_to_null
from funnelcast.operators.asof import asof_join
from funnelcast.operators.lookup import lookup_join
from funnelcast.operators.projection import union_by_name
from funnelcast.plans.feature_views import (
    FEATURE_VIEWS,
    ROW_TIME,
    FeatureView,
    validate_views,
)
from funnelcast.plans.sessions import entity_spine
from funnelcast.schemas import FEATURES, IDS, LABEL
from funnelcast.sources.scratch import checkpoint


def _get_view_features(
    view: FeatureView, features: Sequence[str] = FEATURES
) -> list[str]:
    return [name for name in view.fields.names if name in features]


def _get_view_history(
    view: FeatureView, mart: DataFrame, features: Sequence[str]
) -> DataFrame:
    history = view.rows(mart).select(
        col(view.key).alias("entity_key"),
        ROW_TIME,
        view.tie_column,
        *_get_view_features(view, features),
    )
    if view.tie_break is None:
        # Without a tie-breaker, identical rows cannot be split across tasks, so deduplicate them first.
        history = checkpoint(history.distinct())
    return history


def asof_join_views(
    spine: DataFrame,
    row_id: str,
    time_col: str,
    marts: Mapping[str, DataFrame],
    views: Sequence[FeatureView] = FEATURE_VIEWS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return one row per spine row and view, with the as-of mart row in ``match`` and an ``is_fresh`` TTL flag.

    All views share one as-of join, so extra views add rows to the shuffle but no extra shuffles. Rows carry only
    the view's index through the shuffle and sort.
    """
    join_keys = [
        struct(lit(i).alias("_view"), col(view.key).alias("entity_key"))
        for i, view in enumerate(views)
    ]
    histories = (_get_view_history(view, marts[view.mart], features) for view in views)
    matched = asof_join(
        spine.select(row_id, time_col, inline(array(*join_keys))),
        union_by_name(
            history.withColumn("_view", lit(i)) for i, history in enumerate(histories)
        ),
        ["_view", "entity_key"],
        time_col,
        ROW_TIME,
        prefer=[view.tie_column for view in views],
    )
    name = lit([view.name for view in views])[col("_view")]
    ttl_micros = lit([to_micros(view.time_to_live) for view in views])[col("_view")]
    age_micros = unix_micros(time_col) - unix_micros(f"match.{ROW_TIME}")
    is_fresh = age_micros <= ttl_micros
    return matched.select(
        row_id,
        time_col,
        name.alias("feature_view"),
        "entity_key",
        "match",
        is_fresh.alias("is_fresh"),
    )


def _match_unique_key_view(
    spine: DataFrame, time_col: str, view: FeatureView, mart: DataFrame
) -> DataFrame:
    """Find fresh mart rows with an equi-join. The view's key is unique in the spine, so the join cannot fan out."""
    age_micros = unix_micros("_as_of") - unix_micros(ROW_TIME)
    candidates = lookup_join(
        view.rows(mart),
        spine.select(view.key, col(time_col).alias("_as_of")),
        view.key,
        "inner",
    )
    return candidates.filter(
        age_micros.between(0, to_micros(view.time_to_live))
    ).select(
        view.key,
        ROW_TIME,
        view.tie_column,
        *_get_view_features(view),
        lit(view.name).alias("feature_view"),
    )


def _prune_marts_by_time(
    spine: DataFrame,
    time_col: str,
    marts: Mapping[str, DataFrame],
    views: Sequence[FeatureView],
) -> dict[str, DataFrame]:
    """Filter each mart to the spine's time range, extended back by the TTL. The filter is pushed down to the scan."""
    min_micros, max_micros = spine.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    earliest, latest = (
        timestamp_micros(lit(micros).cast("long"))
        for micros in (min_micros, max_micros)
    )
    return {
        view.mart: marts[view.mart].filter(
            col(ROW_TIME).between(
                add_interval(earliest, lit(-1), view.time_to_live), latest
            )
        )
        for view in views
    }


def point_in_time_join(
    spine: DataFrame,
    row_id: str,
    time_col: str,
    marts: Mapping[str, DataFrame],
    views: Sequence[FeatureView] = FEATURE_VIEWS,
) -> DataFrame:
    """Add each view's features and ``<entity>_row_time`` from the key's latest unexpired row as of ``time_col``.

    ``row_id`` must be unique, and ``spine`` should come from a table or a checkpoint. All spine rows are kept;
    a view's columns are null if there is no match within its TTL.
    """
    marts = _prune_marts_by_time(spine, time_col, marts, views)
    fresh_dfs = [
        _match_unique_key_view(spine, time_col, view, marts[view.mart])
        for view in views
        if view.key == row_id
    ]
    if asof_views := [view for view in views if view.key != row_id]:
        matches = asof_join_views(spine, row_id, time_col, marts, asof_views)
        fresh_dfs.append(
            matches.filter("is_fresh").select(row_id, "feature_view", "match.*")
        )

    def aggregate_view_column(view: FeatureView, name: str, alias: str) -> Column:
        if view.key != row_id:
            return expr(
                f"max({name}) FILTER (WHERE feature_view = '{view.name}') AS {alias}"
            )
        # Select the latest row here to avoid an extra shuffle. Only a struct sort key forces a sort-based aggregate.
        time_desc, tie_breaker = view.newest_first()
        sort_key = struct(time_desc, tie_breaker) if view.tie_break else time_desc
        return min_by(name, when(col("feature_view") == view.name, sort_key)).alias(
            alias
        )

    time_aggs = [
        aggregate_view_column(view, ROW_TIME, f"{view.entity}_row_time")
        for view in views
    ]
    feature_aggs = [
        aggregate_view_column(view, name, name)
        for view in views
        for name in _get_view_features(view)
    ]
    # The sort-merge join is much faster on a hash than on IDs that share a prefix.
    join_keys = ["_hash", row_id]
    hash_column = {"_hash": xxhash64(col(row_id).cast("string"))}
    features = (
        union_by_name(fresh_dfs)
        .withColumns(hash_column)
        .groupBy(*join_keys)
        .agg(*time_aggs, *feature_aggs)
    )
    return (
        spine.withColumns(hash_column).join(features, join_keys, "left").drop("_hash")
    )


def training_set(
    sessions: DataFrame, marts: Mapping[str, DataFrame], max_sessions: int | None = None
) -> DataFrame:
    """Return each labelled session with its nine features as of its latest snapshot."""
    validate_views(marts)
    spine = checkpoint(
        entity_spine(sessions, max_sessions).withColumnRenamed(
            "event_timestamp", "session_ts"
        )
    )
    return point_in_time_join(spine, "session_id", "session_ts", marts).select(
        *IDS, "session_ts", *FEATURES, LABEL
    )


def request_spine(requests: DataFrame) -> DataFrame:
    """Build a spine from scoring requests, converting empty IDs to null."""
    return requests.select(
        "request_id",
        "requested_at",
        *(empty_to_null(col(name)).alias(name) for name in IDS),
    )


def request_features(requests: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Look up features for the IDs in each request, as of the request time."""
    return point_in_time_join(
        request_spine(requests), "request_id", "requested_at", marts
    ).drop(*IDS)
