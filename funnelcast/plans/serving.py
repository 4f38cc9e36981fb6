"""Build model inputs from score requests using online feature lookups."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    struct,
    try_element_at,
    when,
)

from funnelcast.functions.values import empty_to_null, nan_to_null
from funnelcast.operators.lookup import lookup_join
from funnelcast.plans.feature_views import PARENT_VIEWS, SESSION_VIEW, FeatureView
from funnelcast.schemas import FEATURES, IDS, IN_SESSION_FEATURES, PARENT_IDS
from funnelcast.session import run_in_parallel
from funnelcast.sources.scratch import checkpoint

INPUT_COLUMNS = ("request_id", *IDS, "source", "status", "error", *FEATURES)

# Returns a feature view's online rows for the keys present in the given DataFrame.
Lookup = Callable[[FeatureView, DataFrame], DataFrame]


def _to_model_input(name: str) -> Column:
    return nan_to_null(col(name).cast("double")).alias(name)


def missing_ids() -> Column:
    """Return the comma-separated names of null or empty parent IDs, or an empty string if there are none."""
    return concat_ws(
        ", ", *(when(empty_to_null(col(name)).isNull(), name) for name in PARENT_IDS)
    )


def with_session_row(requests: DataFrame, look_up: Lookup) -> DataFrame:
    """Add the session's online IDs and features as a ``session_row`` struct, null for unmatched sessions."""
    session_row = struct(*PARENT_IDS, *IN_SESSION_FEATURES).alias("session_row")
    return lookup_join(
        requests,
        look_up(SESSION_VIEW, requests).select("session_id", session_row),
        "session_id",
    )


def _fill_from_session(requests: DataFrame) -> DataFrame:
    """Populate each request's in-session features and missing IDs from ``session_row``.

    IDs on the request take precedence. ``missing`` lists unresolved IDs, and ``resolved`` is true if there are none.
    """
    session_row = col("session_row")
    ids = {
        name: coalesce(empty_to_null(col(name)), empty_to_null(session_row[name]))
        for name in PARENT_IDS
    }
    return (
        requests.withColumns(
            ids
            | {
                name: nan_to_null(session_row[name].cast("double"))
                for name in IN_SESSION_FEATURES
            }
        )
        .withColumns({"missing": missing_ids(), "resolved": missing_ids() == ""})
        .drop("session_row")
    )


def with_parent_features(df: DataFrame, look_up: Lookup) -> DataFrame:
    """Join the online user, product and seller features regardless of age. Unmatched keys get nulls.

    ``df`` is scanned for its join keys first, so it should be backed by a table or a checkpoint.
    """
    lookup_dfs = run_in_parallel(
        df.sparkSession, *(partial(look_up, view, df) for view in PARENT_VIEWS)
    )
    for view, lookup_df in zip(PARENT_VIEWS, lookup_dfs):
        df = lookup_join(
            df,
            lookup_df.select(view.key, *map(_to_model_input, view.fields.names)),
            view.key,
        )
    return df


def resolve_entities(requests: DataFrame, look_up: Lookup) -> DataFrame:
    return _fill_from_session(with_session_row(requests, look_up)).select(
        "request_id", *IDS, "missing", "resolved"
    )


def online_features(requests: DataFrame, look_up: Lookup) -> DataFrame:
    """Return the nine current features for each request whose IDs can be resolved."""
    resolved_df = _fill_from_session(
        with_session_row(requests.select("request_id", *IDS), look_up)
    ).filter("resolved")
    return with_parent_features(checkpoint(resolved_df), look_up).select(
        "request_id", *IDS, *FEATURES
    )


def model_inputs(
    requests: DataFrame,
    look_up: Lookup,
    add_session_row: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``INPUT_COLUMNS``, ``requested_at`` and ``missing`` for each request.

    Requests with a non-empty feature map use only that map and skip the lookups. All other requests are
    looked up online and get an ``invalid`` error if their IDs cannot be resolved. If provided,
    ``add_session_row`` replaces :func:`with_session_row`, and any extra columns it adds are preserved.
    """
    has_overrides = coalesce(size("features") > 0, lit(False))
    passthrough_cols = ["request_id", "requested_at", *IDS]
    override_df = requests.filter(has_overrides).select(
        *passthrough_cols,
        lit("override").alias("source"),
        lit("").alias("missing"),
        *(
            nan_to_null(try_element_at("features", lit(name))).alias(name)
            for name in FEATURES
        ),
    )
    add_session_row = add_session_row or partial(with_session_row, look_up=look_up)
    enriched_df = checkpoint(
        _fill_from_session(
            add_session_row(requests.filter(~has_overrides).select(*passthrough_cols))
        )
    )
    online_df = with_parent_features(enriched_df, look_up).withColumns(
        {"source": lit("online")}
        | {name: when(col("resolved"), col(name)) for name in FEATURES}
    )
    is_valid = col("missing") == ""
    status_cols = {
        "status": when(is_valid, "ok").otherwise("error"),
        "error": when(is_valid, "none").otherwise("invalid"),
    }
    inputs_df = override_df.unionByName(
        online_df.drop("resolved"), allowMissingColumns=True
    ).withColumns(status_cols)
    return inputs_df.select(*dict.fromkeys([*INPUT_COLUMNS, *inputs_df.columns]))
