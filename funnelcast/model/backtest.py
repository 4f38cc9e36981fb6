"""Walk-forward backtesting with quarterly retraining."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from funnelcast.model import gate
from funnelcast.model.boosting import BoostingSettings, fit
from funnelcast.model.classifier import PROBABILITY_COLUMN
from funnelcast.model.metrics import classifier_metrics
from funnelcast.operators.projection import create_summary_df, union_by_name
from funnelcast.plans.sessions import conversion_profile
from funnelcast.schemas import BOOLEAN, DATE, DOUBLE, LONG, struct_of
from funnelcast.session import run_in_parallel
from funnelcast.sources.scratch import scratch_scope

QUARTER_RESULT_SCHEMA = struct_of(
    quarter_start=DATE,
    n_train=LONG,
    n_test=LONG,
    base_rate=DOUBLE,
    roc_auc=DOUBLE,
    passed=BOOLEAN,
)


def get_quarter_starts(year: int) -> list[date]:
    return [date(year, month, 1) for month in (1, 4, 7, 10)]


def _backtest_quarter(
    sessions: DataFrame, first_day: date, settings: BoostingSettings, min_roc_auc: float
) -> DataFrame:
    year_offset, end_month_index = divmod(first_day.month + 2, 12)
    start = datetime(first_day.year, first_day.month, 1, tzinfo=UTC)
    end = datetime(first_day.year + year_offset, end_month_index + 1, 1, tzinfo=UTC)
    session_ts = col("session_ts")
    train_df = sessions.filter(session_ts < start)
    test_df = sessions.filter((session_ts >= start) & (session_ts < end))
    train_stats, test_stats = (
        conversion_profile(df).first() for df in (train_df, test_df)
    )

    roc_auc = None
    if all(
        0 < stats.n_converters < stats.n_sessions for stats in (train_stats, test_stats)
    ):
        with scratch_scope():
            roc_auc = (
                classifier_metrics(
                    fit(train_df, settings).model.score(test_df), PROBABILITY_COLUMN
                )
                .first()
                .roc_auc
            )
    summary = {
        "quarter_start": first_day,
        "n_train": train_stats.n_sessions,
        "n_test": test_stats.n_sessions,
        "base_rate": test_stats.conversion_rate,
        "roc_auc": roc_auc,
        "passed": gate.passes(roc_auc, min_roc_auc),
    }
    return create_summary_df(sessions.sparkSession, summary, QUARTER_RESULT_SCHEMA)


def backtest(
    sessions: DataFrame,
    quarter_starts: Sequence[date],
    settings: BoostingSettings = BoostingSettings(),
    min_roc_auc: float = gate.MIN_ROC_AUC,
) -> DataFrame:
    """For each quarter, train on all earlier sessions and evaluate the quality gate on that quarter's sessions.

    A quarter is evaluated only if its train and test sets each contain both classes. Models are trained in parallel.
    """
    tasks = [
        partial(_backtest_quarter, sessions, first_day, settings, min_roc_auc)
        for first_day in quarter_starts
    ]
    return union_by_name(run_in_parallel(sessions.sparkSession, *tasks))
