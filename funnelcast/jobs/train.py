"""Train the conversion model and save it with its evaluation and monitoring artifacts."""

from __future__ import annotations

import csv
import logging
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    desc,
    explode,
    lit,
    map_from_arrays,
    struct,
    to_csv,
)

from funnelcast.jobs.drift import save_reference
from funnelcast.jobs.session_file import (
    SessionRecipe,
    build_session_profile,
    load_or_build_sessions,
)
from funnelcast.jobs.warehouse import retrieve_training_set
from funnelcast.model.boosting import BoostingSettings, fit
from funnelcast.model.classifier import PROBABILITY_COLUMN, ConversionModel
from funnelcast.model.importance import permutation_importance
from funnelcast.model.metrics import METRICS, classifier_metrics
from funnelcast.model.split import TEST, TEST_FRACTION, TRAIN, with_split
from funnelcast.plans.sessions import SESSION_ORDER, conversion_profile
from funnelcast.schemas import (
    DOUBLE,
    FEATURES,
    INT,
    LABEL,
    LONG,
    STRING,
    validate_required_columns,
    struct_of,
)
from funnelcast.session import run_in_parallel
from funnelcast.sources import files
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Artifacts saved alongside the model.
METRICS_FILE = "metrics.json"
FEATURE_NAMES_FILE = "feature_names.json"
IMPORTANCE_FILE = "feature_importance.csv"
REFERENCE_FILE = "drift_reference.parquet"
RUNS_TABLE = "runs"

TOP_FEATURES = 5
TRAINING_SUMMARY_SCHEMA = struct_of(
    importance_rank=INT,
    feature=STRING,
    importance_mean=DOUBLE,
    importance_std=DOUBLE,
    n_train=LONG,
    n_test=LONG,
    test_roc_auc=DOUBLE,
    test_pr_auc=DOUBLE,
    test_brier=DOUBLE,
)


@dataclass(frozen=True)
class TrainingOptions:
    boosting: BoostingSettings = BoostingSettings()
    test_fraction: float = TEST_FRACTION
    measure_importance: bool = True
    record_run: bool = True


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model and its train and test ``sessions``, distinguished by the ``split`` column."""

    model: ConversionModel
    sessions: DataFrame

    def scored(self) -> DataFrame:
        return self.model.score(self.sessions).select(
            "session_id",
            "session_ts",
            "split",
            LABEL,
            PROBABILITY_COLUMN,
            "will_purchase",
        )


def split_and_fit(
    sessions: DataFrame, options: TrainingOptions = TrainingOptions()
) -> TrainedModel:
    """Split by time and fit on the older sessions only. ``sessions`` should come from a table or a checkpoint."""
    columns = ["session_id", "session_ts", *FEATURES, LABEL]
    split_df = with_split(
        validate_required_columns(sessions, columns, "the sessions").select(*columns),
        options.test_fraction,
    )
    return TrainedModel(
        fit(split_df.filter(col("split") == TRAIN), options.boosting).model, split_df
    )


def evaluate_model(trained: TrainedModel) -> tuple[DataFrame, dict[str, Any]]:
    """Return metrics as a DataFrame with one row per split and as a dict with ``train_`` and ``test_`` prefixes."""
    n_features = len(trained.model.features)
    metrics_df = checkpoint(
        classifier_metrics(trained.scored(), PROBABILITY_COLUMN, ["split"]).select(
            "split", "n_rows", lit(n_features).alias("n_features"), *METRICS
        )
    )
    rows_by_split = {row.split: row for row in metrics_df.collect()}
    flat_metrics = {
        f"{split}_{name}": rows_by_split[split][name]
        for split in (TRAIN, TEST)
        for name in METRICS
    }
    split_sizes = {f"n_{split}": rows_by_split[split].n_rows for split in (TRAIN, TEST)}
    return metrics_df, {**flat_metrics, **split_sizes, "n_features": n_features}


def save_importance(
    trained: TrainedModel,
    path: str,
    options: TrainingOptions = TrainingOptions(),
    earliest: int | None = None,
) -> DataFrame:
    """Write feature importances to a single CSV file, highest first. All are 0 if ``measure_importance`` is off.

    Permutation importance is computed on all test sessions, or only the first ``earliest`` by time, if given.
    """
    spark = trained.sessions.sparkSession
    if options.measure_importance:
        test_df = trained.sessions.filter(col("split") == TEST)
        if earliest is not None:
            test_df = checkpoint(test_df.orderBy(*SESSION_ORDER).limit(earliest))
        importance = checkpoint(
            permutation_importance(trained.model, test_df, options.boosting.seed)
        )
    else:
        features = spark.range(1).select(
            explode(lit(list(trained.model.features))).alias("feature")
        )
        importance = features.withColumns(
            {"importance_mean": lit(0.0), "importance_std": lit(0.0)}
        )
    columns = ["feature", "importance_mean", "importance_std"]
    lines = (
        importance.orderBy(desc("importance_mean"), "feature")
        .select(to_csv(struct(*columns)))
        .collect()
    )
    files.write_text(
        spark, path, "\n".join([",".join(columns), *(line for (line,) in lines), ""])
    )
    return importance


def _record_run(
    spark: SparkSession,
    table_path: str,
    parameters: dict[str, Any],
    metrics: dict[str, Any],
) -> None:
    """Append a row to the run history. The model has already been saved, so a failure here is only logged."""

    def to_map_column(values: dict[str, Any], dtype: str) -> Column:
        return map_from_arrays(
            lit(list(values)), array(*(lit(v).cast(dtype) for v in values.values()))
        )

    try:
        spark.range(1, numPartitions=1).select(
            lit(uuid4().hex).alias("run_id"),
            current_timestamp().alias("finished_at"),
            to_map_column(parameters, "string").alias("parameters"),
            to_map_column(metrics, "double").alias("metrics"),
        ).write.mode("append").parquet(table_path)
    except Exception:
        log.exception("Could not record the run in %s", table_path)


def train(
    sessions: DataFrame,
    source: str,
    folder: str,
    options: TrainingOptions = TrainingOptions(),
) -> TrainedModel:
    """Train on ``sessions`` and save the model and its artifacts to ``folder``."""
    spark = sessions.sparkSession
    trained = split_and_fit(sessions, options)
    (_, metrics), profile, *_ = run_in_parallel(
        spark,
        lambda: evaluate_model(trained),
        lambda: build_session_profile(conversion_profile(sessions), source),
        lambda: save_importance(trained, files.join(folder, IMPORTANCE_FILE), options),
        lambda: save_reference(
            sessions, files.join(folder, REFERENCE_FILE), seed=options.boosting.seed
        ),
    )
    trained.model.save(spark, folder, metrics)
    files.write_json(spark, files.join(folder, METRICS_FILE), {**profile, **metrics})
    files.write_json(
        spark, files.join(folder, FEATURE_NAMES_FILE), trained.model.features
    )
    if options.record_run:
        parameters = {
            "source": source,
            "n_sessions": profile["n_sessions"],
            "features": ",".join(trained.model.features),
            "test_fraction": options.test_fraction,
            "n_trees": trained.model.trees.getNumTrees,
            **asdict(options.boosting),
        }
        _record_run(spark, files.join(folder, RUNS_TABLE), parameters, metrics)
    return trained


def read_metrics(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the session profile and metrics of the model in ``folder``."""
    files.validate_paths_exist(spark, "Model metrics", files.join(folder, METRICS_FILE))
    return files.read_json(spark, files.join(folder, METRICS_FILE))


def top_features(spark: SparkSession, folder: str) -> list[dict[str, Any]]:
    """Return the most important features of the model in ``folder``, highest first."""
    _, *rows = csv.reader(
        files.read_text(spark, files.join(folder, IMPORTANCE_FILE)).splitlines()
    )
    return [
        {
            "importance_rank": rank,
            "feature": feature,
            "importance_mean": float(mean) if mean else None,
            "importance_std": float(std) if std else None,
        }
        for rank, (feature, mean, std) in enumerate(rows[:TOP_FEATURES], 1)
    ]


def train_from_file(
    spark: SparkSession,
    session_path: str,
    folder: str,
    options: TrainingOptions = TrainingOptions(),
    config: SessionRecipe | None = None,
    *,
    rebuild: bool = False,
) -> TrainedModel:
    """Train on the features in a session file, first building the file using ``config`` if needed."""
    return train(
        load_or_build_sessions(spark, session_path, config, rebuild=rebuild),
        "session_file",
        folder,
        options,
    )


def train_from_warehouse(
    warehouse: Warehouse,
    folder: str,
    options: TrainingOptions = TrainingOptions(),
    max_sessions: int | None = None,
) -> TrainedModel:
    """Train on point-in-time features from the marts."""
    return train(
        checkpoint(retrieve_training_set(warehouse, max_sessions)),
        "warehouse",
        folder,
        options,
    )
