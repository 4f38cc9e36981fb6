"""Tests for histogram-based gradient boosting on synthetic sessions, using Spark ML as reference."""

import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col

from funnelcast.errors import InvalidInput
from funnelcast.functions.draws import uniform
from funnelcast.model import boosting
from funnelcast.model.classifier import (
    CLASS_PROBABILITIES_COLUMN,
    VECTOR_COLUMN,
    ConversionModel,
    feature_values,
    feature_vector,
)
from funnelcast.model.split import balanced_weight
from funnelcast.schemas import FEATURE_ROWS, FEATURES, LABEL, SCHEMAS
from funnelcast.sources.scratch import checkpoint
from funnelcast.sources.shipping import ship_library
from tests.support import assert_tables_equal, make_df, settings

SETTINGS = boosting.BoostingSettings(max_depth=3, max_trees=6)


@pytest.fixture(scope="module")
def sessions(spark):
    rng, rows = random.Random(0), []
    for i in range(5_000):
        cart_value = rng.choice([None, rng.random(), rng.random()])
        views = rng.randrange(10)
        converted = rng.random() < 0.05 * views + 0.4 * (
            0.7 if cart_value is None else cart_value
        )
        features = {
            "session_cart_value": cart_value,
            "session_page_views": views,
            "minutes_since_last_event": rng.random(),
        }
        rows.append({"session_id": f"s{i}", **features, LABEL: int(converted)})
    return checkpoint(make_df(spark, SCHEMAS[FEATURE_ROWS], rows))


def test_scores_match_saved_spark_ml_model(spark, sessions, tmp_path):
    examples = sessions.select(
        feature_vector(FEATURES).alias(VECTOR_COLUMN),
        col(LABEL).alias("label"),
        balanced_weight(
            sessions.count(), sessions.filter(col(LABEL) == 1).count()
        ).alias("weight"),
        (
            uniform(SETTINGS.seed, "holdout", "session_id") < SETTINGS.holdout_fraction
        ).alias("held_out"),
    )
    estimator = GBTClassifier(
        featuresCol=VECTOR_COLUMN,
        weightCol="weight",
        maxDepth=SETTINGS.max_depth,
        stepSize=SETTINGS.learning_rate,
        maxIter=SETTINGS.max_trees,
        minInstancesPerNode=SETTINGS.min_leaf_rows,
        maxBins=SETTINGS.max_bins,
        validationIndicatorCol="held_out",
        validationTol=SETTINGS.tolerance,
    )
    ConversionModel(
        estimator.setProbabilityCol(CLASS_PROBABILITIES_COLUMN).fit(examples)
    ).save(spark, str(tmp_path))
    saved_model = ConversionModel.load(spark, str(tmp_path))
    assert saved_model.trees.getNumTrees == SETTINGS.max_trees
    assert_tables_equal(
        boosting.fit(sessions, SETTINGS).model.score(sessions),
        saved_model.score(sessions),
    )


def test_model_is_independent_of_partitioning_and_checkpointing(sessions, monkeypatch):
    expected = boosting.fit(sessions, SETTINGS)
    monkeypatch.setattr(boosting, "MIN_PARTITION_ROWS", 1_000)
    monkeypatch.setattr(boosting, "_TREES_PER_CACHE", 1)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    actual = boosting.fit(sessions, SETTINGS)
    assert (actual.model, actual.losses) == (expected.model, expected.losses)


def test_training_caches_under_20_bytes_per_session_and_unpersists(
    spark, sessions, monkeypatch
):
    def get_cached_rdd_sizes():
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def grow_spy(*args, original=boosting._grow):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        sizes.update(
            {
                rdd_id: size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in existing_rdds
            }
        )
        return original(*args)

    existing_rdds, sizes = get_cached_rdd_sizes(), {}
    monkeypatch.setattr(boosting, "_grow", grow_spy)
    boosting.fit(sessions, SETTINGS)
    assert 0 < max(sizes.values()) < 20 * sessions.count()
    assert not sizes.keys() & set(spark.sparkContext._jsc.getPersistentRDDs())


def test_root_node_counts_are_computed_once_for_all_trees(sessions, monkeypatch):
    def totals_spy(state, *args, original=boosting._TrainingState.totals):
        totals = original(state, *args)
        if not args:
            has_root_counts.append(bool(totals.histograms[:2].any()))
        return totals

    has_root_counts = []
    monkeypatch.setattr(boosting._TrainingState, "totals", totals_spy)
    boosting.fit(sessions, SETTINGS)
    assert has_root_counts == [True] + [False] * SETTINGS.max_trees


@pytest.mark.parametrize("label", [None, 2])
def test_labels_must_be_0_or_1(spark, label):
    rows = [
        {"session_id": str(i), LABEL: value} for i, value in enumerate([0, 1, label])
    ]
    with pytest.raises(InvalidInput, match="must be 0 or 1"):
        boosting.fit(make_df(spark, SCHEMAS[FEATURE_ROWS], rows))


def test_merges_arrow_batches_into_one_block_per_label_and_split(spark, sessions):
    ship_library(spark)
    held_out = (col("session_page_views") < 2).alias("held_out")
    examples = sessions.select(
        feature_values(FEATURES).alias("values"), LABEL, held_out
    ).repartition(1)
    with settings(spark, execution__arrow__maxRecordsPerBatch=sessions.count() // 40):
        blocks = boosting._blocks(examples, [[0.5]] * len(FEATURES)).collect()
    assert sorted((block.label, block.held_out) for block in blocks) == [
        (0, False),
        (0, True),
        (1, False),
        (1, True),
    ]
    assert sum(len(block.margins) for block in blocks) == sessions.count()
