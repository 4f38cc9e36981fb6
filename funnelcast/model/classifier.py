"""The fitted conversion model: scoring, saving and loading."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, struct, when

from funnelcast.functions.values import finite_or_null
from funnelcast.model.metrics import THRESHOLD
from funnelcast.model.trees import MISSING, Ensemble, Tree, group_batches
from funnelcast.schemas import FEATURES, LABEL, validate_required_columns
from funnelcast.sources import files
from funnelcast.sources.shipping import ship_library

PROBABILITY_COLUMN = "conversion_probability"
VECTOR_COLUMN = "_vector"
CLASS_PROBABILITIES_COLUMN = "_class_probabilities"
MODEL_FILE = "model.json"
ENSEMBLE_FILE = "ensemble.json"


def feature_values(features: Sequence[str]) -> Column:
    """Return the features as a struct of doubles, replacing null, NaN and infinite values with ``MISSING``."""
    return struct(
        *(
            coalesce(finite_or_null(col(name).cast("double")), lit(MISSING)).alias(name)
            for name in features
        )
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Build the Spark ML input vector: the feature values, followed by a missing-value indicator for each."""
    values = [finite_or_null(col(name).cast("double")) for name in features]
    filled = [coalesce(value, lit(MISSING)) for value in values]
    return array_to_vector(
        array(*filled, *(value.isNull().cast("double") for value in values))
    )


def _predict_with_ensemble(ensemble: Ensemble, values: Column) -> Column:
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in group_batches(batches):
            yield pa.array(ensemble.predict(pa.chunked_array(group)))

    return arrow_udf(predict, "double")(values)


@dataclass(frozen=True)
class ConversionModel:
    """Conversion classifier. Training produces an :class:`Ensemble`; saved Spark ML GBT models are also supported."""

    trees: Ensemble | GBTClassificationModel
    features: tuple[str, ...] = FEATURES

    def score(
        self, df: DataFrame, threshold: float = THRESHOLD, only_if: Column | None = None
    ) -> DataFrame:
        """Add ``conversion_probability`` and ``will_purchase``; both are null for rows that do not satisfy ``only_if``."""
        inputs = validate_required_columns(df, self.features, "the rows to score")
        if isinstance(self.trees, Ensemble):
            ship_library(df.sparkSession)
            probability = _predict_with_ensemble(
                self.trees, feature_values(self.features)
            )
        else:
            inputs = self.trees.transform(
                inputs.withColumn(VECTOR_COLUMN, feature_vector(self.features))
            )
            probability = vector_to_array(col(CLASS_PROBABILITIES_COLUMN))[1]
        if only_if is not None:
            probability = when(only_if, probability)
        scored = inputs.select(*df.columns, probability.alias(PROBABILITY_COLUMN))
        return scored.withColumn("will_purchase", col(PROBABILITY_COLUMN) >= threshold)

    def save(
        self, spark: SparkSession, folder: str, metrics: Mapping[str, Any] | None = None
    ) -> None:
        """Write the trees to a new folder and update the metadata last, so readers see either the old or the new model."""
        trees_folder = files.ManagedFolder(spark, folder, "trees")
        if isinstance(self.trees, Ensemble):
            files.write_json(
                spark,
                files.join(trees_folder.path, ENSEMBLE_FILE),
                self.trees._asdict(),
            )
        else:
            self.trees.save(trees_folder.path)
        metadata = {
            "trees": trees_folder.name,
            "feature_columns": self.features,
            "label": LABEL,
            "metrics": metrics,
        }
        files.write_json(spark, files.join(folder, MODEL_FILE), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ConversionModel:
        files.validate_paths_exist(
            spark, "Trained model", files.join(folder, MODEL_FILE)
        )
        metadata = files.read_json(spark, files.join(folder, MODEL_FILE))
        path = files.join(folder, metadata["trees"])
        if files.exists(spark, files.join(path, ENSEMBLE_FILE)):
            ensemble_data = files.read_json(spark, files.join(path, ENSEMBLE_FILE))
            trees = Ensemble(
                ensemble_data["edges"], [Tree(*tree) for tree in ensemble_data["trees"]]
            )
        else:
            trees = GBTClassificationModel.load(path)
        return cls(trees, tuple(metadata.get("feature_columns") or FEATURES))
