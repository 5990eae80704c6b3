"""Predict missing payment types from other trip fields. For example, the meter records only card tips.

Trips are first aggregated into counts per combination of a few coarse features. The decision tree is trained
with those counts as sample weights, so its repeated passes never scan the individual trips.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log2

from flagfall.functions.calendar import timestamp_ntz_literal
from flagfall.functions.geo import extract_city
from flagfall.functions.numeric import is_true
from flagfall.operators.columns import replace_values
from flagfall.operators.encode import FrequencyCodes
from flagfall.plans.evaluation import Evaluation, write_evaluation
from flagfall.plans.green_cleaning import TYPO_CORRECTIONS
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import checkpoint
from flagfall.sources.schemas import GREEN_PICKUP, ROW_ID

PREDICTION_COLUMN = "predicted_type"
NUM_HASHED_FEATURES = 512
TREE_DEPTH = 4
MIN_TRIPS_PER_LEAF = 20


@dataclass(frozen=True)
class PaymentModel:
    """A decision tree classifier over trip features, with the label encoding of the payment types it predicts."""

    tree: DecisionTreeClassificationModel
    types: FrequencyCodes

    @classmethod
    def fit(cls, trips: DataFrame) -> "PaymentModel | None":
        """Train on the trips that have a payment type, or return None if there are none."""
        labelled_trips = trips.dropna(subset=["payment_type"]).withColumn(
            PREDICTION_COLUMN, col("payment_type")
        )
        features = _feature_columns()
        counts, label_encoder = run_concurrently(
            trips.sparkSession,
            lambda: checkpoint(
                labelled_trips.withColumns(features)
                .groupBy(*features, PREDICTION_COLUMN)
                .count()
            ),
            lambda: FrequencyCodes.fit(labelled_trips, [PREDICTION_COLUMN]),
        )
        if not counts.rows:
            return None
        (total_trips,) = counts.frame.agg(F.sum("count")).first()
        label_metadata = {
            "ml_attr": {
                "type": "nominal",
                "num_vals": max(label_encoder.table.count(), 2),
            }
        }
        label = col(PREDICTION_COLUMN).alias("label", metadata=label_metadata)
        training_data = (
            _build_feature_hasher()
            .transform(label_encoder.encode(counts.frame))
            .select("features", label, "count")
        )
        classifier = DecisionTreeClassifier(
            maxDepth=TREE_DEPTH,
            weightCol="count",
            minWeightFractionPerNode=min(
                MIN_TRIPS_PER_LEAF / total_trips, 1 / 2**TREE_DEPTH
            ),
            rawPredictionCol="",
            probabilityCol="",
            seed=0,
        )
        return cls(classifier.fit(training_data), label_encoder)

    @property
    def commonest_type(self) -> str:
        return (
            self.types.table.filter(col("label_after_encoding") == 0)
            .first()
            .original_value
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_type``, which is always a type seen in training, even when features are missing."""
        scored = self.tree.transform(
            _build_feature_hasher().transform(trips.withColumns(_feature_columns()))
        )
        return self.types.decode(
            scored.select(*trips.columns, col("prediction").alias(PREDICTION_COLUMN))
        )


def evaluate_payment_model(
    trips: DataFrame, holdout_start: date, output_path: str
) -> Evaluation:
    """Train on labelled trips before ``holdout_start`` and evaluate on the rest against a majority-class baseline."""
    trips = replace_values(trips, {"payment_type": TYPO_CORRECTIONS["payment_type"]})
    actual = col("payment_type")
    is_training = is_true(
        actual.isNotNull()
        & (col(GREEN_PICKUP) < timestamp_ntz_literal(holdout_start.isoformat()))
    )
    if model := PaymentModel.fit(trips.filter(is_training)):
        predictions = model.predict(trips.filter(~is_training))
        majority_class = model.commonest_type
    else:
        predictions = trips.limit(0).withColumn(PREDICTION_COLUMN, actual)
        majority_class = None
    metrics = {
        "trips_with_type": count(actual),
        "model_accuracy": avg((actual == col(PREDICTION_COLUMN)).cast("int")),
        "commonest_type_accuracy": avg((actual == majority_class).cast("int")),
    }
    return write_evaluation(
        predictions.select(ROW_ID, "payment_type", PREDICTION_COLUMN),
        metrics,
        output_path,
    )


def _feature_columns() -> dict[str, Column]:
    def to_log2_bin(column: str) -> Column:
        return floor(log2(F.abs(column) + 1)).cast("double")

    return {
        "_rate_type": col("rate_type"),
        "_trip_type": col("trip_type"),
        "_vendor": col("vendor"),
        "_city": extract_city(col("pu_location")),
        "_tipped": col("tip_amount") != 0,
        "_refund": col("total_amount") < 0,
        "_tolled": col("tolls_amount") != 0,
        "_fare_size": to_log2_bin("fare_amount"),
        "_distance_size": to_log2_bin("trip_distance"),
    }


def _build_feature_hasher() -> FeatureHasher:
    """Build the feature hasher. Hashing needs no vocabulary and handles null and unseen values."""
    return FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(_feature_columns()),
        outputCol="features",
    )
