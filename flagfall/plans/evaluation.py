"""Persistence of a model's predictions and evaluation metrics on holdout trips."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from flagfall.sources.dataset import Dataset
from flagfall.sources.formats import Csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Saved predictions, with the model and baseline metrics keyed by name."""

    predictions: DataFrame
    scores: Mapping[str, float | None]


def write_evaluation(
    predictions: DataFrame, metrics: Mapping[str, Column], output_path: str
) -> Evaluation:
    """Write ``predictions``, then aggregate ``metrics`` over them into a one-row CSV named ``scores``."""
    predictions_dataset = Dataset(
        predictions.sparkSession, f"{output_path}/predictions"
    )
    metrics_dataset = Dataset(predictions.sparkSession, f"{output_path}/scores", Csv())
    predictions_dataset.write(predictions)
    metrics_dataset.write(
        predictions_dataset.read().agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    evaluation = Evaluation(
        predictions_dataset.read(), metrics_dataset.read().first().asDict()
    )
    log.info("Scores on held-back trips: %s", evaluation.scores)
    return evaluation
