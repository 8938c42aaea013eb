"""A fitted pipeline that predicts total fares for raw trips and can be saved as JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from farelane import files
from farelane.learning.experiment import Experiment
from farelane.learning.features import FeatureSpace
from farelane.learning.imputation import impute, pickup_features, train_medians
from farelane.learning.models import RIDGE, Candidate, LinearModel
from farelane.runtime import run_concurrently


@dataclass(frozen=True)
class FareModel:
    """A fitted linear model with its imputation medians, preprocessing and hyperparameters."""

    medians: Mapping[str, float]
    space: FeatureSpace
    model: LinearModel
    candidate: Candidate

    @classmethod
    def fit(cls, splits: DataFrame, candidate: Candidate = RIDGE) -> FareModel:
        """Fit the medians, preprocessing and model on the training rows of the materialised ``splits`` table."""

        def fit_model() -> tuple[FeatureSpace, LinearModel]:
            experiment = Experiment(splits)
            return experiment.space, experiment.fit(candidate)

        train_df = splits.filter("split = 'train'")
        medians, space_and_model = run_concurrently(
            splits.sparkSession, [lambda: train_medians(train_df), fit_model]
        )
        return cls(medians, *space_and_model, candidate)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_total`` to a DataFrame whose numeric features have no missing values."""
        return self.space.with_prediction(df, self.model)

    def quote(self, trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
        """Return the imputed features and predicted total for each unified trip in a batch or streaming DataFrame.

        The metered distance is assumed to be known at pickup; a live quote would use the planned route distance.
        """
        return self.predict(impute(pickup_features(trips_df, zones_df), self.medians))

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist, indent=2)

    @classmethod
    def from_json(cls, text: str) -> FareModel:
        payload = json.loads(text)
        model = LinearModel(
            np.array(payload["model"]["weights"]), payload["model"]["intercept"]
        )
        return cls(
            payload["medians"],
            FeatureSpace(**payload["space"]),
            model,
            Candidate(**payload["candidate"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.create_text(spark, path, self.to_json())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FareModel:
        text = files.read_text(spark, path)
        if text is None:
            raise FileNotFoundError(path)
        return cls.from_json(text)
