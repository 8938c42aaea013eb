"""The fare models as a ``pyspark.ml`` stage, for use with MLlib's pipelines, evaluators and tuning tools."""

from __future__ import annotations

from dataclasses import asdict

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from farelane.functions.sql import with_columns
from farelane.learning.experiment import Experiment
from farelane.learning.imputation import impute, train_medians
from farelane.learning.models import FAMILIES, Candidate
from farelane.learning.quoting import FareModel
from farelane.learning.sgd import DEFAULT_SETTINGS, SgdSettings


def _serialize_settings(settings: SgdSettings | dict) -> dict:
    """Convert SGD settings to a dict that MLlib can persist."""
    return asdict(
        settings if isinstance(settings, SgdSettings) else SgdSettings(**settings)
    )


class FareRegressionModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Imputes missing feature values and adds ``predicted_total``."""

    fitted = Param(
        Params._dummy(), "fitted", "the fitted model as JSON", TypeConverters.toString
    )

    @keyword_only
    def __init__(self, *, fitted: str | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def fare_model(self) -> FareModel:
        return FareModel.from_json(self.getOrDefault(self.fitted))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.fare_model
        return model.predict(impute(dataset, model.medians))


class FareRegression(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation medians, preprocessing and one model on the full input dataset, scanning it several times."""

    family = Param(
        Params._dummy(),
        "family",
        f"one of {', '.join(FAMILIES)}",
        TypeConverters.toString,
    )
    alpha = Param(
        Params._dummy(), "alpha", "the strength of the penalty", TypeConverters.toFloat
    )
    l1Ratio = Param(
        Params._dummy(),
        "l1Ratio",
        "an elastic net's share of L1 penalty",
        TypeConverters.toFloat,
    )
    learningRate = Param(
        Params._dummy(),
        "learningRate",
        "the step of gradient descent",
        TypeConverters.toFloat,
    )
    sgdSettings = Param(
        Params._dummy(),
        "sgdSettings",
        "the other settings of gradient descent",
        _serialize_settings,
    )

    @keyword_only
    def __init__(
        self,
        *,
        family: str = "ridge",
        alpha: float = 1.0,
        l1Ratio: float = 0.5,
        learningRate: float = 0.001,
        sgdSettings: SgdSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__()
        self._setDefault(family="ridge", alpha=1.0, l1Ratio=0.5, learningRate=0.001)
        self._setDefault(sgdSettings=DEFAULT_SETTINGS)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FareRegressionModel:
        candidate = Candidate(
            *map(
                self.getOrDefault,
                (self.family, self.alpha, self.l1Ratio, self.learningRate),
            )
        )
        medians = train_medians(dataset)
        settings = SgdSettings(**self.getOrDefault(self.sgdSettings))
        experiment = Experiment(
            with_columns(impute(dataset, medians), split="'train'"), settings
        )
        fitted = FareModel(
            medians, experiment.space, experiment.fit(candidate), candidate
        )
        return FareRegressionModel(fitted=fitted.to_json())
