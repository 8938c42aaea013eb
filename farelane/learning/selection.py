"""Model selection: hyperparameter search results, the leaderboard and coefficient reports for the tuned models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from farelane.learning.experiment import (
    TUNING_METHODS,
    Experiment,
    Trial,
    best_by_family,
    error_sort_key,
)
from farelane.learning.features import FeatureSpace
from farelane.learning.models import FULL_GRID, Candidate
from farelane.learning.scoring import Metrics
from farelane.runtime import create_local_df

BASELINE = "baseline"


def search_results(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its hyperparameters, holdout and CV scores, and best-in-family flags.

    ``lowest_rate`` and ``slowed_features`` show where gradient descent used a rate below ``learning_rate``.
    """
    best_trial_numbers = [
        {trial.number for trial in best_by_family(trials, method).values()}
        for method in TUNING_METHODS
    ]
    rows = [
        (
            trial.number,
            *astuple(trial.candidate),
            *trial.holdout[1:],
            *trial.fold_rmse,
            trial.rmse("cv"),
            *(trial.number in numbers for numbers in best_trial_numbers),
            min(
                (rate for _, rate in trial.slowed),
                default=trial.candidate.learning_rate,
            ),
            ", ".join(f"{name} at {rate:.3g}" for name, rate in trial.slowed),
        )
        for trial in trials
    ]
    return create_local_df(
        spark,
        rows,
        "candidate int, family string, alpha double, l1_ratio double, learning_rate double,"
        " rmse double, mae double, r2 double, fold1_rmse double, fold2_rmse double, fold3_rmse double,"
        " mean_rmse double, is_best_holdout boolean, is_best_cv boolean, lowest_rate double, slowed_features string",
    )


def tuned_models(trials: Sequence[Trial]) -> dict[str, Trial]:
    """Return the best trial per family and tuning method, keyed by names such as ``ridge_holdout`` and ``ridge_cv``."""
    return {
        f"{family}_{method}": trial
        for method in TUNING_METHODS
        for family, trial in best_by_family(trials, method).items()
    }


@dataclass(frozen=True)
class Leaderboard:
    """The tuned models and the mean baseline, all scored on the validation split.

    ``place`` is the 1-based rank of the model to select, excluding the baseline. It defaults to the best model.
    """

    models: dict[str, Trial]
    baseline: Metrics
    place: int = 1

    @classmethod
    def of(
        cls,
        experiment: Experiment,
        candidates: Sequence[Candidate] = FULL_GRID,
        place: int = 1,
    ) -> Leaderboard:
        """Tune the candidates by holdout and cross-validation, scoring them and the baseline in a single pass."""
        trials = experiment.cross_validate(candidates)
        baseline, *scores = experiment.score(
            [experiment.baseline(), *(t.model for t in trials)], "valid"
        )["valid"]
        scored_trials = [
            replace(trial, holdout=holdout)
            for trial, holdout in zip(trials, scores, strict=True)
        ]
        return cls(tuned_models(scored_trials), baseline, place)

    @property
    def ranking(self) -> list[str]:
        """Model names, including the baseline, sorted by ascending RMSE."""
        rmse_by_model = {
            BASELINE: self.baseline.rmse,
            **{name: trial.holdout.rmse for name, trial in self.models.items()},
        }
        return sorted(
            rmse_by_model, key=lambda name: (error_sort_key(rmse_by_model[name]), name)
        )

    @property
    def selected(self) -> str:
        return [name for name in self.ranking if name != BASELINE][self.place - 1]

    @property
    def candidate_to_refit(self) -> Candidate:
        """The selected model family with its cross-validated hyperparameters."""
        return self.models[
            f"{self.models[self.selected].candidate.family}_cv"
        ].candidate

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per model in rank order, with its hyperparameters, metrics and nonzero coefficient count."""
        entries = {BASELINE: (BASELINE, None, None, None, *self.baseline[1:], 0)}
        for name, trial in self.models.items():
            entries[name] = (
                *astuple(trial.candidate),
                *trial.holdout[1:],
                trial.model.weights_in_use,
            )
        return create_local_df(
            spark,
            [
                (name, *entries[name], rank, name == self.selected)
                for rank, name in enumerate(self.ranking, 1)
            ],
            "model string, family string, alpha double, l1_ratio double, learning_rate double,"
            " rmse double, mae double, r2 double, n_coef int, rank int, is_selected boolean",
        )


def largest_weights(
    spark: SparkSession, space: FeatureSpace, trials: Sequence[Trial], k: int = 20
) -> DataFrame:
    """Return each tuned model's top ``k`` coefficients by absolute value, breaking ties by feature index."""
    rows = []
    for name, trial in tuned_models(trials).items():
        ranked = sorted(
            space.coefficients(trial.model)[:-1], key=lambda coef: -abs(coef[1])
        )
        rows += [
            (name, trial.candidate.alpha, rank, *coef)
            for rank, coef in enumerate(ranked[:k], 1)
        ]
    return create_local_df(
        spark, rows, "model string, alpha double, rank int, feature string, coef double"
    )


def sparsity(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return the count and percentage of zero coefficients in each tuned model."""
    rows = []
    for name, trial in tuned_models(trials).items():
        n_features = len(trial.model.weights)
        n_zero = n_features - trial.model.weights_in_use
        rows.append(
            (name, trial.candidate.alpha, n_features, n_zero, 100 * n_zero / n_features)
        )
    return create_local_df(
        spark,
        rows,
        "model string, alpha double, n_features int, n_zero int, sparsity_pct double",
    )
