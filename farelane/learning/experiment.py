"""Fit, tune and score models on one set of splits, sharing data scans across models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import DataFrame

from farelane.functions.sql import with_columns, is_in
from farelane.learning import sgd
from farelane.learning.features import FeatureSpace
from farelane.learning.models import Candidate, LinearModel
from farelane.learning.moments import Moments, moments_by
from farelane.learning.scoring import Metrics, score_models
from farelane.learning.solvers import solve
from farelane.runtime import run_concurrently

# Folds are blocks of consecutive months, so each fold is scored by a model not trained on that season.
FOLDS = (1, 2, 3)
FOLD_EXPR = "CASE WHEN month <= 4 THEN 1 WHEN month <= 8 THEN 2 ELSE 3 END"

TUNING_METHODS = ("holdout", "cv")


@dataclass(frozen=True)
class Trial:
    """A candidate's model fitted on the full training split, its RMSE per held-out fold and its validation metrics.

    ``slowed`` lists ``(feature, rate)`` pairs for which SGD used a lower learning rate than the candidate's.
    """

    number: int
    candidate: Candidate
    model: LinearModel
    fold_rmse: Sequence[float | None]
    holdout: Metrics = Metrics()
    slowed: Sequence[tuple[str, float]] = ()

    def rmse(self, method: str) -> float | None:
        """Return the holdout RMSE or the mean cross-validation RMSE, depending on the tuning method."""
        if method == "holdout":
            return self.holdout.rmse
        fold_scores = [rmse for rmse in self.fold_rmse if rmse is not None]
        return fmean(fold_scores) if fold_scores else None


def error_sort_key(error: float | None) -> float:
    """Return a sort key that ranks missing and NaN (diverged) errors last."""
    return math.inf if error is None or math.isnan(error) else error


def best_by_family(trials: Iterable[Trial], method: str) -> dict[str, Trial]:
    """Return each family's trial with the lowest RMSE under ``method``, keeping the first on a tie."""
    best_trials: dict[str, Trial] = {}
    for trial in trials:
        current_best = best_trials.setdefault(trial.candidate.family, trial)
        if error_sort_key(trial.rmse(method)) < error_sort_key(
            current_best.rmse(method)
        ):
            best_trials[trial.candidate.family] = trial
    return best_trials


class Experiment:
    """Fit and evaluate models on ``splits``, a materialised modelling table.

    Preprocessing is fitted on the training split only.
    """

    def __init__(
        self, splits: DataFrame, sgd_settings: sgd.SgdSettings = sgd.DEFAULT_SETTINGS
    ) -> None:
        self.spark = splits.sparkSession
        self.splits = splits
        self.sgd_settings = sgd_settings
        self.space = FeatureSpace.fit(self.rows("train"))
        self._fold_moments: dict[str, dict[int, Moments]] = {}

    def rows(self, *splits: str) -> DataFrame:
        return self.splits.filter(is_in("split", splits))

    def moments(self, *splits: str) -> Moments:
        """Return the combined moments of the splits. Results are cached, so each split is scanned at most once."""
        uncached = [split for split in splits if split not in self._fold_moments]
        if uncached:
            computed = moments_by(
                with_columns(self.rows(*uncached), fold=FOLD_EXPR),
                self.space,
                ["split", "fold"],
            )
            for split in uncached:
                self._fold_moments[split] = {
                    fold: computed[split, fold]
                    for fold in FOLDS
                    if (split, fold) in computed
                }
        return Moments.total(
            part for split in splits for part in self._fold_moments[split].values()
        )

    def baseline(self) -> LinearModel:
        """Return a baseline model that always predicts the training target mean."""
        return self.moments("train").mean_model()

    def fit(
        self, candidate: Candidate, splits: Sequence[str] = ("train",)
    ) -> LinearModel:
        """Fit a candidate on the union of the given splits, using the preprocessing fitted on the training split."""
        if candidate.family == "sgd":
            return sgd.fit_sgd(
                self.rows(*splits), self.space, candidate, self.sgd_settings
            ).model
        return solve(self.moments(*splits), candidate)

    def objective(self, candidate: Candidate, model: LinearModel) -> float:
        """Evaluate the candidate's objective function for ``model`` on the training split."""
        train_moments = self.moments("train")
        return candidate.objective(
            model, train_moments.mean_squared_error(model), train_moments.n
        )

    def score(
        self, models: Sequence[LinearModel], *splits: str
    ) -> dict[str, list[Metrics]]:
        """Compute every model's metrics on each split in a single pass."""
        scores = score_models(self.rows(*splits), self.space, models, ["split"])
        return {
            split: scores.get((split,), [Metrics()] * len(models)) for split in splits
        }

    def cross_validate(self, candidates: Sequence[Candidate]) -> list[Trial]:
        """Fit each candidate on the full training split and with each fold held out. Only training rows are read."""
        sgd_candidates = [
            candidate for candidate in candidates if candidate.family == "sgd"
        ]
        train_moments, sgd_fits = run_concurrently(
            self.spark,
            [lambda: self.moments("train"), lambda: self._descend(sgd_candidates)],
        )
        fold_moments = self._fold_moments["train"]

        def fit_excluding_fold(
            candidate: Candidate, held_out_fold: int | None
        ) -> LinearModel:
            if candidate.family == "sgd":
                return sgd_fits[held_out_fold][candidate].model
            return solve(
                Moments.total(
                    part for fold, part in fold_moments.items() if fold != held_out_fold
                ),
                candidate,
            )

        def score_fold(candidate: Candidate, fold: int) -> float | None:
            if fold not in fold_moments or fold_moments[fold].n == train_moments.n:
                return None
            return math.sqrt(
                fold_moments[fold].mean_squared_error(
                    fit_excluding_fold(candidate, fold)
                )
            )

        def get_reduced_rates(candidate: Candidate) -> list[tuple[str, float]]:
            rates = (
                self.space.by_name(sgd_fits[None][candidate].rates.tolist())
                if candidate in sgd_candidates
                else ()
            )
            return [
                (name, rate) for name, rate in rates if rate < candidate.learning_rate
            ]

        return [
            Trial(
                number,
                candidate,
                fit_excluding_fold(candidate, None),
                [score_fold(candidate, fold) for fold in FOLDS],
                slowed=get_reduced_rates(candidate),
            )
            for number, candidate in enumerate(candidates, 1)
        ]

    def tune(self, candidates: Sequence[Candidate]) -> list[Trial]:
        """Run :meth:`cross_validate`, then score all candidates on the validation split in a single pass."""
        trials = self.cross_validate(candidates)
        scores = self.score([trial.model for trial in trials], "valid")["valid"]
        return [
            replace(trial, holdout=holdout)
            for trial, holdout in zip(trials, scores, strict=True)
        ]

    def _descend(
        self, candidates: Sequence[Candidate]
    ) -> dict[int | None, dict[Candidate, sgd.SgdFit]]:
        """Return SGD fits keyed by held-out fold, with the fits on the full training split under ``None``."""
        if not candidates:
            return {}
        run_filters = {
            None: "true",
            **{fold: f"{FOLD_EXPR} != {fold}" for fold in FOLDS},
        }
        fits = sgd.fit_sgd_runs(
            self.rows("train"),
            self.space,
            candidates,
            list(run_filters.values()),
            self.sgd_settings,
        )
        return dict(zip(run_filters, fits, strict=True))
