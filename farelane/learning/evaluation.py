"""Model evaluation: per-split metrics, baseline comparison, final refit and monthly backtesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farelane.functions.sql import with_columns, literal
from farelane.learning.experiment import Experiment, best_by_family
from farelane.learning.models import EXACT_GRID, RIDGE, Candidate, LinearModel
from farelane.learning.moments import Moments, moments_by
from farelane.learning.scoring import Metrics, gain_pct, metrics, score_models
from farelane.learning.solvers import solve
from farelane.runtime import run_concurrently, create_local_df
from farelane.schemas import TARGET

SPLIT_METRICS_SCHEMA = "split string, n bigint, rmse double, mae double, r2 double"
REFIT_SPLITS = ("train", "valid")


def score_mean_baseline(train_df: DataFrame, eval_df: DataFrame) -> DataFrame:
    """Return the training target mean and its metrics as a constant prediction on ``eval_df``."""
    train_mean = train_df.selectExpr(f"avg({TARGET})").collect()[0][0]
    mean_expr = f"CAST({literal(train_mean)} AS DOUBLE)"
    return metrics(with_columns(eval_df, predicted_total=mean_expr)).selectExpr(
        f"{mean_expr} AS train_mean", "*"
    )


def evaluate_splits(experiment: Experiment, candidate: Candidate = RIDGE) -> DataFrame:
    """Fit a candidate on the training split and score it on each non-empty split."""
    return metrics(
        experiment.space.with_prediction(experiment.splits, experiment.fit(candidate)),
        ["split"],
    )


def refit_tuned(
    experiment: Experiment, candidates: Sequence[Candidate] = EXACT_GRID
) -> dict[Candidate, LinearModel]:
    """Refit each family's best cross-validated candidate on the combined training and validation splits.

    Preprocessing is not refitted.
    """
    experiment.moments(*REFIT_SPLITS)
    best_trials = best_by_family(experiment.cross_validate(candidates), "cv").values()
    return {
        trial.candidate: experiment.fit(trial.candidate, REFIT_SPLITS)
        for trial in best_trials
    }


def evaluate_test_gains(
    experiment: Experiment, models: dict[Candidate, LinearModel]
) -> DataFrame:
    """Return each model's test metrics and its percentage gain over the baseline's validation and test errors."""
    scores = experiment.score(
        [experiment.baseline(), *models.values()], "valid", "test"
    )
    rows = [
        (
            candidate.family,
            split,
            *test_metrics,
            baseline.rmse,
            baseline.mae,
            gain_pct(baseline.rmse, test_metrics.rmse),
            gain_pct(baseline.mae, test_metrics.mae),
        )
        for candidate, test_metrics in zip(models, scores["test"][1:], strict=True)
        for split, (baseline, *_) in scores.items()
    ]
    return create_local_df(
        experiment.spark,
        rows,
        "family string, baseline_split string, n bigint, rmse double, mae double, r2 double,"
        " baseline_rmse double, baseline_mae double, rmse_gain_pct double, mae_gain_pct double",
    )


def compare_sample_to_full_fit(
    splits: DataFrame, sample_df: DataFrame, candidate: Candidate = RIDGE
) -> DataFrame:
    """Compare the validation RMSE of models fitted on a sample and on the full training split.

    ``sample_df`` holds distinct training rows, with the number of occurrences of each in ``copies``.
    """
    validation_df = splits.filter("split = 'valid'")

    def fit_and_score(df: DataFrame) -> Metrics:
        experiment = Experiment(df)
        return Metrics(
            *metrics(
                experiment.space.with_prediction(
                    validation_df, experiment.fit(candidate)
                )
            ).collect()[0]
        )

    n_sampled, n_fitted = sample_df.selectExpr("sum(copies)", "count(*)").collect()[0]
    if n_fitted == splits.filter("split = 'train'").count():
        sample_metrics = full_metrics = fit_and_score(splits)
    else:
        sample_metrics, full_metrics = run_concurrently(
            splits.sparkSession,
            [lambda: fit_and_score(sample_df), lambda: fit_and_score(splits)],
        )
    return create_local_df(
        splits.sparkSession,
        [(n_sampled, n_fitted, full_metrics.n, sample_metrics.rmse, full_metrics.rmse)],
        "sampled_rows bigint, fitted_rows bigint, n_valid bigint, sample_rmse double, full_rmse double",
    )


def backtest(experiment: Experiment, candidate: Candidate = RIDGE) -> DataFrame:
    """Compare expanding-window retraining with a static model for each month after the training period.

    The first pass computes monthly moments, whose cumulative sums are used to fit all models. The second scores them.
    """
    monthly_moments = moments_by(
        experiment.splits, experiment.space, ["year", "month", "split"]
    )
    static_model = solve(
        Moments.total(
            part for (*_, split), part in monthly_moments.items() if split == "train"
        ),
        candidate,
    )
    prior_moments = {
        (year, month): Moments.total(
            part for key, part in monthly_moments.items() if key[:2] < (year, month)
        )
        for year, month, split in monthly_moments
        if split != "train"
    }
    models = [
        static_model,
        *(solve(moments, candidate) for moments in prior_moments.values()),
    ]
    scores = score_models(
        experiment.rows("valid", "test"), experiment.space, models, ["year", "month"]
    )
    rows = []
    for model_index, (period, moments) in enumerate(prior_moments.items(), 1):
        static = scores[period][0]
        retrained = scores[period][model_index]
        rows.append(
            (
                *period,
                moments.n,
                static.n,
                retrained.rmse,
                retrained.mae,
                static.rmse,
                static.mae,
            )
        )
    return create_local_df(
        experiment.spark,
        rows,
        "year int, month int, n_fit bigint, n bigint,"
        " retrained_rmse double, retrained_mae double, static_rmse double, static_mae double",
    )
