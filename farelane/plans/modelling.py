"""Plans for training, tuning and evaluating linear models that predict a trip's total amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.sql import with_columns, literal
from farelane.jobs.price import price_landing_trips
from farelane.jobs.train import train_fare_model
from farelane.learning import evaluation, scoring, selection, sgd
from farelane.learning.experiment import Experiment
from farelane.learning.features import FeatureSpace
from farelane.learning.mllib import compare_scores, cross_check
from farelane.learning.models import (
    ELASTIC_NET,
    EXACT_GRID,
    LASSO,
    RIDGE,
    SGD,
    SGD_GRID,
    Candidate,
)
from farelane.learning.quoting import FareModel
from farelane.operators.splits import deduplicate_with_counts
from farelane.plans.profiling import ROWS_PER_MONTH
from farelane.plans.workspace import raw_layer, read_split_rows, stored_splits
from farelane.runtime import (
    run_concurrently,
    materialize,
    scratch_path,
    create_local_df,
)
from farelane.schemas import SPLIT_YEARS
from farelane.sources.snapshot import Snapshot
from farelane.sources.split_cache import SplitSettings

_RIDGE_AND_LASSO = [
    candidate for candidate in EXACT_GRID if candidate.family in ("ridge", "lasso")
]
_CANDIDATE_COLUMNS = ("candidate", "family", "alpha", "l1_ratio")


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the training-mean baseline on the validation split."""
    return evaluation.score_mean_baseline(
        read_split_rows(spark, data_dir, "train"),
        read_split_rows(spark, data_dir, "valid"),
    )


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge (L2) model and return its coefficients."""
    return _run_exact_fit(spark, data_dir, RIDGE).drop("objective")


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso (L1) model and return its coefficients and objective value."""
    return _run_exact_fit(spark, data_dir, LASSO)


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net (L1 and L2) model and return its coefficients and objective value."""
    return _run_exact_fit(spark, data_dir, ELASTIC_NET)


def fit_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SGD model with early stopping and return its coefficients, epoch count and training R-squared."""
    space, result = _run_sgd(spark, data_dir)
    rows = [
        (*coef_row, len(result.history), result.moments.r_squared(result.model))
        for coef_row in space.coefficients(result.model)
    ]
    return create_local_df(
        spark, rows, "feature string, coef double, epochs int, train_r2 double"
    )


def sgd_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout loss per epoch, for diagnosing SGD convergence and early stopping."""
    _, result = _run_sgd(spark, data_dir)
    schema = "epoch int, train_mse double, holdout_mse double, improved boolean, stale_epochs int"
    return create_local_df(spark, result.history, schema)


def solver_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the objective values and errors of the ridge, lasso and elastic net fits against MLlib."""
    return cross_check(
        Experiment(stored_splits(spark, data_dir, "train", "valid")),
        [RIDGE, LASSO, ELASTIC_NET],
    )


def mllib_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Farelane and MLlib validation metrics for all four model families."""
    experiment = Experiment(stored_splits(spark, data_dir, "train", "valid"))
    return compare_scores(experiment, [SGD, RIDGE, LASSO, ELASTIC_NET])


def predict_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ridge model's prediction to every row of the three splits."""
    experiment = Experiment(stored_splits(spark, data_dir))
    return experiment.space.with_prediction(experiment.splits, experiment.fit(RIDGE))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's RMSE, MAE and R-squared on each split."""
    return evaluation.evaluate_splits(Experiment(stored_splits(spark, data_dir)))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the ridge model's validation and test error by service, rate code, borough, hour and month."""
    return scoring.errors_by_segment(
        predict_totals(spark, data_dir).filter("split != 'train'")
    )


def score_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the total for every raw trip, including incomplete records, from features available at pickup."""
    raw = raw_layer(spark, data_dir)
    return FareModel.fit(stored_splits(spark, data_dir, "train")).quote(
        raw.unified(), raw.zones
    )


def grid_search_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge, lasso and elastic net grid on the training split and evaluate it on the validation split."""
    trials = Experiment(stored_splits(spark, data_dir, "train", "valid")).tune(
        EXACT_GRID
    )
    results_df = selection.search_results(spark, trials)
    return results_df.selectExpr(
        *_CANDIDATE_COLUMNS, "rmse", "mae", "r2", "is_best_holdout AS is_best"
    )


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the ridge, lasso and elastic net grid on three folds of consecutive training months."""
    trials = Experiment(stored_splits(spark, data_dir, "train")).cross_validate(
        EXACT_GRID
    )
    rmse_columns = ("fold1_rmse", "fold2_rmse", "fold3_rmse", "mean_rmse")
    return selection.search_results(spark, trials).selectExpr(
        *_CANDIDATE_COLUMNS, *rmse_columns, "is_best_cv AS is_best"
    )


def grid_search_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout scores, cross-validation scores and effective learning rates for the six SGD candidates."""
    trials = Experiment(stored_splits(spark, data_dir, "train", "valid")).tune(SGD_GRID)
    return selection.search_results(spark, trials).drop("l1_ratio")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baseline and the eight tuned models on the validation split and flag the best one."""
    return selection.Leaderboard.of(
        Experiment(stored_splits(spark, data_dir, "train", "valid"))
    ).table(spark)


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by coefficient magnitude for the tuned ridge and lasso models."""
    experiment = Experiment(stored_splits(spark, data_dir, "train", "valid"))
    return selection.largest_weights(
        spark, experiment.space, experiment.tune(_RIDGE_AND_LASSO)
    )


def coefficient_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zero coefficients in the tuned ridge and lasso models."""
    experiment = Experiment(stored_splits(spark, data_dir, "train", "valid"))
    return selection.sparsity(spark, experiment.tune(_RIDGE_AND_LASSO))


def refit_train_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each tuned model family on the training and validation splits and return the final coefficients."""
    experiment = Experiment(stored_splits(spark, data_dir, *evaluation.REFIT_SPLITS))
    row_count = experiment.moments(*evaluation.REFIT_SPLITS).n
    rows = [
        (candidate.family, candidate.alpha, candidate.l1_ratio, row_count, *coef_row)
        for candidate, model in evaluation.refit_tuned(experiment).items()
        for coef_row in experiment.space.coefficients(model)
    ]
    schema = "family string, alpha double, l1_ratio double, n bigint, feature string, coef double"
    return create_local_df(spark, rows, schema)


def evaluate_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refitted model's test metrics and its improvement over the mean baseline."""
    experiment = Experiment(stored_splits(spark, data_dir))
    return evaluation.evaluate_test_gains(
        experiment, evaluation.refit_tuned(experiment)
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly expanding-window retraining of the ridge model against training it once."""
    return evaluation.backtest(Experiment(stored_splits(spark, data_dir)))


def fit_on_monthly_sample(
    spark: SparkSession, data_dir: str, rows_per_month: int = ROWS_PER_MONTH
) -> DataFrame:
    """Compare the validation error of ridge models fitted on a per-month sample and on the full training split."""
    obt = raw_layer(spark, data_dir).obt()
    settings = SplitSettings(
        {"train": SPLIT_YEARS["train"]}, rows_per_month=rows_per_month
    )
    full_df, sample_df = run_concurrently(
        spark,
        [
            lambda: stored_splits(spark, data_dir, "train", "valid"),
            lambda: materialize(
                deduplicate_with_counts(settings.select(obt)), "sample"
            ),
        ],
    )
    return evaluation.compare_sample_to_full_fit(full_df, sample_df)


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return a one-row summary with the best of 24 candidates and its test metrics."""
    return train_fare_model(
        raw_layer(spark, data_dir).obt(), scratch_path(spark, "cache")
    ).summary()


def deploy_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best model, then reload it to price the trips in the landing zone."""
    snapshot = Snapshot(spark, data_dir)
    model_path = scratch_path(spark, "model.json")
    train_fare_model(
        snapshot.raw_layer().obt(), scratch_path(spark, "cache"), model_path=model_path
    )
    return price_landing_trips(model_path, snapshot.landing(), snapshot.zones())


def _run_exact_fit(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> DataFrame:
    experiment = Experiment(stored_splits(spark, data_dir, "train"))
    model = experiment.fit(candidate)
    coefficients_df = create_local_df(
        spark, experiment.space.coefficients(model), "feature string, coef double"
    )
    return with_columns(
        coefficients_df, objective=literal(experiment.objective(candidate, model))
    )


def _run_sgd(spark: SparkSession, data_dir: str) -> tuple[FeatureSpace, sgd.SgdFit]:
    train_df = stored_splits(spark, data_dir, "train")
    space = FeatureSpace.fit(train_df)
    return space, sgd.fit_sgd(train_df, space, SGD)
