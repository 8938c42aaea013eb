"""Cross-check the library's solvers by fitting the same objectives with MLlib's ``LinearRegression``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.learning.experiment import Experiment
from farelane.learning.models import Candidate, LinearModel
from farelane.learning.scoring import Metrics
from farelane.runtime import run_concurrently, create_local_df
from farelane.schemas import MODEL_COLUMNS, TARGET

# L-BFGS stops earlier because each iteration scans the data; iterations on the normal equations do not.
_STOPPING = {
    "l-bfgs": {"maxIter": 100, "tol": 1e-8},
    "normal": {"maxIter": 10_000, "tol": 1e-15},
}

VECTOR_BYTES_PER_TASK = 64 * 2**20


def own_method(candidate: Candidate) -> str:
    return {"sgd": "gradient_descent", "ridge": "normal"}.get(
        candidate.family, "active_set"
    )


def mllib_method(candidate: Candidate) -> str:
    """Return the MLlib solver name. MLlib has no SGD regressor, so SGD candidates use L-BFGS on the same objective."""
    return "l-bfgs" if candidate.family == "sgd" else "normal"


def _repartition_for_vectors(rows: DataFrame, vector_bytes: int) -> DataFrame:
    """Hash-partition distinct rows into enough partitions to hold their feature vectors.

    Spark sizes input partitions by the stored data, but a vector is about 100 times larger than a stored row.
    """
    num_partitions = math.ceil(vector_bytes / VECTOR_BYTES_PER_TASK)
    if num_partitions <= 1:
        return rows
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism),
        *MODEL_COLUMNS,
    )


def fit_with_mllib(
    experiment: Experiment, candidates: Sequence[Candidate]
) -> list[LinearModel]:
    """Fit each candidate on the training split with the solver chosen by :func:`mllib_method`."""
    train_moments = experiment.moments("train")
    # Drop constant features: they make MLlib fall back from its exact solver, and their weights are zero anyway.
    varying_positions = train_moments.varying
    if not len(varying_positions):
        return [train_moments.mean_model()] * len(candidates)
    train_df = _repartition_for_vectors(
        experiment.rows("train"), train_moments.n * 8 * (len(varying_positions) + 1)
    )
    encoded_df = experiment.space.with_features(train_df, varying_positions)
    vectors_df = encoded_df.select(
        array_to_vector(F.col("features")).alias("features"), TARGET
    )
    target_std = math.sqrt(max(train_moments.covariance[-1, -1], 0.0))

    def fit(candidate: Candidate) -> LinearModel:
        l1, l2 = candidate.penalties(train_moments.n)
        # MLlib scales the target to unit variance, which effectively divides the L2 penalty by its standard deviation.
        reg_param = l1 + l2 * target_std
        mllib_model = LinearRegression(
            labelCol=TARGET,
            regParam=reg_param,
            elasticNetParam=l1 / reg_param if reg_param else 0.0,
            standardization=False,
            solver=mllib_method(candidate),
            **_STOPPING[mllib_method(candidate)],
        ).fit(vectors_df)
        weights = np.zeros(experiment.space.width)
        weights[varying_positions] = mllib_model.coefficients.toArray()
        return LinearModel.of(weights, mllib_model.intercept)

    # Cache the vectors: MLlib scans the data twice per fit and would rebuild each vector several times per scan.
    vectors_df.persist().count()
    try:
        return run_concurrently(
            experiment.spark, [partial(fit, candidate) for candidate in candidates]
        )
    finally:
        vectors_df.unpersist()


def _fit_with_both_solvers(
    experiment: Experiment, candidates: Sequence[Candidate]
) -> tuple[
    dict[Candidate, tuple[LinearModel, LinearModel]], dict[LinearModel, Metrics]
]:
    """Return each candidate's (farelane, MLlib) model pair and every model's validation metrics."""
    farelane_models = [experiment.fit(candidate) for candidate in candidates]
    mllib_models = fit_with_mllib(experiment, candidates)
    scores = experiment.score(farelane_models + mllib_models, "valid")["valid"]
    return dict(
        zip(candidates, zip(farelane_models, mllib_models, strict=True), strict=True)
    ), dict(zip(farelane_models + mllib_models, scores, strict=True))


def cross_check(experiment: Experiment, candidates: Sequence[Candidate]) -> DataFrame:
    """Compare each candidate's objective and validation RMSE under farelane (``*_first``) and MLlib (``*_second``).

    ``prediction_gap`` is the root mean square difference between their predictions on the training split.
    """
    model_pairs, scores = _fit_with_both_solvers(experiment, candidates)
    train_moments = experiment.moments("train")
    rows = []
    for candidate, (farelane_model, mllib_model) in model_pairs.items():
        coef_diff = farelane_model.error_vector - mllib_model.error_vector
        prediction_gap = math.sqrt(
            max(coef_diff @ train_moments.matrix @ coef_diff / train_moments.n, 0.0)
        )
        objectives = (
            experiment.objective(candidate, farelane_model),
            experiment.objective(candidate, mllib_model),
        )
        rows.append(
            (
                candidate.family,
                *objectives,
                scores[farelane_model].rmse,
                scores[mllib_model].rmse,
                prediction_gap,
            )
        )
    return create_local_df(
        experiment.spark,
        rows,
        "family string, objective_first double, objective_second double,"
        " valid_rmse_first double, valid_rmse_second double, prediction_gap double",
    )


def compare_scores(
    experiment: Experiment, candidates: Sequence[Candidate]
) -> DataFrame:
    """Return the method, validation metrics and non-zero weight count for each candidate and solver."""
    model_pairs, scores = _fit_with_both_solvers(experiment, candidates)
    rows = [
        (
            candidate.family,
            solver,
            get_method(candidate),
            *scores[model],
            model.weights_in_use,
        )
        for candidate, pair in model_pairs.items()
        for solver, get_method, model in zip(
            ("farelane", "mllib"), (own_method, mllib_method), pair, strict=True
        )
    ]
    schema = "family string, solver string, method string, n bigint, rmse double, mae double, r2 double, n_coef int"
    return create_local_df(experiment.spark, rows, schema)
