"""Regression metrics (RMSE, MAE, R squared) for one prediction column in SQL, or for many models in a single pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from farelane.functions.sql import literal, aliased_columns
from farelane.learning import kernels
from farelane.learning.features import FeatureSpace
from farelane.learning.models import LinearModel
from farelane.learning.moments import collect_cells, r_squared, sum_cells
from farelane.schemas import TARGET

_ERROR = f"(predicted_total - {TARGET})"
_MEAN_SQUARED_ERROR = f"avg({_ERROR} * {_ERROR})"
_ERROR_SIZES = {
    "n": "count(*)",
    "rmse": f"sqrt({_MEAN_SQUARED_ERROR})",
    "mae": f"avg(abs({_ERROR}))",
}

SEGMENT_DIMENSIONS = (
    "service_type",
    "rate_code_desc",
    "pu_borough",
    "pickup_hour",
    "month",
)


class Metrics(NamedTuple):
    """A model's regression metrics over ``n`` rows. Undefined metrics are ``None``."""

    n: int = 0
    rmse: float | None = None
    mae: float | None = None
    r2: float | None = None


def gain_pct(baseline: float | None, error: float | None) -> float | None:
    """Return the percentage reduction in error relative to the baseline."""
    return (
        100 * (baseline - error) / baseline if baseline and error is not None else None
    )


def metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n, rmse, mae, r2`` of ``predicted_total`` per group. ``r2`` is relative to the group mean."""
    r2 = f"CASE WHEN min({TARGET}) < max({TARGET}) THEN 1 - {_MEAN_SQUARED_ERROR} / var_pop({TARGET}) END"
    return predictions.groupBy(*keys).agg(*aliased_columns(**_ERROR_SIZES, r2=r2))


def error_metrics_by_group(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics per group, plus the mean actual and predicted totals to show bias."""
    mean_exprs = {
        "mean_actual": f"avg({TARGET})",
        "mean_predicted": "avg(predicted_total)",
    }
    return predictions.groupBy(*keys).agg(
        *aliased_columns(**_ERROR_SIZES, **mean_exprs)
    )


def errors_by_segment(
    predictions: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute :func:`error_metrics_by_group` per split and dimension value in a single aggregation."""
    stack_args = ", ".join(
        f"{literal(name)}, CAST({name} AS STRING)" for name in dimensions
    )
    stack_expr = f"stack({len(dimensions)}, {stack_args}) AS (dimension, segment)"
    unpivoted = predictions.selectExpr("split", stack_expr, TARGET, "predicted_total")
    return error_metrics_by_group(unpivoted, ["split", "dimension", "segment"])


def score_models(
    rows: DataFrame,
    space: FeatureSpace,
    models: Sequence[LinearModel],
    keys: Sequence[str],
) -> dict[tuple, list[Metrics]]:
    """Return the metrics of every model for each non-empty group."""
    summarize = partial(
        kernels.error_sums,
        error_vectors=np.array([model.error_vector for model in models]),
    )
    scores = {}
    for key, sums in collect_cells(
        sum_cells(rows, space, keys, summarize), 3 + 2 * len(models)
    ).items():
        n = round(sums[0])
        mean, mean_square, *errors = (sums[1:] / n).tolist()
        scores[key] = [
            Metrics(n, math.sqrt(mse), mae, r_squared(mse, mean, mean_square))
            for mae, mse in zip(
                errors[: len(models)], errors[len(models) :], strict=True
            )
        ]
    return scores
