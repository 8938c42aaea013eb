"""Gram matrices (moments) of the design matrix, the sufficient statistics for a least-squares fit.

One pass over the data produces a small matrix per group. The matrices are additive, so that pass serves every
penalty, cross-validation fold and refit (Friedman, Hastie and Tibshirani, J. Stat. Softw. 33, 2010).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from farelane.functions.sql import aliased_columns
from farelane.learning import kernels
from farelane.learning.features import FeatureSpace, NoTrainingRows
from farelane.learning.models import LinearModel
from farelane.schemas import to_ddl


def r_squared(
    mean_squared_error: float, mean: float, mean_square: float
) -> float | None:
    """Return the coefficient of determination (R^2), or ``None`` if the target is constant."""
    variance = mean_square - mean * mean
    return (
        float(1 - mean_squared_error / variance)
        if variance > 1e-13 * mean_square
        else None
    )


@dataclass(frozen=True, eq=False)
class Moments:
    """The Gram matrix ``X.T @ X``, where each row of ``X`` is ``[features, 1, target]``."""

    matrix: np.ndarray

    @classmethod
    def total(cls, parts: Iterable[Moments]) -> Moments:
        """Sum partial moments into the moments of the combined dataset."""
        matrices = [part.matrix for part in parts]
        if not matrices:
            raise NoTrainingRows("there are no rows to fit on")
        return cls(np.sum(matrices, axis=0))

    @property
    def n(self) -> int:
        return round(self.matrix[-2, -2])

    @property
    def means(self) -> np.ndarray:
        """The column means of the design matrix."""
        return self.matrix[-2] / self.n

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance of the design matrix columns."""
        return self.matrix / self.n - np.outer(self.means, self.means)

    @property
    def varying(self) -> np.ndarray:
        """The positions of the non-constant features, allowing for floating-point error."""
        return np.flatnonzero(
            self.covariance.diagonal()[:-2]
            > 1e-13 * self.matrix.diagonal()[:-2] / self.n
        )

    def mean_model(self) -> LinearModel:
        """Return an intercept-only model that predicts the target mean."""
        return LinearModel(np.zeros(len(self.matrix) - 2), float(self.means[-1]))

    def mean_squared_error(self, model: LinearModel) -> float:
        error_vector = model.error_vector
        return max(float(error_vector @ self.matrix @ error_vector) / self.n, 0.0)

    def r_squared(self, model: LinearModel) -> float | None:
        return r_squared(
            self.mean_squared_error(model), self.means[-1], self.matrix[-1, -1] / self.n
        )


def sum_cells(
    df: DataFrame,
    space: FeatureSpace,
    keys: Sequence[str],
    summarize: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Aggregate an additive summary of each group's design matrix into ``keys, cell, total`` rows.

    Each partition is pre-aggregated, so only summaries are shuffled, even when the groups are skewed.
    """
    compact_df = space.compact(df, keys)
    schema = to_ddl(
        {**dict(compact_df.dtypes[: len(keys)]), "cell": "bigint", "total": "double"}
    )
    sum_partition = partial(
        kernels.sum_by_group, keys=list(keys), width=space.width, summarize=summarize
    )
    return (
        compact_df.mapInArrow(sum_partition, schema)
        .groupBy(*keys, "cell")
        .agg(*aliased_columns(total="sum(total)"))
    )


def collect_cells(cells_df: DataFrame, size: int) -> dict[tuple, np.ndarray]:
    """Collect the output of :func:`sum_cells` to the driver as one flat array per group.

    Intended for low-cardinality keys such as split, fold or month.
    """
    summaries = defaultdict(lambda: np.zeros(size))
    for *key, cell, total in zip(*cells_df.toArrow().to_pydict().values(), strict=True):
        summaries[tuple(key)][cell] = total
    return dict(sorted(summaries.items()))


def moment_cells(df: DataFrame, space: FeatureSpace, keys: Sequence[str]) -> DataFrame:
    """Return each group's moments as a DataFrame that can be stored and updated incrementally."""
    return sum_cells(df, space, keys, kernels.cross_products)


def collect_moments(cells_df: DataFrame, space: FeatureSpace) -> dict[tuple, Moments]:
    """Collect the output of :func:`moment_cells` as one symmetric matrix per group."""
    size = space.width + 2
    upper_triangles = {
        key: flat.reshape(size, size)
        for key, flat in collect_cells(cells_df, size * size).items()
    }
    return {
        key: Moments(upper + np.triu(upper, 1).T)
        for key, upper in upper_triangles.items()
    }


def moments_by(
    df: DataFrame, space: FeatureSpace, keys: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of each non-empty group in a single pass, sorted by key."""
    return collect_moments(moment_cells(df, space, keys), space)
