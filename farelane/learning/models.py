"""Linear models, their hyperparameters and the search grids used for tuning."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

FAMILIES = ("sgd", "ridge", "lasso", "elastic_net")

# Weights with a magnitude below this threshold are treated as zero.
ZERO_WEIGHT = 1e-10


@dataclass(frozen=True)
class Candidate:
    """A model family and its hyperparameters. With RSS the residual sum of squares over n rows, each minimises:

    - ridge: RSS + alpha * sum(w^2)
    - lasso: RSS / 2n + alpha * sum(|w|)
    - elastic_net: RSS / 2n + alpha * l1_ratio * sum(|w|) + alpha * (1 - l1_ratio) * sum(w^2) / 2
    - sgd: RSS / 2n + alpha * sum(w^2) / 2, with one update per row at ``learning_rate``

    The intercept is never penalised.
    """

    family: str
    alpha: float
    l1_ratio: float | None = None
    learning_rate: float | None = None

    def __post_init__(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(f"family must be one of {FAMILIES}, not {self.family!r}")
        if self.alpha < 0:
            raise ValueError("alpha must not be negative")
        if self.family == "elastic_net" and not (
            self.l1_ratio is not None and 0 <= self.l1_ratio <= 1
        ):
            raise ValueError("an elastic net needs an l1_ratio from 0 to 1")
        if self.family == "sgd" and not (self.learning_rate or 0) > 0:
            raise ValueError("gradient descent needs a positive learning_rate")
        if self.family == "sgd" and self.learning_rate * self.alpha >= 1:
            raise ValueError(
                "learning_rate * alpha must be below 1, or a single step wipes out the weights"
            )

    def penalties(self, n: int) -> tuple[float, float]:
        """Return ``(l1, l2)`` for the equivalent objective RSS / 2n + l1 * sum(|w|) + l2 * sum(w^2) / 2."""
        if self.family == "ridge":
            return 0.0, self.alpha / n
        l1_ratio = {"sgd": 0.0, "lasso": 1.0, "elastic_net": self.l1_ratio}[self.family]
        return self.alpha * l1_ratio, self.alpha * (1 - l1_ratio)

    def objective(self, model: LinearModel, mean_squared_error: float, n: int) -> float:
        """Evaluate this family's objective function for a model with the given mean squared error on n rows."""
        l1, l2 = self.penalties(n)
        mean_loss = (
            mean_squared_error / 2
            + l1 * np.abs(model.weights).sum()
            + l2 * model.weights @ model.weights / 2
        )
        return float(mean_loss * 2 * n if self.family == "ridge" else mean_loss)


RIDGE = Candidate("ridge", 1.0)
LASSO = Candidate("lasso", 1.0)
ELASTIC_NET = Candidate("elastic_net", 1.0, l1_ratio=0.5)
SGD = Candidate("sgd", 0.0001, learning_rate=0.001)

# Hyperparameter search grids.
EXACT_GRID = (
    *(Candidate("ridge", alpha) for alpha in (0.01, 0.1, 1.0, 10.0, 100.0)),
    *(Candidate("lasso", alpha) for alpha in (0.01, 0.1, 1.0, 10.0)),
    *(
        Candidate("elastic_net", alpha, ratio)
        for alpha, ratio in product((0.1, 1.0, 10.0), (0.3, 0.5, 0.7))
    ),
)
SGD_GRID = tuple(
    Candidate("sgd", alpha, learning_rate=rate)
    for rate, alpha in product((0.001, 0.01), (0.0001, 0.001, 0.01))
)
FULL_GRID = (*EXACT_GRID, *SGD_GRID)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model that predicts ``features @ weights + intercept``."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def of(cls, weights: np.ndarray, intercept: float) -> LinearModel:
        """Create a model with negligible coefficients set to exactly 0."""
        return cls(
            np.where(np.abs(weights) < ZERO_WEIGHT, 0.0, weights),
            0.0 if abs(intercept) < ZERO_WEIGHT else float(intercept),
        )

    @property
    def weights_in_use(self) -> int:
        return int(np.count_nonzero(self.weights))

    @property
    def error_vector(self) -> np.ndarray:
        """The vector whose dot product with a design matrix row ``[features, 1, target]`` is the prediction error."""
        return np.append(self.weights, (self.intercept, -1.0))
