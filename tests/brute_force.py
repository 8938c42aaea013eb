"""In-memory reference implementation of model training, used to verify the Spark jobs."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pandas as pd

from farelane.learning.models import Candidate
from farelane.plans.profiling_sql import MODEL_SPLITS
from farelane.schemas import NUMERIC_FEATURES
from tests.comparison import run_sql


class Encoder:
    """Standard scaling, one-hot encoding and polynomial features, fitted on ``train``."""

    def __init__(self, train: pd.DataFrame) -> None:
        numeric = train[list(NUMERIC_FEATURES)].to_numpy(float)
        self.center = numeric.mean(axis=0)
        self.scale = np.where(np.ptp(numeric, axis=0) > 0, numeric.std(axis=0), 1)
        zone_counts = Counter(train.pu_zone)
        self.zones = sorted(zone_counts, key=lambda zone: (-zone_counts[zone], zone))[
            :20
        ]
        self.levels = [
            (name, value)
            for name, values in self._texts(train).items()
            for value in sorted(set(values))
        ]
        self.names = [
            *NUMERIC_FEATURES,
            *(f"{name}={value}" for name, value in self.levels),
            "trip_distance^2",
            "trip_distance*pickup_hour",
            "pickup_hour^2",
        ]

    def _texts(self, rows: pd.DataFrame) -> dict[str, pd.Series]:
        return {
            "service_type": rows.service_type,
            "vendor_id": rows.vendor_id.map(
                lambda code: (
                    "Unknown" if pd.isna(code) else str(code).removesuffix(".0")
                )
            ),
            "rate_code_desc": rows.rate_code_desc,
            "pu_borough": rows.pu_borough,
            "pu_zone_topk": rows.pu_zone.where(rows.pu_zone.isin(self.zones), "Other"),
        }

    def __call__(self, rows: pd.DataFrame) -> np.ndarray:
        scaled = (
            rows[list(NUMERIC_FEATURES)].to_numpy(float) - self.center
        ) / self.scale
        distance = scaled[:, 0]
        hour = scaled[:, 2]
        categorical = self._texts(rows)
        one_hot = [
            (categorical[name] == value).to_numpy(float) for name, value in self.levels
        ]
        return np.column_stack(
            [scaled, *one_hot, distance**2, distance * hour, hour**2]
        )


def objective(
    x: np.ndarray, y: np.ndarray, coefficients: np.ndarray, candidate: Candidate
) -> float:
    weights = coefficients[:-1]
    sse = np.square(predict(x, coefficients) - y).sum()
    if candidate.family == "ridge":
        return sse + candidate.alpha * weights @ weights
    l1_ratio = 1.0 if candidate.family == "lasso" else candidate.l1_ratio
    penalty = l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) * weights @ weights / 2
    return sse / (2 * len(y)) + candidate.alpha * penalty


def fit(x: np.ndarray, y: np.ndarray, candidate: Candidate) -> np.ndarray:
    """Return the weights, then the intercept. Uses least squares for ridge, otherwise accelerated proximal gradient."""
    x_centered = x - x.mean(axis=0)
    y_centered = y - y.mean()
    n_features = x.shape[1]
    if candidate.family == "ridge":
        x_augmented = np.vstack(
            [x_centered, np.sqrt(candidate.alpha) * np.eye(n_features)]
        )
        weights = np.linalg.lstsq(
            x_augmented, np.append(y_centered, np.zeros(n_features)), rcond=None
        )[0]
    else:
        l1_ratio = 1.0 if candidate.family == "lasso" else candidate.l1_ratio
        hessian = x_centered.T @ x_centered / len(y) + candidate.alpha * (
            1 - l1_ratio
        ) * np.eye(n_features)
        cov_xy = x_centered.T @ y_centered / len(y)
        step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
        weights = np.zeros(n_features)
        lookahead = np.zeros(n_features)
        momentum_steps = 0
        for _ in range(200_000):
            unthresholded = lookahead + step_size * (cov_xy - hessian @ lookahead)
            new_weights = np.sign(unthresholded) * np.maximum(
                np.abs(unthresholded) - step_size * candidate.alpha * l1_ratio, 0
            )
            if np.abs(new_weights - lookahead).max() < 1e-11 * step_size:
                break
            momentum_steps = (
                0
                if (lookahead - new_weights) @ (new_weights - weights) > 0
                else momentum_steps + 1
            )
            weights, lookahead = new_weights, new_weights + momentum_steps / (
                momentum_steps + 3
            ) * (new_weights - weights)
        weights = new_weights
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def predict(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return x @ coefficients[:-1] + coefficients[-1]


def scores(y_pred: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Return RMSE, MAE and R squared."""
    errors = y_pred - y
    return (
        np.sqrt(np.mean(errors**2)),
        np.mean(np.abs(errors)),
        1 - np.mean(errors**2) / (np.var(y) or np.nan),
    )


class ReferenceDataset:
    """The splits of a snapshot with their design matrix."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.rows = rows
        self.encoder = Encoder(rows[rows.split == "train"])
        self.x = self.encoder(rows)
        self.y = rows.total_amount.to_numpy()
        self._fits: dict[tuple, np.ndarray] = {}

    def part(self, condition: str) -> tuple[np.ndarray, np.ndarray]:
        mask = self.rows.eval(condition).to_numpy()
        return self.x[mask], self.y[mask]

    def fit(
        self, candidate: Candidate, condition: str = "split == 'train'"
    ) -> np.ndarray:
        if (candidate, condition) not in self._fits:
            self._fits[candidate, condition] = fit(*self.part(condition), candidate)
        return self._fits[candidate, condition]

    def scores(
        self, coefficients: np.ndarray, condition: str
    ) -> tuple[float, float, float]:
        x, y = self.part(condition)
        return scores(predict(x, coefficients), y)

    def baseline(self) -> np.ndarray:
        return np.append(
            np.zeros(self.x.shape[1]), self.part("split == 'train'")[1].mean()
        )


@cache
def study_of(data_dir: str, splits_sql: str = MODEL_SPLITS) -> ReferenceDataset:
    return ReferenceDataset(run_sql(data_dir, splits_sql).to_pandas())
