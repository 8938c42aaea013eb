"""Feature preprocessing, fitted once on the training data and applied as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from farelane.functions.codes import OTHER, text_or_unknown
from farelane.functions.sql import (
    array_of,
    with_columns,
    is_in,
    literal,
    select_expressions,
)
from farelane.learning.models import LinearModel
from farelane.operators.profile import category_counts, scaling_aggregates, top_k_values
from farelane.runtime import run_concurrently, create_local_df
from farelane.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET

TOP_ZONES = 20
ZONE_BLOCK = "pu_zone_topk"

# Maps each polynomial feature to the scaled numeric features it multiplies.
POLYNOMIAL_TERMS = {
    "trip_distance^2": ("trip_distance", "trip_distance"),
    "trip_distance*pickup_hour": ("trip_distance", "pickup_hour"),
    "pickup_hour^2": ("pickup_hour", "pickup_hour"),
}


class NoTrainingRows(ValueError):
    """Raised when fitting on an empty dataset."""


class Feature(NamedTuple):
    """A model input. ``kind`` is numeric, one_hot or polynomial; only numeric features have a center and scale."""

    name: str
    kind: str
    center: float | None = None
    scale: float | None = None


def top_zones(train_df: DataFrame, k: int = TOP_ZONES) -> list[str]:
    """Return the ``k`` most frequent pickup zones, breaking ties by ascending name."""
    return [
        row.value for row in sorted(top_k_values(train_df, ["pu_zone"], k).collect())
    ]


def top_zone_or_other(top_zone_names: Sequence[str]) -> str:
    """Build a SQL expression for the pickup zone that maps zones outside ``top_zone_names`` to 'Other'."""
    zone_expr = text_or_unknown("pu_zone")
    return f"if({is_in(zone_expr, top_zone_names)}, {zone_expr}, {literal(OTHER)})"


@dataclass(frozen=True)
class FeatureSpace:
    """The feature vector layout: scaled numeric features, then one-hot blocks, then polynomial terms.

    ``scaling`` holds each numeric feature's center and scale, and ``categories`` holds each block's sorted values.
    A category not seen in training is encoded as all zeros in its block.
    """

    scaling: Mapping[str, Sequence[float]]
    categories: Mapping[str, Sequence[str]]
    kept_zones: Sequence[str]

    @classmethod
    def fit(cls, train_df: DataFrame, zones_kept: int = TOP_ZONES) -> FeatureSpace:
        """Fit the scaling parameters and categories in two scans that read different columns of ``train_df``."""
        categorical_df = select_expressions(
            train_df, **{name: text_or_unknown(name) for name in CATEGORICAL_FEATURES}
        )
        numeric_stats, frequencies = run_concurrently(
            train_df.sparkSession,
            [
                lambda: train_df.agg(*scaling_aggregates(NUMERIC_FEATURES)).collect()[
                    0
                ],
                lambda: category_counts(categorical_df, CATEGORICAL_FEATURES).collect(),
            ],
        )
        if not numeric_stats.n:
            raise NoTrainingRows(
                "there are no training rows to fit the preprocessing on"
            )
        ranked = sorted(frequencies, key=lambda row: (-row.trips, row.value))
        categories = {
            name: [row.value for row in ranked if row.column_name == name]
            for name in CATEGORICAL_FEATURES
        }
        zones = categories.pop("pu_zone")
        categories[ZONE_BLOCK] = {
            zone if rank < zones_kept else OTHER for rank, zone in enumerate(zones)
        }
        return cls(
            scaling={name: list(numeric_stats[name]) for name in NUMERIC_FEATURES},
            categories={name: sorted(values) for name, values in categories.items()},
            kept_zones=zones[:zones_kept],
        )

    @cached_property
    def features(self) -> list[Feature]:
        return [
            *(
                Feature(name, "numeric", *scaling)
                for name, scaling in self.scaling.items()
            ),
            *(
                Feature(f"{block}={value}", "one_hot")
                for block, values in self.categories.items()
                for value in values
            ),
            *(Feature(name, "polynomial") for name in POLYNOMIAL_TERMS),
        ]

    @property
    def width(self) -> int:
        return len(self.features)

    @property
    def entries_per_row(self) -> int:
        """The maximum number of non-zero features in a row."""
        return len(self.scaling) + len(self.categories) + len(POLYNOMIAL_TERMS)

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its position, name, kind and scaling parameters."""
        rows = [(position, *feature) for position, feature in enumerate(self.features)]
        return create_local_df(
            spark,
            rows,
            "position int, feature string, kind string, center double, scale double",
        )

    def coefficients(self, model: LinearModel) -> list[tuple[str, float]]:
        """Return the model's ``(feature name, weight)`` pairs, followed by the intercept."""
        return self.by_name([*model.weights.tolist(), model.intercept])

    def by_name(self, values: Sequence[float]) -> list[tuple[str, float]]:
        """Pair each value with its feature name, treating the last value as the intercept's."""
        return list(
            zip(
                [*(feature.name for feature in self.features), "intercept"],
                values,
                strict=True,
            )
        )

    def with_features(
        self, df: DataFrame, positions: Iterable[int] | None = None
    ) -> DataFrame:
        """Add a ``features`` array column with all features, or only those at ``positions``, in feature order."""
        selected = set(range(self.width) if positions is None else positions)
        segments = {
            position: f"array({expr})"
            for position, expr in self._numbers().items()
            if position in selected
        }
        for block, start in self._block_starts().items():
            if values := [
                value
                for position, value in enumerate(self.categories[block], start)
                if position in selected
            ]:
                zeros = f"array_repeat(0D, {len(values)})"
                index_expr = (
                    f"int(array_position({array_of(values)}, {self._value(block)}))"
                )
                segments[start] = (
                    f"slice(array_insert({zeros}, {index_expr} + 1, 1D), 2, {len(values)})"
                )
        return with_columns(
            df,
            features=f"concat({', '.join(segments[start] for start in sorted(segments))})",
        )

    def with_prediction(self, df: DataFrame, model: LinearModel) -> DataFrame:
        """Add ``predicted_total`` to a batch or streaming DataFrame without building a vector or leaving the JVM."""
        terms = [
            f"{literal(model.weights[position])} * {expr}"
            for position, expr in self._numbers().items()
        ]
        for block, start in self._block_starts().items():
            weights = model.weights[start : start + len(self.categories[block])]
            terms.append(f"{array_of([0.0, *weights])}[{self._place(block)}]")
        return with_columns(
            df, predicted_total=" + ".join([literal(model.intercept), *terms])
        )

    def compact(self, df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        """Select ``passthrough_cols`` and the compact row encoding that ``kernels.to_design_matrix`` expands."""
        numeric_exprs = [
            f"{expr} AS value_{position}" for position, expr in self._numbers().items()
        ]
        one_hot_exprs = [
            f"{array_of([-1, *range(start, start + len(self.categories[block]))])}[{self._place(block)}] AS hot_{block}"
            for block, start in self._block_starts().items()
        ]
        return df.selectExpr(
            *passthrough_cols,
            *numeric_exprs,
            *one_hot_exprs,
            f"CAST({TARGET} AS DOUBLE) AS target",
        )

    def peaks(self, df: DataFrame) -> tuple[int, np.ndarray]:
        """Return the row count and each feature's maximum absolute value, with a lower bound of 1."""
        numeric_exprs = self._numbers()
        max_exprs = [
            f"greatest(max(abs({expr})), 1D)" for expr in numeric_exprs.values()
        ]
        row_count, *numeric_max_abs = df.selectExpr("count(*)", *max_exprs).collect()[0]
        max_abs = np.ones(self.width)
        max_abs[list(numeric_exprs)] = numeric_max_abs
        return row_count, max_abs

    def _numbers(self) -> dict[int, str]:
        """Return the SQL expressions for the scaled numeric and polynomial features, keyed by position."""
        scaled = {
            name: f"(({name} - {literal(center)}) / {literal(scale)})"
            for name, (center, scale) in self.scaling.items()
        }
        products = [
            f"({scaled[first]} * {scaled[second]})"
            for first, second in POLYNOMIAL_TERMS.values()
        ]
        return {
            **dict(enumerate(scaled.values())),
            **dict(enumerate(products, self.width - len(products))),
        }

    def _block_starts(self) -> dict[str, int]:
        starts, position = {}, len(self.scaling)
        for block, values in self.categories.items():
            starts[block] = position
            position += len(values)
        return starts

    def _value(self, block: str) -> str:
        return (
            top_zone_or_other(self.kept_zones)
            if block == ZONE_BLOCK
            else text_or_unknown(block)
        )

    def _place(self, block: str) -> str:
        """Build a SQL expression for a row's 1-based category index in the block, or 0 for an unseen category."""
        return (
            f"array_position({array_of(self.categories[block])}, {self._value(block)})"
        )
