"""Impute missing feature values for raw trips that have not been filtered by the data quality rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farelane.functions import measures
from farelane.functions.casts import finite_or_null
from farelane.functions.codes import CODE_BOOKS, text_or_unknown
from farelane.functions.sql import with_columns, literal
from farelane.operators.quantiles import MEDIAN, exact_quantiles, value_counts
from farelane.operators.zones import add_zone_names
from farelane.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# Year and month come from the source file name and are never missing.
IMPUTED_NUMERIC_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name not in ("year", "month")
)


def train_medians(train_df: DataFrame) -> dict[str, float | None]:
    """Compute the exact median of each imputed numeric feature.

    A feature with no values maps to ``None``, so its missing values are left null.
    """
    medians_df = exact_quantiles(
        value_counts(train_df, IMPUTED_NUMERIC_FEATURES), MEDIAN
    )
    medians = {row.column_name: row.median for row in medians_df.collect()}
    return {name: medians.get(name) for name in IMPUTED_NUMERIC_FEATURES}


def pickup_features(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return the pickup time and features of every unified trip, valid or not, without imputing missing values."""
    enriched_df = with_columns(
        add_zone_names(trips_df, zones_df, "pu"),
        **measures.PICKUP_FEATURES,
        year="source_year",
        month="source_month",
        rate_code_desc=CODE_BOOKS["rate_code_desc"].label(),
    )
    return enriched_df.selectExpr(
        "pickup_datetime", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )


def impute(features_df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinite numeric values with the median, and missing categories with 'Unknown'.

    ``n_filled`` counts the null, NaN and infinite numeric values found in each row.
    """
    finite_exprs = {name: finite_or_null(f"CAST({name} AS DOUBLE)") for name in medians}
    return with_columns(
        features_df,
        **{
            name: f"coalesce({expr}, {literal(medians[name])})"
            for name, expr in finite_exprs.items()
        },
        **{name: text_or_unknown(name) for name in CATEGORICAL_FEATURES},
        n_filled=" + ".join(
            f"CAST({expr} IS NULL AS INT)" for expr in finite_exprs.values()
        ),
    )
