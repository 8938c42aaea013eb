"""Single-pass summaries of valid trips, with a shuffle size that does not grow with the trip count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions import measures
from farelane.functions.sql import array_of, with_columns, literal, aliased_columns
from farelane.schemas import PERIOD_COLUMNS

_QUANTILE_MEASURES = ("total_amount", "trip_distance", "trip_duration_min")

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14


def monthly_quantiles(
    trips_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75), accuracy: int = 5000
) -> DataFrame:
    """Estimate amount, distance and duration quantiles per service-month, with rank error within n / ``accuracy``."""
    probabilities = array_of(percentile / 100 for percentile in percentiles)
    quantile_exprs = {
        name: f"percentile_approx({name}, {probabilities}, {accuracy})"
        for name in _QUANTILE_MEASURES
    }
    keys = ["service_type", *PERIOD_COLUMNS]
    return (
        with_columns(
            trips_df, trip_duration_min=measures.TIME_FEATURES["trip_duration_min"]
        )
        .groupBy(*keys)
        .agg(*aliased_columns(n="count(*)", **quantile_exprs))
        .unpivot([*keys, "n"], list(quantile_exprs), "measure", "quantiles")
        .selectExpr(*keys, "measure", "n", "posexplode(quantiles) AS (position, value)")
        .selectExpr(
            *keys,
            "measure",
            f"{array_of(percentiles)}[position] AS percent",
            "n",
            "value",
        )
    )


def distinct_counts(trips_df: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the yearly and overall totals.
    A duplicate load shows up as a gap between ``row_count`` and ``distinct_trips``.
    """
    route_expr = (
        "concat(CAST(pu_location_id AS STRING), '>', CAST(do_location_id AS STRING))"
    )
    monthly_df = trips_df.groupBy(*PERIOD_COLUMNS).agg(
        *aliased_columns(
            row_count="count(*)",
            trips=f"hll_sketch_agg({measures.TRIP_FINGERPRINT}, {HLL_PRECISION})",
            routes=f"hll_sketch_agg({route_expr}, {HLL_PRECISION})",
        )
    )
    rollup_expr = "stack(3, source_year, source_month, source_year, NULL, NULL, NULL) AS (source_year, source_month)"
    default_total_df = trips_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        "0L AS row_count"
    )
    return (
        monthly_df.selectExpr(rollup_expr, "row_count", "trips", "routes")
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            *aliased_columns(
                row_count="sum(row_count)",
                distinct_trips=_estimate_cardinality("trips"),
                distinct_routes=_estimate_cardinality("routes"),
            )
        )
    )


def _estimate_cardinality(sketch_column: str) -> str:
    # An unmerged sketch's estimate depends on insertion order. Union it with itself to remove that dependence.
    merged_expr = f"hll_union_agg({sketch_column})"
    return f"hll_sketch_estimate(hll_union({merged_expr}, {merged_expr}))"


def frequent_routes(trips_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of their service's trips.

    There are far fewer routes than trips, so partial aggregation is as cheap as a sketch
    and gives exact counts.
    """
    route_counts_df = (
        trips_df.filter("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
        .groupBy("service_type", "pu_location_id", "do_location_id")
        .agg(*aliased_columns(estimated_trips="count(*)"))
    )
    service_totals_df = route_counts_df.groupBy("service_type").agg(
        *aliased_columns(service_trips="sum(estimated_trips)")
    )
    joined_df = route_counts_df.join(F.broadcast(service_totals_df), "service_type")
    return joined_df.filter(
        f"estimated_trips >= {literal(min_share)} * service_trips - 1e-9"
    )
