"""Business reports built on the one big table (OBT)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelane.functions.casts import finite_or_null
from farelane.functions.sql import with_columns, aliased_columns
from farelane.operators.quantiles import MEDIAN, quantiles_of_rows

_FLOW_MEDIANS = {
    "median_duration_min": "trip_duration_min",
    "median_speed_mph": "avg_speed_mph",
    "median_total": "total_amount",
}


def monthly_summary(obt_df: DataFrame) -> DataFrame:
    """Summarize volume, revenue, trip length, tips, and rush-hour and weekend shares per service and source month."""
    return obt_df.groupBy("service_type", "year", "month").agg(
        *aliased_columns(
            trips="count(*)",
            revenue="sum(total_amount)",
            mean_distance="avg(trip_distance)",
            mean_duration_min="avg(trip_duration_min)",
            mean_speed_mph="avg(avg_speed_mph)",
            mean_tip_pct=f"avg({finite_or_null('tip_pct')})",
            rush_share="avg(CAST(is_rush_hour AS INT))",
            weekend_share="avg(CAST(is_weekend AS INT))",
        )
    )


def weekly_demand(obt_df: DataFrame) -> DataFrame:
    """Aggregate trips by pickup zone and hour of the week, which limits each window partition to 168 rows."""
    demand_df = obt_df.groupBy(
        "pu_borough", "pu_zone", "day_of_week", "pickup_hour"
    ).agg(*aliased_columns(trips="count(*)", mean_total="avg(total_amount)"))
    return with_columns(
        demand_df,
        share_of_zone="trips / sum(trips) OVER (PARTITION BY pu_borough, pu_zone)",
    )


def summarize_borough_flows(obt_df: DataFrame) -> DataFrame:
    """Compute trip counts and exact median duration, speed and total amount per borough pair and rush-hour flag."""
    keys = ["pu_borough", "do_borough", "is_rush_hour"]
    medians_df = quantiles_of_rows(obt_df, list(_FLOW_MEDIANS.values()), keys, MEDIAN)
    pivot_exprs = {
        name: f"max(median) FILTER (WHERE column_name = '{column}')"
        for name, column in _FLOW_MEDIANS.items()
    }
    return medians_df.groupBy(*keys).agg(
        *aliased_columns(trips="max(n)", **pivot_exprs)
    )
