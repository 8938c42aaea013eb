"""Reports on demand, revenue and outlier trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import profile, reports, sketches
from farelane.plans.workspace import raw_layer
from farelane.schemas import PERIOD_COLUMNS


def monthly_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue, trip length, tips, and rush-hour and weekend shares by service and month."""
    return reports.monthly_summary(raw_layer(spark, data_dir).obt())


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and mean total amount by pickup zone, day of week and hour."""
    return reports.weekly_demand(raw_layer(spark, data_dir).obt())


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count and median duration, speed and total amount by borough pair and rush-hour flag."""
    return reports.summarize_borough_flows(raw_layer(spark, data_dir).obt())


def approx_monthly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of amount, distance and duration per service and month."""
    return sketches.monthly_quantiles(raw_layer(spark, data_dir).valid())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per month, per year and overall, as a cheap check for duplicate loads."""
    return sketches.distinct_counts(raw_layer(spark, data_dir).valid())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes estimated to account for at least 0.2% of a service's trips."""
    return sketches.frequent_routes(raw_layer(spark, data_dir).valid())


def zone_total_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trips whose total amount is an IQR outlier for their pickup location."""
    columns = (
        "service_type",
        *PERIOD_COLUMNS,
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "total_amount",
    )
    return profile.find_group_outliers(
        raw_layer(spark, data_dir).valid().select(*columns),
        "total_amount",
        ["pu_location_id"],
    )
