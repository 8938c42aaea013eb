"""Plans for each trip cleaning and enrichment step, and the related data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.functions import measures
from farelane.functions.sql import with_columns, aliased_columns
from farelane.jobs.upkeep import quarantine_rejected
from farelane.operators import quality, zones
from farelane.plans.workspace import raw_layer, create_scratch_warehouse
from farelane.runtime import union_all
from farelane.schemas import PERIOD_COLUMNS, SERVICES

_TRIP_COLUMNS = ("service_type", *PERIOD_COLUMNS, "pickup_datetime", "dropoff_datetime")


def raw_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per service for each period in either raw table."""
    return quality.period_counts(raw_layer(spark, data_dir).unified())


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored trips by the load run that wrote them."""
    return quality.load_runs(raw_layer(spark, data_dir).unified())


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and misdated trips, whose pickup falls outside the month of their source file."""
    return quality.count_out_of_period(raw_layer(spark, data_dir).unified())


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per raw column and service-month."""
    trips_by_service = raw_layer(spark, data_dir).trips
    return union_all(
        quality.count_missing_values(trips_by_service[name], service)
        for name, service in SERVICES.items()
    )


def unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw yellow and green trips in the unified schema."""
    return raw_layer(spark, data_dir).unified()


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that pass the time, distance, amount, passenger and duration rules."""
    return raw_layer(spark, data_dir).valid()


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: every trip a build rejects, with the first rule it fails."""
    return quarantine_rejected(
        create_scratch_warehouse(spark), raw_layer(spark, data_dir)
    )


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that fail each quality rule, per service and month."""
    return quality.rule_counts(raw_layer(spark, data_dir).unified())


def trip_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with their pickup and dropoff zones and boroughs."""
    raw = raw_layer(spark, data_dir)
    zone_columns = [
        f"{side}_{suffix}"
        for side in ("pu", "do")
        for suffix in ("location_id", "zone", "borough")
    ]
    return zones.add_pickup_dropoff_zones(raw.valid(), raw.zones).select(
        *_TRIP_COLUMNS, *zone_columns
    )


def zone_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location ids that cause missing zone names or join fan-out for valid trips."""
    raw = raw_layer(spark, data_dir)
    return zones.audit_zone_join(raw.valid(), raw.zones)


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the dates, hours, weekday, rush-hour and weekend flags, and duration of each valid trip."""
    date_part_columns = (
        "pickup_date",
        "pickup_hour",
        "dropoff_date",
        "dropoff_hour",
        "day_of_week",
    )
    features_df = with_columns(
        raw_layer(spark, data_dir).valid(), **measures.TIME_FEATURES
    )
    return features_df.select(
        *_TRIP_COLUMNS,
        *date_part_columns,
        "is_rush_hour",
        "is_weekend",
        "trip_duration_min",
    )


def trip_fare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's charges (with nulls filled), average speed and tip percentage."""
    return (
        raw_layer(spark, data_dir)
        .valid()
        .select(
            *_TRIP_COLUMNS, "trip_distance", *aliased_columns(**measures.FARE_METRICS)
        )
    )


def code_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips per vendor, rate and payment code, to help identify codes without a label."""
    return quality.code_counts(raw_layer(spark, data_dir).valid())


def trip_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip ids shared by multiple valid trips: duplicates, resent records and accidental collisions."""
    return quality.find_duplicate_trip_ids(raw_layer(spark, data_dir).valid())
