"""Plans for inspecting files in the landing area and previewing the effects of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs.build import BUILD_YEARS
from farelane.jobs.load import LoadReport, load_trips
from farelane.operators import deliveries
from farelane.plans.workspace import LOAD_TIME, restore_trips, create_scratch_warehouse
from farelane.runtime import union_all
from farelane.schemas import PERIOD_COLUMNS, SERVICES, service_months
from farelane.sources.raw_layer import filter_service_months
from farelane.sources.snapshot import Snapshot


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file can be loaded and, if not, why."""
    validated_df = deliveries.validate_files(
        Snapshot(spark, data_dir).landing().inventory()
    )
    return validated_df.select(
        "file_name",
        "service_type",
        *PERIOD_COLUMNS,
        "file_rows",
        "status",
        "missing_columns",
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the service-months from 2015 to 2025 with no source file, with their existing warehouse row counts."""
    snapshot = Snapshot(spark, data_dir)
    expected_months = service_months(BUILD_YEARS)
    return deliveries.find_missing_files(
        snapshot.file_listing(), snapshot.raw_layer().unified(), expected_months
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each loadable file and its raw table, including counts of lossy casts."""
    landing = Snapshot(spark, data_dir).landing()
    lossy_casts_df = union_all(
        deliveries.count_lossy_casts(landing.rows_of(name), SERVICES[name])
        for name in SERVICES
    )
    return deliveries.detect_schema_drift(
        deliveries.validate_files(landing.inventory()).filter("status = 'ok'"),
        lossy_casts_df,
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reloading each loadable file would leave unchanged, remove and add."""
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.landing()
    raw = snapshot.raw_layer()
    loadable_files = [
        file
        for file in landing.deliveries(service_months(deliveries.LOAD_YEARS))
        if file.is_ok
    ]
    diff_dfs = []
    for name, service in SERVICES.items():
        service_files = [file for file in loadable_files if file.month.service == name]
        stored_df = filter_service_months(
            raw.trips[name], name, [file.month for file in service_files]
        )
        diff_dfs.append(
            deliveries.diff_raw_rows(
                stored_df, landing.raw_rows(name, service_files, LOAD_TIME), service
            )
        )
    return union_all(diff_dfs)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a load run's file counts, rows deleted, read and written, and loss rate, per month and per service."""
    return _run_load(spark, data_dir, only_changed=False).audit()


def ingest_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load files that are newer than their month's last load, and report the action per loadable file."""
    loadable_df = (
        _run_load(spark, data_dir, only_changed=True).files().filter("status = 'ok'")
    )
    return loadable_df.select(
        "service_type",
        *PERIOD_COLUMNS,
        "file_name",
        "last_loaded_at",
        "action",
        "rows_before",
        "rows_after",
    )


def _run_load(spark: SparkSession, data_dir: str, only_changed: bool) -> LoadReport:
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    restore_trips(warehouse, snapshot.raw_layer())
    return load_trips(
        warehouse, snapshot.landing(), clock=LOAD_TIME, only_changed=only_changed
    )
