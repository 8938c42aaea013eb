"""Plans for building and maintaining the one big table (OBT)."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs.build import build_obt
from farelane.jobs.load import load_trips, replace_zones
from farelane.jobs.upkeep import apply_zones, audit_nulls, maintain_months
from farelane.operators.deliveries import LOAD_YEARS
from farelane.operators.zones import parse_zone_lines
from farelane.plans.workspace import (
    LOAD_TIME,
    REBUILD_TIME,
    run_full_build,
    raw_layer,
    restore_trips,
    create_scratch_warehouse,
)
from farelane.runtime import run_concurrently
from farelane.schemas import ALL_MONTHS
from farelane.sources.raw_layer import RawLayer
from farelane.sources.snapshot import Snapshot


def build_obt_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return the OBT of cleaned, enriched trips."""
    warehouse = create_scratch_warehouse(spark)
    run_full_build(warehouse, raw_layer(spark, data_dir))
    return warehouse.obt().read()


def build_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full build's raw, valid and written row counts per service-month, per month and overall."""
    return run_full_build(
        create_scratch_warehouse(spark), raw_layer(spark, data_dir)
    ).audit()


def build_obt_keep_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OBT after a full rebuild without overwrite, from raw tables containing only the delivered files."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    raw = snapshot.raw_layer()
    landing = snapshot.landing()
    run_concurrently(
        spark,
        [
            lambda: run_full_build(warehouse, raw),
            lambda: load_trips(warehouse, landing, clock=LOAD_TIME),
        ],
    )
    build_obt(
        warehouse,
        "full",
        built_at=REBUILD_TIME,
        raw=RawLayer(warehouse.raw_layer().trips, raw.zones),
    )
    return warehouse.obt().read()


def build_obt_by_partition(
    spark: SparkSession,
    data_dir: str,
    service: str = "yellow",
    year: int = 2024,
    months: tuple[int, ...] = (1, 2, 3),
) -> DataFrame:
    """Load one service's files, rebuild only its partitions for the given months and return the OBT."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    raw = snapshot.raw_layer()

    def reload_trips() -> None:
        restore_trips(warehouse, raw, [service])
        load_trips(warehouse, snapshot.landing(), services=[service], clock=LOAD_TIME)

    run_concurrently(spark, [lambda: run_full_build(warehouse, raw), reload_trips])
    reloaded_raw = RawLayer({service: warehouse.raw_trips(service).read()}, raw.zones)
    build_obt(
        warehouse,
        years=[year],
        months=months,
        services=[service],
        built_at=REBUILD_TIME,
        raw=reloaded_raw,
    )
    return warehouse.obt().read()


def maintain_partitions(
    spark: SparkSession,
    data_dir: str,
    drop: tuple[tuple[int, int], ...] = ((2022, 12), (2015, 1)),
) -> DataFrame:
    """List the OBT's monthly partitions after adding any missing for the load years and removing those in ``drop``."""
    warehouse = create_scratch_warehouse(spark)
    run_full_build(warehouse, raw_layer(spark, data_dir))
    return maintain_months(warehouse, add=product(LOAD_YEARS, ALL_MONTHS), drop=drop)


def obt_apply_new_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OBT's zone columns after updating them from the delivered zone file."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    raw = snapshot.raw_layer()

    def reload_zones() -> None:
        warehouse.zones().overwrite(raw.zones)
        replace_zones(warehouse, parse_zone_lines(snapshot.zone_lines()))

    run_concurrently(spark, [lambda: run_full_build(warehouse, raw), reload_zones])
    apply_zones(
        warehouse,
        built_at=REBUILD_TIME,
        raw=RawLayer(raw.trips, warehouse.zones().read()),
    )
    zone_columns = [
        f"{side}_{suffix}"
        for side in ("pu", "do")
        for suffix in ("location_id", "zone", "borough")
    ]
    table = warehouse.obt()
    return table.read().select(
        "trip_id", *table.partition_columns, *zone_columns, "total_amount"
    )


def obt_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per OBT column after a full build and flag required columns that contain any."""
    warehouse = create_scratch_warehouse(spark)
    run_full_build(warehouse, raw_layer(spark, data_dir))
    return audit_nulls(warehouse)
