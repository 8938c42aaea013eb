"""Maintenance jobs for the one big table (OBT): monthly partitions, zone names and quarantined trips."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from farelane.functions.sql import aliased_columns
from farelane.jobs.build import BuildReport, rebuild
from farelane.operators.quality import null_counts
from farelane.operators.trips import filter_rejected
from farelane.runtime import create_local_df
from farelane.schemas import (
    ALL_SERVICES,
    OBT_PARTITION_COLUMNS,
    OBT_REQUIRED_COLUMNS,
    ServiceMonth,
)
from farelane.sources.raw_layer import RawLayer
from farelane.sources.warehouse import Warehouse

Period = tuple[int, int]


def _expand_to_service_months(periods: Iterable[Period]) -> list[ServiceMonth]:
    return [
        ServiceMonth(year, month, service)
        for year, month in periods
        for service in ALL_SERVICES
    ]


def list_months(warehouse: Warehouse) -> list[Period]:
    """Return the sorted (year, month) periods of the OBT, including empty partitions."""
    return sorted({(year, month) for year, month, _ in warehouse.obt().partitions()})


def maintain_months(
    warehouse: Warehouse, *, add: Iterable[Period] = (), drop: Iterable[Period] = ()
) -> DataFrame:
    """Create missing partitions in ``add``, delete those in ``drop`` with their data, and list the remaining months."""
    table = warehouse.obt()
    existing_months = set(list_months(warehouse))
    table.add_partitions(_expand_to_service_months(add))
    table.drop_partitions(_expand_to_service_months(drop))
    join_keys = ["partition_year", "partition_month"]
    months_df = create_local_df(
        warehouse.spark,
        [(*month, month not in existing_months) for month in list_months(warehouse)],
        "partition_year int, partition_month int, was_added boolean",
    )
    counts_df = months_df.join(
        table.read().groupBy(*join_keys).count(), join_keys, "left"
    )
    return counts_df.selectExpr(
        *join_keys, "was_added", "coalesce(count, 0) AS row_count"
    )


def months_with_stale_zones(
    warehouse: Warehouse, raw: RawLayer | None = None
) -> list[ServiceMonth]:
    """Return the built service-months whose zone names or zone match counts are stale.

    Compares a checksum of the stored location columns with what a rebuild would produce. This requires no
    zone table history, so it also detects partitions left stale by an interrupted update.
    """
    table = warehouse.obt()
    built_months = [ServiceMonth(*partition) for partition in table.partitions()]
    expected_df = (raw or warehouse.raw_layer()).only(built_months).obt()
    checksum = "CAST(xxhash64(pu_location_id, pu_zone, pu_borough, do_location_id, do_zone, do_borough) AS DECIMAL(20))"
    stale_df = (
        table.read()
        .selectExpr(*OBT_PARTITION_COLUMNS, f"{checksum} AS checksum")
        .union(
            expected_df.selectExpr(*OBT_PARTITION_COLUMNS, f"-{checksum} AS checksum")
        )
        .groupBy(*OBT_PARTITION_COLUMNS)
        .agg(*aliased_columns(difference="sum(checksum)"))
        .filter("difference != 0")
    )
    return sorted(
        ServiceMonth(year, month, service)
        for year, month, service, _ in stale_df.collect()
    )


def apply_zones(
    warehouse: Warehouse,
    *,
    built_at: datetime | None = None,
    raw: RawLayer | None = None,
) -> BuildReport:
    """Sync the OBT with the zone table, rewriting only the stale service-months.

    They are rebuilt from the raw layer because, in the OBT, join fan-out from a duplicate zone ID is
    indistinguishable from a duplicate trip in the source data.
    """
    return rebuild(
        warehouse, months_with_stale_zones(warehouse, raw), built_at=built_at, raw=raw
    )


def audit_nulls(warehouse: Warehouse) -> DataFrame:
    """Count nulls in each stored OBT column. Builds reject nulls in required columns, but other writers may not."""
    return null_counts(warehouse.obt().read(), OBT_REQUIRED_COLUMNS)


def quarantine_rejected(warehouse: Warehouse, raw: RawLayer | None = None) -> DataFrame:
    """Overwrite the quarantine table with the raw trips that a build rejects, and return its contents."""
    table = warehouse.quarantine()
    table.replace_all(filter_rejected((raw or warehouse.raw_layer()).unified()))
    return table.read()
