"""Taxi service definitions, source periods and warehouse table schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for ``CREATE TABLE`` and DataFrame readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


# Schema of the taxi zone lookup table.
ZONE_SCHEMA: Schema = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

# Lineage columns prepended to each record during ingestion.
LINEAGE_SCHEMA: Schema = {
    "run_id": "string",
    "service_type": "string",
    "source_year": "int",
    "source_month": "int",
    "ingested_at_utc": "string",
    "source_path": "string",
}

# These fees were introduced later, so older files do not have the columns.
OPTIONAL_COLUMNS = ("airport_fee", "cbd_congestion_fee")

PERIOD_COLUMNS = ("source_year", "source_month")


@dataclass(frozen=True)
class Service:
    """A taxi service and its trip record schema. Source files may use ``wider_types`` for some columns."""

    name: str
    pickup_column: str
    dropoff_column: str
    data_columns: Schema
    wider_types: Schema

    @property
    def raw_table(self) -> str:
        return f"{self.name}_taxi_trip"

    @property
    def raw_schema(self) -> Schema:
        return {**LINEAGE_SCHEMA, **self.data_columns}

    @property
    def delivered_table(self) -> str:
        return f"{self.name}_tripdata"

    @property
    def delivered_schema(self) -> Schema:
        """Landing schema: ``file_name`` plus the data columns, widened to hold any source file losslessly."""
        return {"file_name": "string", **self.data_columns, **self.wider_types}

    @property
    def required_columns(self) -> list[str]:
        return [name for name in self.data_columns if name not in OPTIONAL_COLUMNS]


# Columns of each service's published trip records, with their storage types.
YELLOW = Service(
    name="yellow",
    pickup_column="tpep_pickup_datetime",
    dropoff_column="tpep_dropoff_datetime",
    data_columns={
        "vendorid": "int",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": "double",
        "ratecodeid": "int",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "int",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
        "cbd_congestion_fee": "double",
    },
    wider_types={
        "vendorid": "bigint",
        "passenger_count": "double",
        "ratecodeid": "double",
        "payment_type": "bigint",
    },
)

GREEN = Service(
    name="green",
    pickup_column="lpep_pickup_datetime",
    dropoff_column="lpep_dropoff_datetime",
    data_columns={
        "vendorid": "int",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "ratecodeid": "int",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "int",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "int",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "int",
        "trip_type": "double",
        "congestion_surcharge": "double",
        "cbd_congestion_fee": "double",
    },
    wider_types={**YELLOW.wider_types, "payment_type": "double", "ehail_fee": "double"},
)

SERVICES: Mapping[str, Service] = {service.name: service for service in (YELLOW, GREEN)}
ALL_SERVICES = tuple(SERVICES)
ALL_MONTHS = range(1, 13)


class ServiceMonth(NamedTuple):
    """Unit of work for loads and rebuilds. The period comes from the file name, not the pickup timestamps."""

    year: int
    month: int
    service: str

    @property
    def period(self) -> tuple[int, int]:
        return self.year, self.month

    @property
    def file_name(self) -> str:
        return f"{self.service}_tripdata_{self.year:04d}-{self.month:02d}.parquet"


def service_months(
    years: Iterable[int],
    months: Iterable[int] = ALL_MONTHS,
    services: Iterable[str] = ALL_SERVICES,
) -> list[ServiceMonth]:
    """Return every combination of the given years, months and services in chronological order."""
    combinations = sorted(
        {ServiceMonth(*combination) for combination in product(years, months, services)}
    )
    for _, month, service in combinations:
        if month not in ALL_MONTHS:
            raise ValueError(f"month must be 1 to 12, not {month!r}")
        if service not in SERVICES:
            raise ValueError(f"service must be one of {ALL_SERVICES}, not {service!r}")
    return combinations


# One row per source file; file_columns is null if the file is unreadable.
FILE_LISTING_SCHEMA: Schema = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "file_columns": "array<struct<col_name: string, col_type: string>>",
}

# One big table (OBT) schema: keys, time, location, codes, trip details, charges, derived metrics, lineage.
OBT_SCHEMA: Schema = {
    "trip_id": "string",
    "partition_year": "int",
    "partition_month": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_date": "date",
    "pickup_hour": "int",
    "dropoff_date": "date",
    "dropoff_hour": "int",
    "day_of_week": "int",
    "month": "int",
    "year": "int",
    "is_rush_hour": "boolean",
    "is_weekend": "boolean",
    "pu_location_id": "bigint",
    "pu_zone": "string",
    "pu_borough": "string",
    "do_location_id": "bigint",
    "do_zone": "string",
    "do_borough": "string",
    "service_type": "string",
    "vendor_id": "int",
    "vendor_name": "string",
    "rate_code_id": "int",
    "rate_code_desc": "string",
    "payment_type": "int",
    "payment_type_desc": "string",
    "trip_type": "int",
    "passenger_count": "int",
    "trip_distance": "double",
    "store_and_fwd_flag": "string",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "total_amount": "double",
    "trip_duration_min": "double",
    "avg_speed_mph": "double",
    "tip_pct": "double",
    "run_id": "string",
    "ingested_at_utc": "timestamp_ntz",
    "source_service": "string",
    "source_year": "int",
    "source_month": "int",
    "obt_created_at": "timestamp_ntz",
}

# Also partition by service so that rebuilding one service does not overwrite the other's rows.
OBT_PARTITION_COLUMNS = ("partition_year", "partition_month", "service_type")

# Non-nullable OBT columns.
OBT_REQUIRED_COLUMNS = (
    "trip_id",
    "partition_year",
    "partition_month",
    "pickup_datetime",
    "pickup_date",
    "pickup_hour",
    "day_of_week",
    "month",
    "year",
    "is_rush_hour",
    "is_weekend",
    "service_type",
    "passenger_count",
    "trip_distance",
    "tip_amount",
    "total_amount",
    "trip_duration_min",
)

# The prediction target and the features available at pickup time.
TARGET = "total_amount"
NUMERIC_FEATURES = (
    "trip_distance",
    "passenger_count",
    "pickup_hour",
    "day_of_week",
    "month",
    "year",
    "is_weekend",
    "is_rush_hour",
)
CATEGORICAL_FEATURES = (
    "service_type",
    "vendor_id",
    "rate_code_desc",
    "pu_borough",
    "pu_zone",
)
MODEL_COLUMNS = (TARGET, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# Source year of each split. A time-based split prevents future prices from leaking into the training data.
SPLIT_YEARS: Mapping[str, int] = {"train": 2023, "valid": 2024, "test": 2025}
