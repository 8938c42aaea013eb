"""A read-only export of the raw layer and the landing area: a folder with one ``<table>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelane import files
from farelane.schemas import FILE_LISTING_SCHEMA, SERVICES, ZONE_SCHEMA, Schema, to_ddl
from farelane.sources.landing import LandingTables
from farelane.sources.raw_layer import RawLayer


@dataclass(frozen=True)
class Snapshot:
    """Reader for tables stored as Parquet files or folders. The suffix may be omitted, as in a warehouse's raw namespace.

    ``yellow_taxi_trip``, ``green_taxi_trip`` and ``taxi_zone_lookup`` form the raw layer. ``trip_files`` lists
    the source files pending ingestion, ``yellow_tripdata`` and ``green_tripdata`` contain their rows, and
    ``zone_csv`` contains the lines of the zone lookup CSV.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        base_path = f"{str(self.folder).rstrip('/')}/{table}"
        return (
            base_path if files.exists(self.spark, base_path) else f"{base_path}.parquet"
        )

    def read(self, table: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            files.escape_glob(self.path(table))
        )

    def zones(self) -> DataFrame:
        return self.read("taxi_zone_lookup", ZONE_SCHEMA).select(*ZONE_SCHEMA)

    def raw_layer(self) -> RawLayer:
        trips = {
            name: self.read(service.raw_table, service.raw_schema)
            for name, service in SERVICES.items()
        }
        return RawLayer(trips, self.zones())

    def zone_lines(self) -> DataFrame:
        return self.read("zone_csv", {"line_no": "bigint", "line": "string"})

    def file_listing(self) -> DataFrame:
        return self.read("trip_files", FILE_LISTING_SCHEMA)

    def landing(self) -> LandingTables:
        trips = {
            name: self.read(service.delivered_table, service.delivered_schema)
            for name, service in SERVICES.items()
        }
        return LandingTables(self.file_listing(), trips)
