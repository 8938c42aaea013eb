"""Warehouse tables: a raw namespace for ingested data and an analytics namespace for derived tables."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import SparkSession

from farelane import files
from farelane.functions.sql import identifier
from farelane.operators.trips import REJECTED_SCHEMA
from farelane.schemas import (
    OBT_SCHEMA,
    OBT_PARTITION_COLUMNS,
    OBT_REQUIRED_COLUMNS,
    PERIOD_COLUMNS,
    SERVICES,
    ZONE_SCHEMA,
)
from farelane.sources.raw_layer import RawLayer
from farelane.sources.tables import ExternalTable, FullRefreshTable, quote_location


class Warehouse:
    """Tables stored under ``root/<namespace>/<table>``. Namespaces and tables are created on first access."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_namespace: str = "raw",
        analytics_namespace: str = "analytics",
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.raw_namespace = raw_namespace
        self.analytics_namespace = analytics_namespace
        self._tables: dict[str, ExternalTable] = {}
        self._lock = Lock()

    def zones(self) -> ExternalTable:
        return self._table(
            self.raw_namespace,
            "taxi_zone_lookup",
            ZONE_SCHEMA,
            kind=FullRefreshTable.of,
        )

    def raw_trips(self, service_name: str) -> ExternalTable:
        service = SERVICES[service_name]
        return self._table(
            self.raw_namespace, service.raw_table, service.raw_schema, PERIOD_COLUMNS
        )

    def obt(self) -> ExternalTable:
        return self._table(
            self.analytics_namespace,
            "obt_trips",
            OBT_SCHEMA,
            OBT_PARTITION_COLUMNS,
            OBT_REQUIRED_COLUMNS,
        )

    def quarantine(self) -> ExternalTable:
        return self._table(
            self.analytics_namespace, "rejected_trips", REJECTED_SCHEMA, PERIOD_COLUMNS
        )

    def raw_layer(self) -> RawLayer:
        return RawLayer(
            {name: self.raw_trips(name).read() for name in SERVICES},
            self.zones().read(),
        )

    def _table(
        self,
        namespace: str,
        name: str,
        *table_args,
        kind: Callable[..., ExternalTable] = ExternalTable,
    ) -> ExternalTable:
        with self._lock:
            if name not in self._tables:
                self._create_namespace(namespace)
                location = f"{self.root}/{namespace}/{name}"
                self._tables[name] = kind(
                    self.spark, f"{identifier(namespace)}.{name}", location, *table_args
                ).create()
            return self._tables[name]

    def _create_namespace(self, namespace: str) -> None:
        location = quote_location(f"{self.root}/{namespace}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {identifier(namespace)} LOCATION {location}"
        )
