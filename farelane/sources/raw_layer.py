"""The raw layer: trip and zone data from which all downstream datasets are derived."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from farelane.clock import as_utc
from farelane.functions.sql import matches_any
from farelane.operators.obt import build_obt_rows
from farelane.operators.trips import filter_valid, union_services
from farelane.schemas import PERIOD_COLUMNS, ServiceMonth


def filter_service_months(
    raw_df: DataFrame, service: str, months: Collection[ServiceMonth]
) -> DataFrame:
    """Filter a service's raw table to the given service-months."""
    return raw_df.filter(
        matches_any(
            PERIOD_COLUMNS,
            [month.period for month in months if month.service == service],
        )
    )


@dataclass(frozen=True)
class RawLayer:
    """Raw trips keyed by service name, plus the zone lookup, read from a warehouse, snapshot or stream."""

    trips: Mapping[str, DataFrame]
    zones: DataFrame

    def only(self, months: Collection[ServiceMonth]) -> RawLayer:
        return RawLayer(
            {
                service: filter_service_months(df, service, months)
                for service, df in self.trips.items()
            },
            self.zones,
        )

    def unified(self) -> DataFrame:
        return union_services(self.trips)

    def valid(self) -> DataFrame:
        return filter_valid(self.unified())

    def obt(self, built_at: datetime | None = None) -> DataFrame:
        """Return the OBT rows a full build would produce, without writing them."""
        return build_obt_rows(self.unified(), self.zones, as_utc(built_at))
