"""Build the one big table (OBT): valid trips enriched with derived columns and lookup labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from farelane.functions import measures
from farelane.functions.codes import CODE_BOOKS
from farelane.functions.sql import literal, select_expressions
from farelane.operators.trips import filter_valid
from farelane.operators.zones import add_pickup_dropoff_zones
from farelane.schemas import OBT_SCHEMA

_DERIVED_COLUMNS = {
    "trip_id": measures.TRIP_ID,
    "partition_year": "source_year",
    "partition_month": "source_month",
    "year": "source_year",
    "month": "source_month",
    "source_service": "service_type",
    **measures.TIME_FEATURES,
    **measures.FARE_METRICS,
    **{name: book.label() for name, book in CODE_BOOKS.items()},
}


def build_obt_rows(
    trips_df: DataFrame, zones: DataFrame, built_at: datetime
) -> DataFrame:
    """Filter and enrich unified trips, batch or streaming. No shuffle is needed if the zone table is small."""
    derived_exprs = {**_DERIVED_COLUMNS, "obt_created_at": literal(built_at)}
    enriched_df = add_pickup_dropoff_zones(filter_valid(trips_df), zones)
    return select_expressions(
        enriched_df, **{name: derived_exprs.get(name, name) for name in OBT_SCHEMA}
    )
