"""Standardize trips from all services to one schema and split them into valid and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farelane.functions import casts, rules
from farelane.functions.measures import MONEY_COLUMNS
from farelane.functions.sql import with_columns, literal, select_expressions
from farelane.runtime import union_all
from farelane.schemas import OBT_SCHEMA, SERVICES, Schema, Service

UNIFIED_COLUMNS = (
    "service_type",
    "source_year",
    "source_month",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "vendor_id",
    "rate_code_id",
    "payment_type",
    "trip_type",
    "passenger_count",
    "trip_distance",
    "store_and_fwd_flag",
    *MONEY_COLUMNS,
    "run_id",
    "ingested_at_utc",
)

REJECTED_SCHEMA: Schema = {
    **{name: OBT_SCHEMA[name] for name in UNIFIED_COLUMNS},
    "reason": "string",
}


def standardize_columns(raw_df: DataFrame, service: Service) -> DataFrame:
    """Map a service's raw rows to the unified schema. ``service_type`` comes from ``service``, not from the row."""
    column_exprs = {
        "service_type": literal(service.name),
        "pickup_datetime": service.pickup_column,
        "dropoff_datetime": service.dropoff_column,
        "pu_location_id": "pulocationid",
        "do_location_id": "dolocationid",
        "vendor_id": "vendorid",
        "rate_code_id": "ratecodeid",
        "trip_type": (
            casts.round_to_int("trip_type")
            if "trip_type" in service.data_columns
            else "CAST(NULL AS INT)"
        ),
        "airport_fee": "airport_fee" if "airport_fee" in service.data_columns else "0D",
        "ingested_at_utc": casts.parse_timestamp("ingested_at_utc"),
    }
    return select_expressions(
        raw_df, **{name: column_exprs.get(name, name) for name in UNIFIED_COLUMNS}
    )


def union_services(raw_by_service: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw rows of all services under the unified schema."""
    return union_all(
        standardize_columns(raw_df, SERVICES[name])
        for name, raw_df in raw_by_service.items()
    )


def filter_valid(trips_df: DataFrame) -> DataFrame:
    """Return the unified trips that pass every quality rule."""
    return trips_df.filter(rules.IS_VALID)


def filter_rejected(trips_df: DataFrame) -> DataFrame:
    """Return the unified trips that fail validation, with the first failed rule in ``reason``."""
    return with_columns(
        trips_df.filter(f"({rules.IS_VALID}) IS NOT TRUE"),
        reason=rules.rejection_reason(),
    )
