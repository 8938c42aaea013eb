"""Derived trip columns: fingerprint, calendar features, speed and tip rate."""

from __future__ import annotations

from collections.abc import Mapping

from farelane.functions import times

# Trip charges, in dollars.
MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
)

PICKUP_FEATURES: Mapping[str, str] = {
    "pickup_hour": "hour(pickup_datetime)",
    "day_of_week": times.day_of_week("pickup_datetime"),
    "is_rush_hour": times.is_rush_hour("pickup_datetime"),
    "is_weekend": times.is_weekend("pickup_datetime"),
}

TIME_FEATURES: Mapping[str, str] = {
    "pickup_date": "to_date(pickup_datetime)",
    **PICKUP_FEATURES,
    "dropoff_date": "to_date(dropoff_datetime)",
    "dropoff_hour": "hour(dropoff_datetime)",
    "trip_duration_min": times.minutes_between("pickup_datetime", "dropoff_datetime"),
}

# The tip rate uses the charges before nulls are filled: a null tip becomes 0, but its rate stays null.
FARE_METRICS: Mapping[str, str] = {
    **{name: f"coalesce({name}, 0D)" for name in MONEY_COLUMNS},
    "avg_speed_mph": (
        "if(pickup_datetime < dropoff_datetime,"
        f" trip_distance / {times.hours_between('pickup_datetime', 'dropoff_datetime')}, 0D)"
    ),
    "tip_pct": "if(fare_amount > 0, tip_amount / fare_amount * 100, 0D)",
}


def format_decimal(expr: str) -> str:
    """Format a double as its shortest decimal string, omitting ``.0`` for whole numbers: 14, 14.2."""
    is_whole = f"{expr} = rint({expr}) AND abs({expr}) < 1e15"
    return f"if({is_whole}, CAST(CAST({expr} AS BIGINT) AS STRING), CAST({expr} AS STRING))"


# Fields are concatenated without a separator, so fingerprints can collide. Do not use this as a unique key.
TRIP_FINGERPRINT = (
    "concat_ws('', service_type, CAST(pickup_datetime AS STRING), CAST(dropoff_datetime AS STRING),"
    f" CAST(pu_location_id AS STRING), CAST(do_location_id AS STRING), {format_decimal('fare_amount')})"
)
TRIP_ID = f"md5({TRIP_FINGERPRINT})"
