"""Independent DuckDB reference queries for :mod:`farelane.plans.exchange`."""

from farelane.plans.building_sql import FULL_OBT, REFRESHED_OBT
from farelane.plans.cleaning_sql import UNIFIED_TRIPS
from farelane.plans.profiling_sql import ELIGIBLE_TRIPS
from farelane.schemas import OBT_SCHEMA

APPENDED_TRIP_TOTALS = f"""
SELECT service_type, source_year, source_month, count(*) AS row_count, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, sum(total_amount) FILTER (isfinite(total_amount)) AS total_sum
FROM ({UNIFIED_TRIPS}) GROUP BY ALL"""

MODELLING_ROWS = f"SELECT * EXCLUDE (split, pickup_datetime) FROM ({ELIGIBLE_TRIPS}) WHERE month BETWEEN 1 AND 12"

_PUBLISH_FILTER = "(year = 2024 AND month IN (1, 2, 3) AND service_type = 'yellow' OR year = 2025 AND month = 9)"
_FINITE_COLUMNS = ", ".join(
    f"if(isfinite({name}), {name}, {0 if name == 'tip_amount' else 'NULL'}) AS {name}"
    for name, sql_type in OBT_SCHEMA.items()
    if sql_type == "double"
)

PARTLY_PUBLISHED_OBT = f"""
SELECT * REPLACE ({_FINITE_COLUMNS})
FROM (FROM ({FULL_OBT}) WHERE NOT {_PUBLISH_FILTER} UNION ALL FROM ({REFRESHED_OBT}) WHERE {_PUBLISH_FILTER})"""
