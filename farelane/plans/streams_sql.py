"""Independent DuckDB reference queries for the :mod:`farelane.plans.streams` plans with no batch equivalent."""

from farelane.plans.building_sql import FULL_OBT
from farelane.plans.cleaning_sql import FLAGGED_TRIPS, UNIFIED_TRIPS
from farelane.plans.loading_sql import loaded_rows_sql, override_tables
from farelane.schemas import GREEN, YELLOW

DELIVERED_TRIPS = override_tables(
    UNIFIED_TRIPS,
    yellow_taxi_trip=loaded_rows_sql(YELLOW),
    green_taxi_trip=loaded_rows_sql(GREEN),
)

OUTCOME_COUNTS = f"""
SELECT service_type, source_year, source_month, ifnull(reason, 'valid') AS outcome, count(*) AS trips
FROM ({FLAGGED_TRIPS}) GROUP BY ALL"""

HOURLY_PICKUPS = f"""
SELECT service_type, pu_borough, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips,
       sum(total_amount) AS revenue
FROM ({FULL_OBT}) GROUP BY ALL"""
