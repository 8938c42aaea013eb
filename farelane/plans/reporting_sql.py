"""DuckDB reference queries for :mod:`farelane.plans.reporting`, with exact values for its approximate reports."""

from farelane.plans.building_sql import FULL_OBT
from farelane.plans.cleaning_sql import ENRICHED_TRIPS, VALID_TRIPS

MONTHLY_SERVICE_SUMMARY = f"""
SELECT service_type, year, month, count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS mean_distance,
       avg(trip_duration_min) AS mean_duration_min, avg(avg_speed_mph) AS mean_speed_mph,
       avg(tip_pct) FILTER (isfinite(tip_pct)) AS mean_tip_pct,
       count(*) FILTER (is_rush_hour) / count(*) AS rush_share, count(*) FILTER (is_weekend) / count(*) AS weekend_share
FROM ({FULL_OBT}) GROUP BY ALL"""

ZONE_HOUR_DEMAND = f"""
SELECT pu_borough, pu_zone, day_of_week, pickup_hour, count(*) AS trips, avg(total_amount) AS mean_total,
       count(*) / any_value(zone_trips) AS share_of_zone
FROM (SELECT *, count(*) OVER (PARTITION BY pu_borough, pu_zone) AS zone_trips FROM ({FULL_OBT})) GROUP BY ALL"""

BOROUGH_FLOWS = f"""
SELECT pu_borough, do_borough, is_rush_hour, count(*) AS trips, median(trip_duration_min) AS median_duration_min,
       median(avg_speed_mph) AS median_speed_mph, median(total_amount) AS median_total
FROM ({FULL_OBT}) GROUP BY ALL"""

EXACT_DISTINCT_COUNTS = f"""
SELECT source_year, source_month, count(*) AS row_count, count(DISTINCT trip_id) AS distinct_trips,
       count(DISTINCT pu_location_id || ' ' || do_location_id) AS distinct_routes
FROM ({ENRICHED_TRIPS}) GROUP BY ROLLUP (source_year, source_month)"""

FREQUENT_ROUTES = f"""
SELECT service_type, pu_location_id, do_location_id, count(*) AS estimated_trips,
       CAST(sum(count(*)) OVER (PARTITION BY service_type) AS BIGINT) AS service_trips
FROM ({VALID_TRIPS}) WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY service_type, pu_location_id, do_location_id QUALIFY 500 * estimated_trips >= service_trips"""

ZONE_TOTAL_OUTLIERS = f"""
SELECT service_type, source_year, source_month, pickup_datetime, pu_location_id, do_location_id, total_amount, q1, q3,
       if(total_amount < q1, 'low', 'high') AS side
FROM (
    SELECT *, quantile_cont(total_amount, 0.25) OVER location AS q1,
           quantile_cont(total_amount, 0.75) OVER location AS q3
    FROM ({VALID_TRIPS}) WINDOW location AS (PARTITION BY pu_location_id)
) WHERE greatest(q1 - total_amount, total_amount - q3) - 1.5 * (q3 - q1) > 1e-9"""
