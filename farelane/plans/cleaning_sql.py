"""Independent DuckDB reference queries for :mod:`farelane.plans.cleaning`."""

LINEAGE_COLUMNS = (
    "run_id, service_type, source_year, source_month, ingested_at_utc, source_path"
)

_LOAD_TIME = r"""try_cast(regexp_extract(ingested_at_utc, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?') AS TIMESTAMP)"""


def _unified_trips_sql(
    service: str, prefix: str, trip_type_expr: str, airport_fee_expr: str
) -> str:
    return f"""
SELECT '{service}' AS service_type, source_year, source_month,
       {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pu_location_id, dolocationid AS do_location_id, vendorid AS vendor_id,
       ratecodeid AS rate_code_id, payment_type, {trip_type_expr} AS trip_type, passenger_count, trip_distance,
       store_and_fwd_flag, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       congestion_surcharge, {airport_fee_expr} AS airport_fee, total_amount, run_id, {_LOAD_TIME} AS ingested_at_utc
FROM {service}_taxi_trip"""


UNIFIED_TRIPS = f"""
{_unified_trips_sql("yellow", "tpep", "CAST(NULL AS INTEGER)", "airport_fee")}
UNION ALL
{_unified_trips_sql("green", "lpep", "try_cast(round_even(trip_type, 0) AS INTEGER)", "CAST(0 AS DOUBLE)")}"""

_DURATION_MICROSECONDS = "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime))"

_RULE_FLAGS = "bad_times, bad_distance, bad_total, bad_passengers, bad_duration"

FLAGGED_TRIPS = f"""
SELECT *,
       NOT coalesce({_DURATION_MICROSECONDS} > 0, false) AS bad_times,
       NOT coalesce(trip_distance >= 0 AND trip_distance < 500, false) AS bad_distance,
       NOT coalesce(total_amount >= 0 AND total_amount < 10000, false) AS bad_total,
       NOT coalesce(passenger_count BETWEEN 1 AND 9, false) AS bad_passengers,
       NOT coalesce({_DURATION_MICROSECONDS} BETWEEN 60000000 AND 86400000000, false) AS bad_duration,
       ['times', 'distance', 'total', 'passengers', 'duration'][list_position([{_RULE_FLAGS}], true)] AS reason
FROM ({UNIFIED_TRIPS})"""

VALID_TRIPS = f"SELECT * EXCLUDE ({_RULE_FLAGS}, reason) FROM ({FLAGGED_TRIPS}) WHERE reason IS NULL"

REJECTED_TRIPS = (
    f"SELECT * EXCLUDE ({_RULE_FLAGS}) FROM ({FLAGGED_TRIPS}) WHERE reason IS NOT NULL"
)

RAW_PERIOD_COUNTS = f"""
SELECT source_year, source_month, count(*) FILTER (service_type = 'yellow') AS yellow_rows,
       count(*) FILTER (service_type = 'green') AS green_rows, count(*) AS total_rows
FROM ({UNIFIED_TRIPS}) GROUP BY ALL"""

LOAD_LINEAGE = f"""
SELECT service_type, run_id, count(*) AS row_count, count(*) - count(reason) AS valid_rows,
       count(DISTINCT (source_year, source_month)) AS periods, min(ingested_at_utc) AS first_loaded_at,
       max(ingested_at_utc) AS last_loaded_at, count(*) - count(ingested_at_utc) AS rows_without_time
FROM ({FLAGGED_TRIPS}) GROUP BY ALL"""

OUT_OF_PERIOD_TRIPS = f"""
SELECT service_type, source_year, source_month,
       12 * (year(pickup_datetime) - source_year) + month(pickup_datetime) - source_month AS month_offset,
       count(*) AS trips, count(*) - count(reason) AS valid_rows,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ({FLAGGED_TRIPS}) WHERE month_offset <> 0 GROUP BY ALL"""


def _null_profile_sql(service: str) -> str:
    return f"""
SELECT '{service}' AS service_type, source_year, source_month, column_name, count(*) AS row_count,
       count(*) FILTER (is_missing) AS missing, 100 * missing / row_count AS missing_pct
FROM (
    UNPIVOT (
        SELECT source_year, source_month,
               COLUMNS(* EXCLUDE ({LINEAGE_COLUMNS})) IS NULL
               OR (typeof(COLUMNS(* EXCLUDE ({LINEAGE_COLUMNS}))) = 'DOUBLE'
                   AND CAST(COLUMNS(* EXCLUDE ({LINEAGE_COLUMNS})) AS VARCHAR) LIKE '%nan')
        FROM {service}_taxi_trip
    ) ON COLUMNS(* EXCLUDE (source_year, source_month)) INTO NAME column_name VALUE is_missing
) GROUP BY source_year, source_month, column_name"""


RAW_NULL_PROFILE = (
    f"{_null_profile_sql('yellow')} UNION ALL {_null_profile_sql('green')}"
)

QUALITY_RULE_COUNTS = f"""
SELECT service_type, source_year, source_month, count(*) AS row_count,
       count(*) FILTER (bad_times) AS failed_times, count(*) FILTER (bad_distance) AS failed_distance,
       count(*) FILTER (bad_total) AS failed_total, count(*) FILTER (bad_passengers) AS failed_passengers,
       count(*) FILTER (bad_duration) AS failed_duration, count(*) - count(reason) AS valid_rows,
       100 * count(reason) / count(*) AS rejected_pct
FROM ({FLAGGED_TRIPS}) GROUP BY ALL"""

# Map vendor, rate and payment codes to their labels.
_VENDOR_LABEL = """ifnull(
    MAP {1: 'Creative Mobile Technologies', 2: 'VeriFone Inc', 6: 'Vendor 6', 7: 'Vendor 7'}[vendor_id], 'Unknown')"""
RATE_CODE_LABEL = """ifnull(
    MAP {1: 'Standard rate', 2: 'JFK', 3: 'Newark', 4: 'Nassau or Westchester', 5: 'Negotiated fare',
         6: 'Group ride', 99: 'Unknown'}[rate_code_id], 'Other')"""
_PAYMENT_LABEL = """ifnull(
    MAP {1: 'Credit card', 2: 'Cash', 3: 'No charge', 4: 'Dispute', 5: 'Unknown', 6: 'Voided trip'}[payment_type],
    'Unknown')"""

ENRICHED_TRIPS = rf"""
SELECT * EXCLUDE (fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                  congestion_surcharge, airport_fee, total_amount),
       ifnull(COLUMNS('_amount$|^extra$|_tax$|_surcharge$|_fee$'), 0),
       md5(concat(service_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
                  regexp_replace(CAST(fare_amount AS VARCHAR), '\.0$', ''))) AS trip_id,
       CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dropoff_datetime AS DATE) AS dropoff_date, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour,
       CAST(dayofweek(pickup_datetime) AS INTEGER) AS day_of_week,
       pickup_hour IN (7, 8, 9, 17, 18, 19) AS is_rush_hour, isodow(pickup_datetime) > 5 AS is_weekend,
       {_DURATION_MICROSECONDS} / 6e7 AS trip_duration_min, trip_distance / ({_DURATION_MICROSECONDS} / 3.6e9) AS avg_speed_mph,
       if(fare_amount > 0, tip_amount / fare_amount * 100, 0) AS tip_pct,
       {_VENDOR_LABEL} AS vendor_name, {RATE_CODE_LABEL} AS rate_code_desc, {_PAYMENT_LABEL} AS payment_type_desc
FROM ({VALID_TRIPS})"""

TRIPS_WITH_ZONES = f"""
SELECT trip.*, ifnull(origin.zone, 'Unknown') AS pu_zone, ifnull(origin.borough, 'Unknown') AS pu_borough,
       ifnull(goal.zone, 'Unknown') AS do_zone, ifnull(goal.borough, 'Unknown') AS do_borough
FROM ({ENRICHED_TRIPS}) AS trip
LEFT JOIN taxi_zone_lookup AS origin ON origin.locationid = pu_location_id
LEFT JOIN taxi_zone_lookup AS goal ON goal.locationid = do_location_id"""

_TRIP_COLUMNS = (
    "service_type, source_year, source_month, pickup_datetime, dropoff_datetime"
)

TRIP_ZONE_NAMES = f"""
SELECT {_TRIP_COLUMNS}, pu_location_id, pu_zone, pu_borough, do_location_id, do_zone, do_borough FROM ({TRIPS_WITH_ZONES})"""

TRIP_TIME_FEATURES = f"""
SELECT {_TRIP_COLUMNS}, pickup_date, pickup_hour, dropoff_date, dropoff_hour, day_of_week, is_rush_hour, is_weekend,
       trip_duration_min
FROM ({ENRICHED_TRIPS})"""

TRIP_FARE_METRICS = f"""
SELECT {_TRIP_COLUMNS}, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       congestion_surcharge, airport_fee, total_amount, avg_speed_mph, tip_pct
FROM ({ENRICHED_TRIPS})"""

CODE_LABEL_COUNTS = f"""
SELECT service_type, field, code, label, count(*) AS trips
FROM (
    SELECT service_type, unnest(['vendor_name', 'rate_code_desc', 'payment_type_desc']) AS field,
           unnest([vendor_id, rate_code_id, payment_type]) AS code,
           unnest([vendor_name, rate_code_desc, payment_type_desc]) AS label
    FROM ({ENRICHED_TRIPS})
) GROUP BY ALL"""

TRIP_ID_COLLISIONS = f"""
SELECT trip_id, count(*) AS trips, count(DISTINCT [pu_location_id, do_location_id]) AS routes,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM ({ENRICHED_TRIPS}) GROUP BY ALL HAVING trips > 1"""

ZONE_MATCH_AUDIT = f"""
WITH used AS (
    SELECT side, location_id, count(*) AS trips
    FROM (SELECT unnest(['pickup', 'dropoff']) AS side, unnest([pu_location_id, do_location_id]) AS location_id
          FROM ({VALID_TRIPS}))
    GROUP BY ALL
)
SELECT side, location_id, trips, count(locationid) AS lookup_rows,
       CASE WHEN location_id IS NULL THEN 'null_id' WHEN lookup_rows = 0 THEN 'unmatched'
            WHEN lookup_rows > 1 THEN 'repeated' WHEN count(zone || borough) = 0 THEN 'unnamed' END AS problem
FROM used LEFT JOIN taxi_zone_lookup ON locationid = location_id
GROUP BY side, location_id, trips HAVING problem IS NOT NULL"""
