"""Independent DuckDB reference queries for :mod:`farelane.plans.preprocessing`."""

from farelane.plans.cleaning_sql import RATE_CODE_LABEL, UNIFIED_TRIPS
from farelane.plans.profiling_sql import (
    MODEL_SPLITS,
    NUMERIC_FEATURES,
    TRAIN_ROWS,
    unpivot_sql,
)

_IMPUTED_COLUMNS = (
    "trip_distance",
    "passenger_count",
    "pickup_hour",
    "day_of_week",
    "is_weekend",
    "is_rush_hour",
)
_IMPUTE_EXPRESSIONS = ", ".join(
    f"ifnull(CAST({name} AS DOUBLE), (SELECT median(CAST(train.{name} AS DOUBLE)) FROM train)) AS {name}"
    for name in _IMPUTED_COLUMNS
)
_MISSING_COUNT = " + ".join(
    f"CAST(with_gaps.{name} IS NULL AS INTEGER)" for name in _IMPUTED_COLUMNS
)

IMPUTED_FEATURES = f"""
WITH train AS ({TRAIN_ROWS}), with_gaps AS (
    SELECT pickup_datetime, if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance, passenger_count,
           hour(pickup_datetime) AS pickup_hour, dayofweek(pickup_datetime) AS day_of_week,
           source_month AS month, source_year AS year, isodow(pickup_datetime) > 5 AS is_weekend,
           pickup_hour IN (7, 8, 9, 17, 18, 19) AS is_rush_hour, service_type,
           ifnull(CAST(vendor_id AS VARCHAR), 'Unknown') AS vendor_id, {RATE_CODE_LABEL} AS rate_code_desc,
           ifnull(borough, 'Unknown') AS pu_borough, ifnull(zone, 'Unknown') AS pu_zone
    FROM ({UNIFIED_TRIPS}) LEFT JOIN taxi_zone_lookup ON locationid = pu_location_id
)
SELECT * REPLACE ({_IMPUTE_EXPRESSIONS}), {_MISSING_COUNT} AS n_filled
FROM with_gaps"""

TOP_K_ZONE_ROWS = f"""
WITH kept AS (SELECT pu_zone FROM ({TRAIN_ROWS}) GROUP BY pu_zone ORDER BY count(*) DESC, pu_zone LIMIT 20)
SELECT *, if(pu_zone IN (FROM kept), pu_zone, 'Other') AS pu_zone_topk FROM ({MODEL_SPLITS})"""

_ONE_HOT_COLUMNS = "service_type, vendor_id, rate_code_desc, pu_borough, pu_zone_topk"

FEATURE_CATALOG = f"""
SELECT CAST(row_number() OVER (ORDER BY kind, place, feature) - 1 AS INTEGER) AS position, feature, kind, center, scale
FROM (
    SELECT column_name AS feature, 'numeric' AS kind,
           list_position({NUMERIC_FEATURES.split(", ")}, column_name) AS place,
           avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM ({unpivot_sql(TRAIN_ROWS, NUMERIC_FEATURES)}) GROUP BY column_name
    UNION ALL
    SELECT DISTINCT column_name || '=' || ifnull(value, 'Unknown'), 'one_hot',
           list_position({_ONE_HOT_COLUMNS.split(", ")}, column_name), NULL, NULL
    FROM ({unpivot_sql(TOP_K_ZONE_ROWS, _ONE_HOT_COLUMNS, "VARCHAR")}) WHERE split = 'train'
    UNION ALL
    SELECT unnest(['trip_distance^2', 'trip_distance*pickup_hour', 'pickup_hour^2']), 'polynomial',
           unnest([1, 2, 3]), NULL, NULL
)"""
