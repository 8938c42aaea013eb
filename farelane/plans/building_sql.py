"""Independent DuckDB reference queries for :mod:`farelane.plans.building`."""

from farelane.plans.cleaning_sql import FLAGGED_TRIPS, TRIPS_WITH_ZONES, UNIFIED_TRIPS
from farelane.plans.loading_sql import (
    LOADABLE_FILES,
    ZONES_AFTER_LOAD,
    loaded_rows_sql,
    table_after_load_sql,
    override_tables,
)
from farelane.schemas import GREEN, OBT_SCHEMA, OBT_REQUIRED_COLUMNS, YELLOW

FULL_OBT = f"""
SELECT {", ".join(OBT_SCHEMA)}
FROM (
    SELECT *, source_year AS partition_year, source_month AS partition_month, source_year AS year,
           source_month AS month, service_type AS source_service, TIMESTAMP '2025-10-02' AS obt_created_at
    FROM ({TRIPS_WITH_ZONES})
)"""

REBUILT_OBT = (
    f"SELECT * REPLACE (TIMESTAMP '2025-10-03' AS obt_created_at) FROM ({FULL_OBT})"
)

_REBUILD_FILTER = "(service_type = 'yellow' AND year = 2024 AND month IN (1, 2, 3))"

PARTLY_REBUILT_OBT = f"""
FROM ({FULL_OBT}) WHERE NOT {_REBUILD_FILTER}
UNION ALL
FROM ({override_tables(REBUILT_OBT, yellow_taxi_trip=table_after_load_sql(YELLOW))}) WHERE {_REBUILD_FILTER}"""

DELIVERED_ONLY_TABLES = {
    service.raw_table: loaded_rows_sql(service) for service in (YELLOW, GREEN)
}

OBT_WITH_KEPT_PERIODS = f"""
FROM ({FULL_OBT}) ANTI JOIN ({LOADABLE_FILES}) USING (source_year, source_month)
UNION ALL
FROM ({override_tables(REBUILT_OBT, **DELIVERED_ONLY_TABLES)})"""

TABLES_AFTER_LOAD = {
    **{service.raw_table: table_after_load_sql(service) for service in (YELLOW, GREEN)},
    "taxi_zone_lookup": ZONES_AFTER_LOAD,
}
_LOADED_MONTHS_JOIN = (
    f"JOIN ({LOADABLE_FILES}) USING (service_type, source_year, source_month)"
)

REFRESHED_OBT = f"""
FROM ({FULL_OBT}) ANTI {_LOADED_MONTHS_JOIN}
UNION ALL
FROM ({override_tables(REBUILT_OBT, **TABLES_AFTER_LOAD)}) SEMI {_LOADED_MONTHS_JOIN}"""

OBT_WITH_NEW_ZONES = f"""
SELECT trip_id, partition_year, partition_month, service_type, pu_location_id, pu_zone, pu_borough,
       do_location_id, do_zone, do_borough, total_amount
FROM ({override_tables(FULL_OBT, taxi_zone_lookup=ZONES_AFTER_LOAD)})"""

BUILD_COUNTS = f"""
SELECT source_year AS partition_year, source_month AS partition_month, service_type,
       count(*) FILTER (stage IN ('valid', 'rejected')) AS raw_rows, count(*) FILTER (stage = 'valid') AS valid_rows,
       count(*) FILTER (stage = 'written') AS rows_written, 'obt_v2_20251002_000000' AS build_run_id
FROM (
    SELECT source_year, source_month, service_type, if(reason IS NULL, 'valid', 'rejected') AS stage
    FROM ({FLAGGED_TRIPS})
    UNION ALL SELECT source_year, source_month, service_type, 'written' FROM ({FULL_OBT})
    UNION ALL SELECT source_year, source_month, unnest(['yellow', 'green']), 'listed' FROM ({UNIFIED_TRIPS})
) GROUP BY ROLLUP ((source_year, source_month), service_type)"""

MAINTAINED_MONTHS = f"""
SELECT source_year AS partition_year, source_month AS partition_month, bool_and(origin = 'upkeep') AS was_added,
       count(*) FILTER (origin = 'obt') AS row_count
FROM (
    SELECT source_year, source_month, 'obt' AS origin FROM ({FULL_OBT})
    UNION ALL SELECT source_year, source_month, 'raw' FROM ({UNIFIED_TRIPS})
    UNION ALL SELECT CAST(2023 + serial // 12 AS INTEGER), CAST(1 + serial % 12 AS INTEGER), 'upkeep'
              FROM range(36) AS months(serial)
) WHERE [source_year, source_month] NOT IN ([2022, 12], [2015, 1]) GROUP BY ALL"""

OBT_NULL_COUNTS = f"""
SELECT column_name, column_name IN {OBT_REQUIRED_COLUMNS} AS is_required, row_count, row_count - filled AS "nulls",
       is_required AND filled < row_count AS is_violated
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({FULL_OBT}))
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)"""
