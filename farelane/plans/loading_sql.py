"""Independent DuckDB reference queries for :mod:`farelane.plans.loading` and for table contents after a load."""

from farelane.plans.cleaning_sql import UNIFIED_TRIPS
from farelane.schemas import GREEN, SERVICES, YELLOW, Service

_RAW_COLUMNS = " UNION ALL ".join(
    f"SELECT '{name}' AS service_type, unnest({list(service.data_columns)}) AS column_name"
    for name, service in SERVICES.items()
)

_LISTED_COLUMNS = """
SELECT file_name, lower(entry.col_name) AS column_name, entry.col_name AS file_spelling, entry.col_type AS file_type
FROM (SELECT file_name, unnest(file_columns) AS entry, generate_subscripts(file_columns, 1) AS place FROM trip_files)
WHERE entry.col_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, lower(entry.col_name) ORDER BY place) = 1"""

_STORED_MONTH_STATS = f"""
SELECT service_type, source_year, source_month, count(*) AS stored_rows, max(ingested_at_utc) AS last_loaded_at
FROM ({UNIFIED_TRIPS}) GROUP BY ALL"""

FILE_VALIDATION_RESULTS = rf"""
WITH proper AS (
    SELECT file_name, split_part(file_name, '_', 1) AS service_type,
           try_cast(file_name[-15:-12] AS INTEGER) AS source_year,
           try_cast(file_name[-10:-9] AS INTEGER) AS source_month,
           if(service_type = 'yellow',
              (SELECT count(*) FROM yellow_tripdata AS own WHERE own.file_name = trip_files.file_name),
              (SELECT count(*) FROM green_tripdata AS own WHERE own.file_name = trip_files.file_name)) AS file_rows
    FROM trip_files
    WHERE regexp_full_match(file_name, '(yellow|green)_tripdata_\d\d\d\d-(0[1-9]|1[012])\.parquet')
), gaps AS (
    SELECT file_name, string_agg(column_name, ',' ORDER BY column_name) AS absent
    FROM proper JOIN ({_RAW_COLUMNS}) USING (service_type) ANTI JOIN ({_LISTED_COLUMNS}) USING (file_name, column_name)
    WHERE column_name NOT IN ('airport_fee', 'cbd_congestion_fee') GROUP BY ALL
)
SELECT file_name, service_type, source_year, source_month, file_rows,
       CASE WHEN service_type IS NULL THEN 'bad_name' WHEN source_year NOT BETWEEN 2023 AND 2025 THEN 'out_of_range'
            WHEN file_columns IS NULL THEN 'unreadable' WHEN file_rows = 0 THEN 'empty'
            WHEN absent IS NOT NULL THEN 'missing_column' ELSE 'ok' END AS status,
       if(status = 'missing_column', absent, NULL) AS missing_columns
FROM trip_files LEFT JOIN proper USING (file_name) LEFT JOIN gaps USING (file_name)"""

LOADABLE_FILES = f"SELECT * FROM ({FILE_VALIDATION_RESULTS}) WHERE status = 'ok'"


def _expected_files_sql(first_year: int) -> str:
    return f"""
SELECT *, printf('%s_tripdata_%d-%02d.parquet', service_type, source_year, source_month) AS file_name
FROM (
    SELECT unnest(['yellow', 'green']) AS service_type, CAST(serial // 12 AS INTEGER) AS source_year,
           CAST(serial % 12 + 1 AS INTEGER) AS source_month
    FROM range({first_year} * 12, 2026 * 12) AS months(serial)
)"""


SOURCE_COVERAGE = f"""
SELECT service_type, source_year, source_month, file_name, ifnull(stored_rows, 0) AS stored_rows
FROM ({_expected_files_sql(2015)}) LEFT JOIN ({_STORED_MONTH_STATS}) USING (service_type, source_year, source_month)
WHERE file_name NOT IN (SELECT file_name FROM trip_files)"""


def _as_integer(expr: str) -> str:
    return f"try_cast(trunc(CAST({expr} AS DOUBLE)) AS INTEGER)"


_LOSSY_CAST_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS service_type, file_name, '{column}' AS column_name,
               count({column}) - count({_as_integer(column)}) AS nulled,
               count(*) FILTER ({column} <> {_as_integer(column)}) AS truncated
        FROM {name}_tripdata GROUP BY file_name"""
    for name, service in SERVICES.items()
    for column, sql_type in service.data_columns.items()
    if sql_type == "int"
)

SCHEMA_DRIFT = f"""
WITH loadable AS ({LOADABLE_FILES}), in_file AS (
    SELECT service_type, listed.* FROM loadable JOIN ({_LISTED_COLUMNS}) AS listed USING (file_name)
), in_table AS (
    SELECT service_type, file_name, column_name, true AS wanted FROM loadable JOIN ({_RAW_COLUMNS}) USING (service_type)
)
SELECT file_name, column_name, file_spelling, file_type,
       CASE WHEN file_spelling IS NULL THEN 'filled' WHEN wanted THEN 'kept' ELSE 'dropped' END AS action,
       ifnull(nulled, 0) AS values_nulled, ifnull(truncated, 0) AS values_truncated
FROM in_file FULL JOIN in_table USING (service_type, file_name, column_name)
LEFT JOIN ({_LOSSY_CAST_COUNTS}) USING (service_type, file_name, column_name)"""


def loaded_rows_sql(service: Service) -> str:
    """Return SQL for the raw rows produced by a service's loadable files."""

    def column_expr(name: str, sql_type: str) -> str:
        if name in ("airport_fee", "cbd_congestion_fee"):
            files_with_column_sql = f"SELECT file_name FROM ({_LISTED_COLUMNS}) WHERE column_name = '{name}'"
            return f"if(file_name IN ({files_with_column_sql}), {name}, NULL)"
        return _as_integer(name) if sql_type == "int" else name

    select_list = ", ".join(
        f"{column_expr(name, sql_type)} AS {name}"
        for name, sql_type in service.data_columns.items()
    )
    return f"""
SELECT 'raw_{service.name}_20251001_000000' AS run_id, service_type, source_year, source_month,
       '2025-10-01T00:00:00+00:00' AS ingested_at_utc, file_name AS source_path, {select_list}
FROM {service.name}_tripdata JOIN ({LOADABLE_FILES}) USING (file_name) WHERE service_type = '{service.name}'"""


def _stored_rows_sql(service: Service, join_type: str) -> str:
    service_files_sql = (
        f"SELECT * FROM ({LOADABLE_FILES}) WHERE service_type = '{service.name}'"
    )
    return f"SELECT * FROM {service.raw_table} {join_type} JOIN ({service_files_sql}) USING (source_year, source_month)"


def table_after_load_sql(service: Service) -> str:
    """Return SQL for a service's raw table after its loadable files have overwritten their periods."""
    return f"{_stored_rows_sql(service, 'ANTI')} UNION ALL {loaded_rows_sql(service)}"


ZONES_AFTER_LOAD = """
WITH records AS (
    SELECT [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM zone_csv WHERE line <> '' QUALIFY line_no > min(line_no) OVER ()
)
SELECT if(regexp_full_match(fields[1], ' *[+-]?[0-9]+ *'), try_cast(fields[1] AS BIGINT), NULL) AS locationid,
       fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM records
UNION ALL
SELECT * FROM taxi_zone_lookup WHERE NOT EXISTS (SELECT 1 FROM records)"""

INGEST_COUNTS = f"""
SELECT service_type, source_year, source_month, status,
       count(*) FILTER (status = 'ok') AS files_processed, count(*) FILTER (status <> 'ok') AS files_skipped,
       CAST(sum(if(status = 'ok', stored_rows, 0)) AS BIGINT) AS rows_deleted,
       CAST(sum(if(status = 'unreadable', 0, file_rows)) AS BIGINT) AS rows_read,
       CAST(sum(if(status = 'ok', file_rows, 0)) AS BIGINT) AS rows_written,
       100 * (rows_read - rows_written) / nullif(rows_read, 0) AS loss_pct
FROM (
    SELECT service_type, source_year, source_month, ifnull(status, 'missing') AS status,
           ifnull(file_rows, 0) AS file_rows, ifnull(stored_rows, 0) AS stored_rows
    FROM ({_expected_files_sql(2023)})
    LEFT JOIN ({FILE_VALIDATION_RESULTS}) USING (service_type, source_year, source_month)
    LEFT JOIN ({_STORED_MONTH_STATS}) USING (service_type, source_year, source_month)
) GROUP BY GROUPING SETS ((service_type, source_year, source_month, status), (service_type))"""

CHANGED_FILES = f"""
SELECT service_type, source_year, source_month, file_name, last_loaded_at,
       CASE WHEN stored_rows IS NULL THEN 'added' WHEN modified_at <= last_loaded_at THEN 'kept'
            ELSE 'replaced' END AS action,
       ifnull(stored_rows, 0) AS rows_before, if(action = 'kept', stored_rows, file_rows) AS rows_after
FROM ({LOADABLE_FILES}) JOIN trip_files USING (file_name)
LEFT JOIN ({_STORED_MONTH_STATS}) USING (service_type, source_year, source_month)"""


def _reload_diff_sql(service: Service) -> str:
    select_list = f"source_year, source_month, {', '.join(service.data_columns)}"
    return f"""
WITH stored AS (SELECT {select_list} FROM ({_stored_rows_sql(service, "SEMI")})),
     delivered AS (SELECT {select_list} FROM ({loaded_rows_sql(service)}))
SELECT '{service.name}' AS service_type, source_year, source_month,
       count(*) FILTER (fate <> 'added') AS rows_stored, count(*) FILTER (fate <> 'removed') AS rows_delivered,
       count(*) FILTER (fate = 'unchanged') AS rows_unchanged, count(*) FILTER (fate = 'removed') AS rows_removed,
       count(*) FILTER (fate = 'added') AS rows_added
FROM (
    SELECT *, 'unchanged' AS fate FROM (FROM stored INTERSECT ALL FROM delivered)
    UNION ALL SELECT *, 'removed' FROM (FROM stored EXCEPT ALL FROM delivered)
    UNION ALL SELECT *, 'added' FROM (FROM delivered EXCEPT ALL FROM stored)
) GROUP BY source_year, source_month"""


RELOAD_DIFF = f"({_reload_diff_sql(YELLOW)}) UNION ALL ({_reload_diff_sql(GREEN)})"


def override_tables(query: str, **overrides: str) -> str:
    """Wrap ``query`` in CTEs that shadow each named table with the result of its override query."""
    materialized_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({table_sql})"
        for name, table_sql in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in overrides)
    return f"WITH {materialized_ctes} FROM (WITH {alias_ctes} FROM ({query}))"
