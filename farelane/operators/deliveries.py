"""Validate source trip files and conform their rows to the raw schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.clock import as_utc, run_id
from farelane.functions import casts
from farelane.functions.sql import (
    array_of,
    with_columns,
    identifier,
    is_in,
    literal,
    aliased_columns,
    select_expressions,
)
from farelane.runtime import create_local_df
from farelane.schemas import (
    OPTIONAL_COLUMNS,
    PERIOD_COLUMNS,
    SERVICES,
    Service,
    ServiceMonth,
)

LOAD_YEARS = range(2023, 2026)

_FILE_NAME_PATTERN = (
    rf"^({'|'.join(SERVICES)})_tripdata_([0-9]{{4}})-(0[1-9]|1[0-2])\.parquet\z"
)
_SERVICE_MONTH_COLUMNS = ("service_type", *PERIOD_COLUMNS)


def _extract_file_name_part(group: int) -> str:
    return f"nullif(regexp_extract(file_name, r'{_FILE_NAME_PATTERN}', {group}), '')"


def _case_by_service(columns_by_service: dict[str, Sequence[str]]) -> str:
    cases = " ".join(
        f"WHEN {literal(service)} THEN {array_of(names)}"
        for service, names in columns_by_service.items()
    )
    return f"CASE service_type {cases} END"


def validate_files(
    inventory_df: DataFrame, years: Iterable[int] = LOAD_YEARS
) -> DataFrame:
    """Add each file's service, period and validation ``status``, plus ``missing_columns`` if it fails that check.

    ``inventory_df`` has ``file_name``, ``file_columns`` (null if unreadable) and ``file_rows``. The status is the
    first failed check (bad_name, out_of_range, unreadable, empty, missing_column), or ok if all checks pass.
    """
    required_expr = _case_by_service(
        {name: sorted(service.required_columns) for name, service in SERVICES.items()}
    )
    missing_expr = f"array_except({required_expr}, transform(file_columns, entry -> lower(entry.col_name)))"
    parsed_df = with_columns(
        inventory_df,
        service_type=_extract_file_name_part(1),
        source_year=f"CAST({_extract_file_name_part(2)} AS INT)",
        source_month=f"CAST({_extract_file_name_part(3)} AS INT)",
    )
    validated_df = with_columns(
        parsed_df,
        file_rows="CASE WHEN service_type IS NOT NULL THEN file_rows END",
        status=f"""CASE WHEN service_type IS NULL THEN 'bad_name'
                        WHEN NOT {is_in("source_year", years)} THEN 'out_of_range'
                        WHEN file_columns IS NULL THEN 'unreadable'
                        WHEN file_rows = 0 THEN 'empty'
                        WHEN size({missing_expr}) > 0 THEN 'missing_column'
                        ELSE 'ok' END""",
    )
    return with_columns(
        validated_df,
        missing_columns=f"CASE WHEN status = 'missing_column' THEN array_join({missing_expr}, ',') END",
    )


def conform_to_raw_schema(
    source_df: DataFrame, service: Service, run_time: datetime
) -> DataFrame:
    """Conform source rows to the raw schema. Each row must have a valid ``file_name``.

    Columns are matched case-insensitively, extra columns are dropped, missing optional columns are filled with
    nulls, and lineage columns are added for this run. Supports batch and streaming DataFrames.
    """
    source_columns = {}
    for name, sql_type in source_df.dtypes:
        source_columns.setdefault(name.lower(), (identifier(name), sql_type))
    data_exprs = {}
    for name, sql_type in service.data_columns.items():
        if name in source_columns:
            data_exprs[name] = casts.cast_to_warehouse_type(
                *source_columns[name], sql_type
            )
        elif name in OPTIONAL_COLUMNS:
            data_exprs[name] = f"CAST(NULL AS {sql_type})"
        else:
            raise ValueError(f"{service.name} trips need the column {name}")
    lineage_exprs = {
        "run_id": literal(run_id(f"raw_{service.name}", run_time)),
        "service_type": literal(service.name),
        "source_year": f"CAST(substr(file_name, {-len('YYYY-MM.parquet')}, 4) AS INT)",
        "source_month": f"CAST(substr(file_name, {-len('MM.parquet')}, 2) AS INT)",
        "ingested_at_utc": literal(as_utc(run_time).isoformat()),
        "source_path": "file_name",
    }
    return select_expressions(source_df, **lineage_exprs, **data_exprs)


def find_missing_files(
    files_df: DataFrame, trips_df: DataFrame, expected: Collection[ServiceMonth]
) -> DataFrame:
    """Return the expected service-months that have no file, with the count of unified trips already stored."""
    expected_df = create_local_df(
        files_df.sparkSession,
        [
            (month.service, month.year, month.month, month.file_name)
            for month in expected
        ],
        "service_type string, source_year int, source_month int, file_name string",
    )
    stored_counts_df = trips_df.groupBy(*_SERVICE_MONTH_COLUMNS).count()
    return (
        expected_df.join(files_df, "file_name", "left_anti")
        .join(stored_counts_df, list(_SERVICE_MONTH_COLUMNS), "left")
        .selectExpr(
            *_SERVICE_MONTH_COLUMNS, "file_name", "coalesce(count, 0) AS stored_rows"
        )
    )


def count_lossy_casts(source_df: DataFrame, service: Service) -> DataFrame:
    """Count the values that are nulled or truncated on load, per file and integer column."""
    stack_rows = []
    for name in (
        name for name, sql_type in service.data_columns.items() if sql_type == "int"
    ):
        double_expr = f"try_cast({name} AS DOUBLE)"
        nulled_expr = f"count_if({name} IS NOT NULL AND {casts.fits_int(double_expr)} IS NOT TRUE)"
        truncated_expr = f"count_if({casts.fits_int(double_expr)} AND {double_expr} != rint({double_expr}))"
        stack_rows.append(f"{literal(name)}, {nulled_expr}, {truncated_expr}")
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, values_nulled, values_truncated)"
    return source_df.groupBy("file_name").agg(F.expr(stack_expr))


def detect_schema_drift(
    valid_files_df: DataFrame, lossy_casts_df: DataFrame
) -> DataFrame:
    """Report whether each column of each validated file is kept, null-filled or dropped, with its lossy cast counts."""
    expected_expr = _case_by_service(
        {name: list(service.data_columns) for name, service in SERVICES.items()}
    )
    columns_df = with_columns(
        valid_files_df,
        listed="transform(file_columns, entry -> lower(entry.col_name))",
        wanted=expected_expr,
    )
    columns_df = with_columns(
        columns_df, column_name="explode(array_compact(array_union(listed, wanted)))"
    )
    columns_df = with_columns(
        columns_df,
        entry="get(file_columns, CAST(array_position(listed, column_name) AS INT) - 1)",
    )
    return columns_df.join(lossy_casts_df, ["file_name", "column_name"], "left").select(
        "file_name",
        "column_name",
        *aliased_columns(
            file_spelling="entry.col_name",
            file_type="entry.col_type",
            action="""CASE WHEN entry IS NULL THEN 'filled'
                           WHEN array_contains(wanted, column_name) THEN 'kept'
                           ELSE 'dropped' END""",
            values_nulled="coalesce(values_nulled, 0)",
            values_truncated="coalesce(values_truncated, 0)",
        ),
    )


def diff_raw_rows(
    stored_df: DataFrame, incoming_df: DataFrame, service: Service
) -> DataFrame:
    """Count unchanged, removed and added raw rows per period, comparing data columns and including duplicates.

    Uses a union and aggregation instead of a join, so duplicates are combined before the shuffle
    and null, NaN and negative zero each compare equal to themselves.
    """
    group_columns = [*PERIOD_COLUMNS, *service.data_columns]
    counts_df = (
        stored_df.selectExpr(*group_columns, "true AS is_stored")
        .union(incoming_df.selectExpr(*group_columns, "false AS is_stored"))
        .groupBy(*group_columns)
        .agg(
            *aliased_columns(
                stored="count_if(is_stored)", delivered="count_if(NOT is_stored)"
            )
        )
    )
    return counts_df.groupBy(
        *aliased_columns(service_type=literal(service.name)), *PERIOD_COLUMNS
    ).agg(
        *aliased_columns(
            rows_stored="sum(stored)",
            rows_delivered="sum(delivered)",
            rows_unchanged="sum(least(stored, delivered))",
            rows_removed="sum(greatest(stored - delivered, 0))",
            rows_added="sum(greatest(delivered - stored, 0))",
        )
    )
