"""Data quality reports for raw and unified trips. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from farelane.functions import measures, rules
from farelane.functions.codes import CODE_BOOKS
from farelane.functions.sql import with_columns, is_in, literal, aliased_columns
from farelane.schemas import PERIOD_COLUMNS, SERVICES, Service

_COUNT_VALID = f"count_if({rules.IS_VALID})"


def period_counts(trips_df: DataFrame) -> DataFrame:
    """Count rows per service for each non-empty period."""
    count_exprs = {
        f"{name}_rows": f"count_if(service_type = {literal(name)})" for name in SERVICES
    }
    return trips_df.groupBy(*PERIOD_COLUMNS).agg(
        *aliased_columns(**count_exprs, total_rows="count(*)")
    )


def valid_counts(trips_df: DataFrame) -> DataFrame:
    """Count total and valid rows per service-month."""
    return trips_df.groupBy(*PERIOD_COLUMNS, "service_type").agg(
        *aliased_columns(raw_rows="count(*)", valid_rows=_COUNT_VALID)
    )


def rule_counts(trips_df: DataFrame) -> DataFrame:
    """Count the trips that fail each quality rule per service-month, evaluating rules independently."""
    failure_exprs = {
        f"failed_{name}": f"count_if({rules.fails_rule(name)})"
        for name in rules.QUALITY_RULES
    }
    counts_df = trips_df.groupBy("service_type", *PERIOD_COLUMNS).agg(
        *aliased_columns(row_count="count(*)", **failure_exprs, valid_rows=_COUNT_VALID)
    )
    return with_columns(
        counts_df, rejected_pct="100D * (row_count - valid_rows) / row_count"
    )


def load_runs(trips_df: DataFrame) -> DataFrame:
    """Summarize the stored row counts and ingestion times of each load run."""
    return trips_df.groupBy("service_type", "run_id").agg(
        *aliased_columns(
            row_count="count(*)",
            valid_rows=_COUNT_VALID,
            periods="count(DISTINCT source_year, source_month)",
            first_loaded_at="min(ingested_at_utc)",
            last_loaded_at="max(ingested_at_utc)",
            rows_without_time="count_if(ingested_at_utc IS NULL)",
        )
    )


def count_out_of_period(trips_df: DataFrame) -> DataFrame:
    """Count trips picked up outside their file's month, by month offset. Negative offsets are late-arriving trips."""
    offset_expr = "12L * (CAST(year(pickup_datetime) AS BIGINT) - source_year) + month(pickup_datetime) - source_month"
    return (
        with_columns(trips_df, month_offset=offset_expr)
        .filter("month_offset != 0")
        .groupBy("service_type", *PERIOD_COLUMNS, "month_offset")
        .agg(
            *aliased_columns(
                trips="count(*)",
                valid_rows=_COUNT_VALID,
                first_pickup="min(pickup_datetime)",
                last_pickup="max(pickup_datetime)",
            )
        )
    )


def count_missing_values(raw_df: DataFrame, service: Service) -> DataFrame:
    """Count null and NaN values per data column and period in a raw table."""
    missing_exprs = {
        name: (
            f"count_if({name} IS NULL OR isnan({name}))"
            if sql_type == "double"
            else f"count_if({name} IS NULL)"
        )
        for name, sql_type in service.data_columns.items()
    }
    return (
        raw_df.groupBy(*PERIOD_COLUMNS)
        .agg(*aliased_columns(row_count="count(*)", **missing_exprs))
        .unpivot(
            [*PERIOD_COLUMNS, "row_count"],
            list(missing_exprs),
            "column_name",
            "missing",
        )
        .selectExpr(
            f"{literal(service.name)} AS service_type",
            *PERIOD_COLUMNS,
            "column_name",
            "row_count",
            "missing",
            "100D * missing / row_count AS missing_pct",
        )
    )


def null_counts(df: DataFrame, required_columns: Collection[str]) -> DataFrame:
    """Count nulls per column and flag not-null violations in ``required_columns``."""
    counts_df = df.agg(
        *aliased_columns(
            row_count="count(*)", **{name: f"count({name})" for name in df.columns}
        )
    )
    is_required = is_in("column_name", required_columns)
    return counts_df.unpivot(
        "row_count", df.columns, "column_name", "filled"
    ).selectExpr(
        "column_name",
        f"{is_required} AS is_required",
        "row_count",
        "row_count - filled AS nulls",
        f"{is_required} AND filled < row_count AS is_violated",
    )


def code_counts(trips_df: DataFrame) -> DataFrame:
    """Count trips per vendor, rate and payment code, with each code's label."""
    counts_df = trips_df.groupBy(
        "service_type", *(codebook.column for codebook in CODE_BOOKS.values())
    ).count()
    stack_args = ", ".join(
        f"'{field}', {codebook.column}, {codebook.label()}"
        for field, codebook in CODE_BOOKS.items()
    )
    return (
        counts_df.selectExpr(
            "service_type",
            f"stack({len(CODE_BOOKS)}, {stack_args}) AS (field, code, label)",
            "count",
        )
        .groupBy("service_type", "field", "code", "label")
        .agg(*aliased_columns(trips="sum(count)"))
    )


def find_duplicate_trip_ids(trips_df: DataFrame) -> DataFrame:
    """Return trip IDs shared by multiple trips. More than one route indicates an ID collision, not a duplicate."""
    route_counts_df = trips_df.groupBy(
        *aliased_columns(digest=f"unhex({measures.TRIP_ID})"),
        "pu_location_id",
        "do_location_id",
    ).agg(
        *aliased_columns(
            trips="count(*)",
            min_total="min(total_amount)",
            max_total="max(total_amount)",
        )
    )
    return (
        route_counts_df.groupBy("digest")
        .agg(
            *aliased_columns(
                trips="sum(trips)",
                routes="count(*)",
                min_total="min(min_total)",
                max_total="max(max_total)",
            )
        )
        .filter("trips > 1")
        .selectExpr(
            "lower(hex(digest)) AS trip_id", "trips", "routes", "min_total", "max_total"
        )
    )
