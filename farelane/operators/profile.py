"""Exact descriptive statistics for DataFrames of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame

from farelane.functions.sql import with_columns, literal, aliased_columns
from farelane.operators.joins import join_lookup
from farelane.operators.quantiles import exact_quantiles, value_counts
from farelane.runtime import materialize, create_local_df

# Prevents floating-point rounding from pushing a value across an outlier threshold or bin edge.
EDGE_TOLERANCE = "1e-9"

_HISTOGRAM_SCHEMA = "bin int, lower_edge double, upper_edge double, trips bigint"


def _outlier_side(value: str) -> str:
    """Return SQL that yields 'low' or 'high' for values more than 1.5 IQR outside the quartiles, otherwise null."""
    return f"""CASE WHEN {value} < q1 - 1.5D * (q3 - q1) - {EDGE_TOLERANCE} THEN 'low'
                    WHEN {value} > q3 + 1.5D * (q3 - q1) + {EDGE_TOLERANCE} THEN 'high' END"""


def _column_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return create_local_df(
        rows.sparkSession, [(name,) for name in columns], "column_name string"
    )


def _with_quartiles(counts_df: DataFrame) -> DataFrame:
    """Join quartiles onto value counts. The quartiles (one row per column) are collected so their size is known."""
    quartiles_df = exact_quantiles(counts_df)
    local_quartiles_df = counts_df.sparkSession.createDataFrame(
        quartiles_df.toArrow(), quartiles_df.schema
    )
    return join_lookup(counts_df, local_quartiles_df, ["column_name"], "inner")


def scaling_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for the row count ``n`` and a struct of each column's mean and population standard deviation.

    For a constant column, ``center`` is its exact value and ``scale`` is 1.
    """
    struct_exprs = {
        name: f"""if(min({name}) < max({name}),
                     named_struct('center', avg({name}), 'scale', stddev_pop({name})),
                     named_struct('center', CAST(min({name}) AS DOUBLE), 'scale', 1D))"""
        for name in columns
    }
    return aliased_columns(n="count(*)", **struct_exprs)


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each column."""
    counts_df = value_counts(rows, columns)
    # Centering on the median avoids catastrophic cancellation and makes both sums exactly 0 for a constant column.
    sum_deviations = "sum(weight * (value - median))"
    sum_squares = "sum(weight * pow(value - median, 2))"
    summary_df = (
        _with_quartiles(counts_df)
        .groupBy("column_name", "n", "q1", "median", "q3")
        .agg(
            *aliased_columns(
                mean=f"median + {sum_deviations} / n",
                std=f"sqrt(try_divide(greatest({sum_squares} - pow({sum_deviations}, 2) / n, 0D), n - 1))",
                min_value="min(value)",
                max_value="max(value)",
            )
        )
    )
    return (
        _column_names(rows, columns)
        .join(summary_df, "column_name", "left")
        .selectExpr(
            "column_name",
            "coalesce(n, 0) AS n",
            "mean",
            "std",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
        )
    )


def boxplots(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each non-empty column."""
    with_quartiles_df = _with_quartiles(value_counts(rows, columns))
    return (
        with_columns(with_quartiles_df, side=_outlier_side("value"))
        .groupBy("column_name", "q1", "median", "q3")
        .agg(
            *aliased_columns(
                lower_whisker="least(q1, min(value) FILTER (WHERE side IS NULL))",
                upper_whisker="greatest(q3, max(value) FILTER (WHERE side IS NULL))",
                outliers_below="sum(if(side = 'low', weight, 0))",
                outliers_above="sum(if(side = 'high', weight, 0))",
            )
        )
    )


def find_group_outliers(rows: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return the IQR outliers in each group, with the group's ``q1`` and ``q3`` and the outlier's ``side``."""
    quartiles_df = exact_quantiles(
        value_counts(rows, [column], keys), {"q1": 0.25, "q3": 0.75}
    )
    quartiles_df = materialize(quartiles_df.select(*keys, "q1", "q3"), "boxes")
    with_quartiles_df = join_lookup(rows, quartiles_df, keys, "inner", nulls_match=True)
    return with_columns(with_quartiles_df, side=_outlier_side(column)).filter(
        "side IS NOT NULL"
    )


def shape(rows: DataFrame, column: str) -> DataFrame:
    """Compute bias-corrected sample skewness and excess kurtosis. Both are 0 for a constant column."""
    moments_df = rows.agg(
        *aliased_columns(
            n=f"count({column})",
            varies=f"min({column}) < max({column})",
            g1=f"skewness({column})",
            g2=f"kurtosis({column})",
        )
    )
    return moments_df.select(
        "n",
        *aliased_columns(
            skewness="CASE WHEN n > 2 THEN if(varies, g1 * sqrt(n * (n - 1D)) / (n - 2), 0) END",
            excess_kurtosis="CASE WHEN n > 3 THEN if(varies, ((n + 1) * g2 + 6) * (n - 1) / (n - 2) / (n - 3), 0) END",
        ),
    )


def histogram(rows: DataFrame, expression: str, bins: int = 50) -> DataFrame:
    """Count the values of an expression in equal-width bins between its min and max, including empty bins.

    Each bin includes its lower edge, and the last also includes the maximum. Constant values use a range of width 1.
    """
    spark = rows.sparkSession
    counts_df = value_counts(
        rows.select(*aliased_columns(binned=expression)), ["binned"]
    )
    min_value, max_value = counts_df.selectExpr("min(value)", "max(value)").first()
    if min_value is None:
        return create_local_df(spark, [], _HISTOGRAM_SCHEMA)
    if min_value == max_value:
        min_value = min_value - 0.5
        max_value = max_value + 0.5
    range_start = literal(min_value)
    range_width = literal(max_value - min_value)
    bin_expr = f"least({bins - 1}, floor({bins} * (value - {range_start}) / {range_width} + {EDGE_TOLERANCE}))"
    all_bins_df = spark.range(0, bins, 1, 1).selectExpr(
        "CAST(id AS INT) AS bin", "0L AS weight"
    )
    return (
        counts_df.selectExpr(f"CAST({bin_expr} AS INT) AS bin", "weight")
        .union(all_bins_df)
        .groupBy("bin")
        .agg(
            *aliased_columns(
                lower_edge=f"{range_start} + bin * {range_width} / {bins}",
                upper_edge=f"{range_start} + (bin + 1) * {range_width} / {bins}",
                trips="sum(weight)",
            )
        )
    )


def category_counts(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count each column's values as strings, including null. Returns ``keys, column_name, value, trips``."""
    stack_args = ", ".join(
        f"{literal(name)}, CAST({name} AS STRING)" for name in columns
    )
    return (
        rows.selectExpr(
            *keys, f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
        )
        .groupBy(*keys, "column_name", "value")
        .agg(*aliased_columns(trips="count(*)"))
    )


def cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    values_df = category_counts(rows, columns).unionByName(
        _column_names(rows, columns), allowMissingColumns=True
    )
    return values_df.groupBy("column_name").agg(
        *aliased_columns(distinct_values="count(value)")
    )


def top_k_values(rows: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent non-null values of each column, breaking ties in ascending string order.

    Spark applies the rank limit inside each task, so only ``k`` values per task and column are shuffled.
    """
    counts_df = category_counts(rows, columns).filter("value IS NOT NULL")
    ranked_df = with_columns(
        counts_df,
        rank="row_number() OVER (PARTITION BY column_name ORDER BY trips DESC, value)",
    )
    return ranked_df.filter(f"rank <= {k}").select(
        "column_name", "rank", "value", "trips"
    )


def _pearson(first_column: str, second_column: str) -> str:
    # Sort the pair so both halves of the matrix share one aggregate. ``corr`` would raise on a constant column.
    a, b = sorted((first_column, second_column))
    coefficient = (
        "1D"
        if a == b
        else f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    )
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN {coefficient} END"
    )


def correlations(
    rows: DataFrame, columns: Sequence[str], other_columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute Pearson correlations between ``columns`` and ``other_columns`` (default: ``columns``) in one pass.

    Rows with a missing value in any of these columns are dropped. Constant columns have null coefficients.
    """
    other_columns = other_columns or columns
    stack_rows = [
        f"{literal(a)}, {literal(b)}, {_pearson(a, b)}"
        for a, b in product(columns, other_columns)
    ]
    complete_df = rows.dropna(subset=sorted({*columns, *other_columns}))
    return complete_df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_a, column_b, correlation)"
    )


def rank_by_correlation(
    rows: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank columns by their signed correlation with ``target``, descending with nulls last."""
    window_spec = "PARTITION BY column_b ORDER BY correlation DESC NULLS LAST, column_a"
    return correlations(rows, columns, [target]).selectExpr(
        "column_a AS column_name",
        "correlation",
        f"row_number() OVER ({window_spec}) AS rank",
    )
