"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module instead
buckets values by magnitude, uses the bucket counts to find the few buckets that contain the target ranks, and
sorts only their distinct values. A bucket that is still too large for one task is split into equal-width
sub-buckets and the search is repeated.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from farelane.functions.casts import is_finite
from farelane.functions.sql import with_columns, literal, aliased_columns
from farelane.operators.joins import join_lookup
from farelane.runtime import estimated_bytes, materialize

QUARTILES: Mapping[str, float] = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN: Mapping[str, float] = {"median": 0.5}

MAX_SORTED_VALUES = 1_000_000

# Lower bound on the stored size of a distinct value, regardless of compression.
_MIN_BYTES_PER_VALUE = 0.25

# 64 buckets per power of two, numbered in value order. The smallest positive double is 2^-1074.
_BUCKET_BY_MAGNITUDE = "if(value = 0, 0L, CAST(signum(value) * ceil(64 * (log2(abs(value)) + 1075)) AS BIGINT))"
_UNRANKED = {"n": "CAST(NULL AS BIGINT)", "before": "0L"}
_SUB_BUCKET = "coalesce(floor(1024 * try_divide(value - low, high - low)), 0)"


def _finite_values(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(name)}, CAST({name} AS DOUBLE)" for name in columns
    )
    return rows.selectExpr(
        *keys, f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    ).filter(is_finite("value"))


def value_counts(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Materialize value counts per group and column as ``keys, column_name, value, weight``.

    Nulls, NaN and infinities are excluded.
    """
    counts_df = (
        _finite_values(rows, columns, keys)
        .groupBy(*keys, "column_name", "value")
        .agg(*aliased_columns(weight="count(*)"))
    )
    return materialize(counts_df, "value-counts")


def quantiles_of_rows(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    *,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute quantiles like :func:`exact_quantiles`, optimized for high-cardinality columns.

    Scans ``rows`` twice instead of materializing value counts, and shuffles only values near a target rank.
    """
    values_df = with_columns(
        _finite_values(rows, columns, keys), weight="1L", **_UNRANKED
    )
    keys = [*keys, "column_name"]
    return _interpolate(
        _narrow_to_quantile_ranges(
            values_df, keys, quantiles.values(), max_sorted_values, repeats=True
        ),
        keys,
        quantiles,
    )


def exact_quantiles(
    counts_df: DataFrame,
    quantiles: Mapping[str, float] = QUARTILES,
    *,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute the count ``n`` and the named quantiles per group and column from :func:`value_counts` output.

    Quantile p is the value at position p * (n - 1) of the sorted values, interpolated linearly.
    """
    keys = [name for name in counts_df.columns if name not in ("value", "weight")]
    values_df = with_columns(counts_df, **_UNRANKED)
    if estimated_bytes(counts_df) > max_sorted_values * _MIN_BYTES_PER_VALUE:
        values_df = _narrow_to_quantile_ranges(
            values_df, keys, quantiles.values(), max_sorted_values
        )
    return _interpolate(values_df, keys, quantiles)


def _interpolate(
    values_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    quantile_exprs = {}
    for name, probability in quantiles.items():
        lower, upper = (
            f"max(value) FILTER (WHERE {predicate})"
            for predicate in _covers_adjacent_ranks(probability)
        )
        position = f"{literal(probability)} * (n - 1)"
        quantile_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )
    return (
        _with_cumulative_counts(values_df, keys, "value")
        .groupBy(*keys, "n")
        .agg(*aliased_columns(**quantile_exprs))
    )


def _narrow_to_quantile_ranges(
    values_df: DataFrame,
    keys: Sequence[str],
    probabilities: Collection[float],
    max_sorted_values: int,
    *,
    repeats: bool = False,
) -> DataFrame:
    """Filter each group to small value ranges containing the target ranks; ``before`` is each range's row offset.

    Set ``repeats`` if a value can appear in multiple rows. These are aggregated after filtering to the target buckets.
    """
    bucket_keys = [*keys, "before", "bucket"]
    has_target_rank = " OR ".join(
        predicate for p in probabilities for predicate in _covers_adjacent_ranks(p)
    )
    values_df = with_columns(values_df, bucket=_BUCKET_BY_MAGNITUDE)
    while True:
        bucket_stats_df = values_df.groupBy(*bucket_keys, "n").agg(
            *aliased_columns(
                weight="sum(weight)",
                low="min(value)",
                high="max(value)",
                size="count(*)",
            )
        )
        target_buckets_df = _with_cumulative_counts(
            bucket_stats_df, keys, "bucket"
        ).filter(has_target_rank)
        target_buckets_df = materialize(
            with_columns(target_buckets_df, start="reached - weight").drop(
                "reached", "weight"
            ),
            "buckets",
        )
        values_df = join_lookup(
            values_df.drop("n"),
            target_buckets_df,
            bucket_keys,
            "inner",
            nulls_match=True,
        )
        values_df = values_df.selectExpr(
            *keys, "value", "weight", "n", "start AS before", f"{_SUB_BUCKET} AS bucket"
        )
        if repeats:
            values_df = values_df.groupBy(*bucket_keys, "n", "value").agg(
                *aliased_columns(weight="sum(weight)")
            )
            repeats = False
        if target_buckets_df.filter(f"size > {max_sorted_values}").isEmpty():
            return values_df
        values_df = materialize(values_df, "value-counts")


def _with_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add the cumulative row count ``reached`` for each value or bucket, and fill in the group size ``n`` if null."""
    window_prefix = f"PARTITION BY {', '.join(keys)}, before ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return with_columns(
        rows,
        reached=f"before + sum(weight) OVER ({window_prefix} CURRENT ROW)",
        n=f"coalesce(n, sum(weight) OVER ({window_prefix} UNBOUNDED FOLLOWING))",
    )


def _covers_adjacent_ranks(probability: float) -> list[str]:
    """Return two SQL predicates: whether a value or bucket covers the floor and the ceiling of a quantile's rank."""
    position = f"{literal(probability)} * (n - 1)"
    return [
        f"{round_fn}({position}) BETWEEN reached - weight AND reached - 1"
        for round_fn in ("floor", "ceil")
    ]
