"""Train, validation and test splits, with data quality checks and drift metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions import rules
from farelane.functions.sql import is_in, literal, aliased_columns
from farelane.operators.profile import category_counts, scaling_aggregates
from farelane.runtime import create_local_df
from farelane.schemas import (
    CATEGORICAL_FEATURES,
    MODEL_COLUMNS,
    NUMERIC_FEATURES,
    SPLIT_YEARS,
    TARGET,
)

_FLAG_COLUMNS = ("is_weekend", "is_rush_hour")
_DRIFT_SCHEMA = "split string, column_name string, shift double, unseen_rows bigint"


def model_columns() -> list[str]:
    """Return select expressions for the OBT's target and feature columns, casting flags to 0 or 1."""
    return [
        f"CAST({name} AS INT) AS {name}" if name in _FLAG_COLUMNS else name
        for name in MODEL_COLUMNS
    ]


def select_eligible_rows(
    obt_df: DataFrame, years: Mapping[str, int] = SPLIT_YEARS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``split``, the ``keep`` columns, the target and the features from OBT rows eligible for modelling."""
    if len(set(years.values())) < len(years):
        raise ValueError(f"each split needs a year of its own, not {dict(years)}")
    when_clauses = " ".join(
        f"WHEN {year} THEN {literal(name)}" for name, year in years.items()
    )
    return obt_df.filter(
        f"{is_in('partition_year', years.values())} AND {rules.IS_ELIGIBLE}"
    ).selectExpr(
        f"CASE partition_year {when_clauses} END AS split", *keep, *model_columns()
    )


def deduplicate(eligible_df: DataFrame) -> DataFrame:
    """Deduplicate each split on the target and features. Different trips with equal values count as duplicates."""
    return eligible_df.select("split", *MODEL_COLUMNS).distinct()


def deduplicate_with_counts(eligible_df: DataFrame) -> DataFrame:
    """Return the same rows as :func:`deduplicate`, with each row's occurrence count in ``copies``."""
    return eligible_df.groupBy("split", *MODEL_COLUMNS).agg(
        *aliased_columns(copies="count(*)")
    )


def check_quality(
    counts_df: DataFrame, splits: Iterable[str] = tuple(SPLIT_YEARS)
) -> DataFrame:
    """Count rows, null cells and duplicates per split, before and after deduplication.

    Expects the output of :func:`deduplicate_with_counts`.
    """
    null_count_expr = " + ".join(
        f"CAST({name} IS NULL AS INT)" for name in MODEL_COLUMNS
    )
    zero_counts_df = create_local_df(
        counts_df.sparkSession,
        [(name, 0, 0, 0) for name in splits],
        "split string, copies bigint, kept int, nulls int",
    )
    stages_expr = """stack(2, 'before', sum(copies), sum(copies * nulls), sum(copies - kept),
                         'after', sum(kept), sum(nulls), 0L) AS (stage, n_rows, null_cells, duplicate_rows)"""
    return (
        counts_df.selectExpr(
            "split", "copies", "1 AS kept", f"{null_count_expr} AS nulls"
        )
        .union(zero_counts_df)
        .groupBy("split")
        .agg(F.expr(stages_expr))
        .selectExpr(
            "split",
            "stage",
            "n_rows",
            f"{len(MODEL_COLUMNS)} AS n_columns",
            "null_cells",
            "duplicate_rows",
        )
    )


def compute_drift(splits_df: DataFrame) -> DataFrame:
    """Compute per-column drift of each evaluation split relative to train. Scans ``splits_df`` twice.

    For numeric columns, ``shift`` is the difference in means, in train standard deviations. For categorical
    columns, it is the total variation distance, and ``unseen_rows`` counts rows whose value is absent from train.
    """
    spark = splits_df.sparkSession
    numeric_columns = (TARGET, *NUMERIC_FEATURES)
    stats = {
        row.split: row
        for row in splits_df.groupBy("split")
        .agg(*scaling_aggregates(numeric_columns))
        .collect()
    }
    train_stats = stats.pop("train", None)
    if train_stats is None or not stats:
        return create_local_df(spark, [], _DRIFT_SCHEMA)
    numeric_drift_rows = [
        (
            split,
            name,
            (row[name].center - train_stats[name].center) / train_stats[name].scale,
            None,
        )
        for split, row in stats.items()
        for name in numeric_columns
    ]

    def trip_count_expr(split: str) -> str:
        return f"sum(if(split = {literal(split)}, trips, 0))"

    stack_args = ", ".join(
        f"{literal(split)}, {trip_count_expr(split)}, {row.n}L"
        for split, row in stats.items()
    )
    categorical_drift_df = (
        category_counts(splits_df, CATEGORICAL_FEATURES, ["split"])
        .groupBy("column_name", "value")
        .agg(
            *aliased_columns(in_train=trip_count_expr("train")),
            F.expr(f"stack({len(stats)}, {stack_args}) AS (later, in_split, n)"),
        )
        .groupBy(*aliased_columns(split="later"), "column_name")
        .agg(
            *aliased_columns(
                shift=f"sum(abs(in_split / n - in_train / {train_stats.n})) / 2",
                unseen_rows="sum(if(in_train = 0, in_split, 0))",
            )
        )
    )
    return create_local_df(spark, numeric_drift_rows, _DRIFT_SCHEMA).union(
        categorical_drift_df
    )
