"""Streaming jobs that update the dataset splits, fare quotes, daily error metrics and the model itself.

Jobs that need a fitted model take a callable that fits it. The callable runs only on the first start, and its
result is persisted in the stream's folder so that restarts reuse the same model.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from farelane import files
from farelane.functions.sql import aliased_columns
from farelane.functions.times import month_number
from farelane.learning.features import FeatureSpace
from farelane.learning.models import RIDGE, Candidate
from farelane.learning.moments import collect_moments, moment_cells
from farelane.learning.quoting import FareModel
from farelane.learning.scoring import error_metrics_by_group
from farelane.learning.solvers import solve
from farelane.operators.splits import select_eligible_rows
from farelane.runtime import create_local_df
from farelane.schemas import SPLIT_YEARS, to_ddl
from farelane.sources.raw_layer import RawLayer
from farelane.streaming.sinks import (
    StreamHandle,
    append_stream,
    append_distinct,
    upsert_aggregates,
    read_table,
    replace_partitions,
)

_SPLIT_PARTITION_COLUMNS = ("split", "year", "month")
_MOMENTS_SCHEMA = {"cell": "bigint", "total": "double"}
_COEFFICIENTS_SCHEMA = {
    "feature": "string",
    "coef": "double",
    "n": "bigint",
    "batch_id": "bigint",
}


def _read_or_create_text(
    spark: SparkSession, path: str, make: Callable[[], str]
) -> str:
    if not files.exists(spark, path):
        files.create_text(spark, path, make())
    return files.read_text(spark, path)


def _load_or_fit_model(
    raw: RawLayer, folder: str, fit: Callable[[], FareModel]
) -> FareModel:
    return FareModel.from_json(
        _read_or_create_text(
            raw.zones.sparkSession, f"{folder}/model.json", lambda: fit().to_json()
        )
    )


def grow_splits(
    raw: RawLayer, folder: str, *, every: str | None = None
) -> StreamHandle:
    """Append eligible rows to their splits, deduplicating across micro-batches."""
    return append_distinct(
        select_eligible_rows(raw.obt()), folder, _SPLIT_PARTITION_COLUMNS, every
    )


def quote_pickups(
    raw: RawLayer,
    folder: str,
    fit: Callable[[], FareModel],
    *,
    every: str | None = None,
) -> StreamHandle:
    """Append a fare quote for every incoming trip, including incomplete and invalid ones."""
    quotes_df = _load_or_fit_model(raw, folder, fit).quote(raw.unified(), raw.zones)
    return append_stream(quotes_df, folder, ["year"], every)


def watch_daily_error(
    raw: RawLayer,
    folder: str,
    fit: Callable[[], FareModel],
    *,
    every: str | None = None,
) -> StreamHandle:
    """Upsert model error metrics by service and pickup date for eligible trips in the validation and test years."""
    holdout_years = {
        split: year for split, year in SPLIT_YEARS.items() if split != "train"
    }
    predictions_df = _load_or_fit_model(raw, folder, fit).predict(
        select_eligible_rows(raw.obt(), holdout_years, ["pickup_date"])
    )
    group_keys = ["service_type", "pickup_date"]
    return upsert_aggregates(
        error_metrics_by_group(predictions_df, group_keys),
        folder,
        group_keys,
        month_number("pickup_date"),
        every,
    )


def refresh_model(
    raw: RawLayer,
    folder: str,
    fit_space: Callable[[], FeatureSpace],
    *,
    candidate: Candidate = RIDGE,
    every: str | None = None,
) -> StreamHandle:
    """Publish an exact fit on all distinct eligible rows so far after each micro-batch; the handle reads the latest fit.

    Each batch adds the moments of its new rows to the previous batch's running totals. The totals alternate between
    two folders, so a retried batch can still read the previous state.
    """
    spark = raw.zones.sparkSession
    feature_space_json = _read_or_create_text(
        spark, f"{folder}/features.json", lambda: json.dumps(asdict(fit_space()))
    )
    feature_space = FeatureSpace(**json.loads(feature_space_json))
    moments_path = f"{folder}/moments"
    coefficients_path = f"{folder}/coefficients"

    def refit_and_publish(new_rows_df: DataFrame, batch_id: int) -> None:
        previous_path, current_path = (
            f"{moments_path}/{index % 2}" for index in (batch_id + 1, batch_id)
        )
        moments_df = moment_cells(new_rows_df, feature_space, ["split"]).select(
            *_MOMENTS_SCHEMA
        )
        moments_df = moments_df.union(
            read_table(new_rows_df.sparkSession, previous_path, _MOMENTS_SCHEMA)
        )
        moments_df.groupBy("cell").agg(
            *aliased_columns(total="sum(total)")
        ).write.parquet(current_path, mode="overwrite")
        moments = collect_moments(
            read_table(spark, current_path, _MOMENTS_SCHEMA), feature_space
        ).get(())
        if moments is not None:
            rows = [
                (*coefficient, moments.n, batch_id)
                for coefficient in feature_space.coefficients(solve(moments, candidate))
            ]
            replace_partitions(
                create_local_df(spark, rows, to_ddl(_COEFFICIENTS_SCHEMA)).coalesce(1),
                coefficients_path,
                ["batch_id"],
            )

    def read_latest_coefficients() -> DataFrame:
        batch_ids = [
            int(entry.name.removeprefix("batch_id="))
            for entry in files.list_folder(spark, coefficients_path)
        ]
        history_df = read_table(spark, coefficients_path, _COEFFICIENTS_SCHEMA)
        return history_df.filter(f"batch_id = {max(batch_ids, default=0)}").drop(
            "batch_id"
        )

    splits_stream = append_distinct(
        select_eligible_rows(raw.obt()),
        folder,
        _SPLIT_PARTITION_COLUMNS,
        every,
        after_batch=refit_and_publish,
    )
    return StreamHandle(splits_stream.query, read_latest_coefficients)
