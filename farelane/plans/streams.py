"""Streaming plans. Each processes all available data in a snapshot and returns its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelane.learning.features import FeatureSpace
from farelane.learning.quoting import FareModel
from farelane.operators.trips import union_services
from farelane.plans.workspace import BUILD_TIME, LOAD_TIME, stored_splits
from farelane.runtime import run_concurrently, scratch_path
from farelane.schemas import SERVICES, Service
from farelane.sources.raw_layer import RawLayer
from farelane.sources.snapshot import Snapshot
from farelane.streaming import models, trips
from farelane.streaming.sources import read_raw_streams, read_stream


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records from the loadable source files into empty raw tables and union them under one schema."""
    snapshot = Snapshot(spark, data_dir)

    def ingest_service(service: Service) -> DataFrame:
        stream_df = read_stream(
            spark, snapshot.path(service.delivered_table), service.delivered_schema
        )
        output_dir = scratch_path(spark, service.raw_table)
        return trips.ingest(
            stream_df,
            snapshot.file_listing(),
            service.name,
            output_dir,
            clock=LOAD_TIME,
        ).drain()

    ingested_dfs = run_concurrently(
        spark, [partial(ingest_service, service) for service in SERVICES.values()]
    )
    return union_services(dict(zip(SERVICES, ingested_dfs, strict=True)))


def stream_obt_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one big table (OBT) incrementally from the raw trip streams."""
    return trips.grow_obt(
        _read_snapshot_streams(spark, data_dir),
        scratch_path(spark, "obt"),
        built_at=BUILD_TIME,
    ).drain()


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of valid and rejected trips per service and month."""
    return trips.count_outcomes(
        _read_snapshot_streams(spark, data_dir), scratch_path(spark, "outcomes")
    ).drain()


def stream_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running pickup counts and revenue per service, borough and hour."""
    return trips.count_hourly_pickups(
        _read_snapshot_streams(spark, data_dir), scratch_path(spark, "pickups")
    ).drain()


def stream_model_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the deduplicated modelling splits incrementally as raw trips arrive."""
    return models.grow_splits(
        _read_snapshot_streams(spark, data_dir), scratch_path(spark, "splits")
    ).drain()


def stream_score_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the total for each incoming trip with a pre-trained ridge model."""
    fit_model = partial(_fit_ridge_model, spark, data_dir)
    return models.quote_pickups(
        _read_snapshot_streams(spark, data_dir),
        scratch_path(spark, "quotes"),
        fit_model,
    ).drain()


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the ridge model's daily error as completed trips arrive."""
    fit_model = partial(_fit_ridge_model, spark, data_dir)
    return models.watch_daily_error(
        _read_snapshot_streams(spark, data_dir),
        scratch_path(spark, "errors"),
        fit_model,
    ).drain()


def stream_ridge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ridge coefficients as data arrives, using all trips received so far."""

    def fit_feature_space() -> FeatureSpace:
        return FeatureSpace.fit(stored_splits(spark, data_dir, "train"))

    return models.refresh_model(
        _read_snapshot_streams(spark, data_dir),
        scratch_path(spark, "model"),
        fit_feature_space,
    ).drain()


def _read_snapshot_streams(spark: SparkSession, data_dir: str) -> RawLayer:
    snapshot = Snapshot(spark, data_dir)
    return read_raw_streams(
        {name: snapshot.path(service.raw_table) for name, service in SERVICES.items()},
        snapshot.zones(),
    )


def _fit_ridge_model(spark: SparkSession, data_dir: str) -> FareModel:
    return FareModel.fit(stored_splits(spark, data_dir, "train"))
