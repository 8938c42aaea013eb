"""Tests for streaming queries across micro-batches, covering restarts, late data and batch replay."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from farelane.learning.experiment import Experiment
from farelane.learning.models import RIDGE
from farelane.learning.quoting import FareModel
from farelane.learning.scoring import error_metrics_by_group
from farelane.operators.splits import select_eligible_rows
from farelane.plans import building_sql, profiling_sql, streams_sql
from farelane.plans.workspace import BUILD_TIME, stored_splits
from farelane.runtime import create_local_df
from farelane.schemas import FILE_LISTING_SCHEMA, SERVICES, YELLOW, to_ddl
from farelane.sources.snapshot import Snapshot
from farelane.streaming import models, sinks, trips
from farelane.streaming.sources import read_raw_streams, read_stream
from tests.builders import (
    generate_priced_trips,
    make_trip,
    write_parquet,
    write_snapshot,
)
from tests.comparison import assert_same_rows, run_sql, count_shuffled_rows

EARLY_TRIPS = [
    *generate_priced_trips(150, years=[2023, 2025]),
    make_trip(2025, pickup=datetime(2041, 1, 1)),
    make_trip(vendorid=None),
]
LATE_TRIPS = [
    *generate_priced_trips(30, seed=1, years=[2024, 2025]),
    make_trip(2025, passenger_count=0),
    *EARLY_TRIPS[-12:],
]


@pytest.fixture(scope="module")
def everything(tmp_path_factory):
    """Write a snapshot containing both the early and late trips."""
    return write_snapshot(
        tmp_path_factory.mktemp("everything"), EARLY_TRIPS + LATE_TRIPS, LATE_TRIPS
    )


@pytest.fixture(scope="module")
def model(spark, everything):
    return FareModel.fit(stored_splits(spark, everything))


@pytest.fixture
def run_with_restart(spark, everything, tmp_path):
    """Return a runner that streams the early trips, then restarts from the checkpoint to process the late trips."""

    def run(start_stream, before_restart=lambda drain: None):
        def drain():
            paths = {service: str(tmp_path / service) for service in SERVICES}
            return start_stream(
                read_raw_streams(paths, Snapshot(spark, everything).zones()),
                str(tmp_path / "stream"),
            ).drain()

        def write_source_file(service, file_name, rows):
            write_parquet(
                tmp_path / service / file_name, rows, SERVICES[service].raw_schema
            )

        write_source_file("yellow", "early.parquet", EARLY_TRIPS)
        write_source_file("green", "early.parquet", [])
        drain()
        write_source_file("yellow", "late.parquet", LATE_TRIPS)
        write_source_file("green", "late.parquet", LATE_TRIPS)
        before_restart(drain)
        return drain()

    return run


def make_single_use_callable(value):
    remaining = [value]
    return remaining.pop


def test_streaming_obt_matches_batch_result(run_with_restart, everything):
    obt_df = run_with_restart(
        lambda raw_streams, stream_dir: trips.grow_obt(
            raw_streams, stream_dir, built_at=BUILD_TIME
        )
    )
    assert_same_rows(obt_df, run_sql(everything, building_sql.FULL_OBT))


def test_late_trips_update_existing_hourly_counts(run_with_restart, everything):
    assert_same_rows(
        run_with_restart(trips.count_hourly_pickups),
        run_sql(everything, streams_sql.HOURLY_PICKUPS),
    )


def test_interrupted_merge_recovers_without_losing_keys(
    run_with_restart, everything, monkeypatch
):
    replace_partitions = sinks.replace_partitions

    def fail_after_partial_write(rows, path, partition_by):
        replace_partitions(rows.filter("source_month = 1"), path, partition_by)
        raise InterruptedError

    def fail_once(drain):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(sinks, "replace_partitions", fail_after_partial_write)
            drain()

    assert_same_rows(
        run_with_restart(trips.count_outcomes, fail_once),
        run_sql(everything, streams_sql.OUTCOME_COUNTS),
    )


def test_duplicates_are_dropped_across_a_restart(run_with_restart, everything):
    assert_same_rows(
        run_with_restart(models.grow_splits),
        run_sql(everything, profiling_sql.MODEL_SPLITS),
    )


def test_deduplication_prunes_partitions_and_limits_shuffle_to_batch_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_ADDITIONS", 4)
    table = sinks.DeduplicatedTable(
        spark, str(tmp_path), {"month": "int", "id": "bigint"}, ["month"]
    )
    table.add(spark.range(5000).selectExpr("1 AS month", "id"), 0)
    for batch_id in range(1, 11):
        batch_df = spark.range(90 * batch_id, 90 * batch_id + 100, 1, 1).selectExpr(
            "2 AS month", "id"
        )
        new_rows_df = table.unseen(batch_df, {(2,): 100}, batch_id)
        assert all("month=2" in path for path in new_rows_df.inputFiles())
        assert count_shuffled_rows(new_rows_df) <= 110
        assert table.add(batch_df, batch_id).count() == (100 if batch_id == 1 else 90)
        if batch_id in (7, 8):
            assert table.add(batch_df, batch_id).count() == 90
    assert len(list(tmp_path.glob("table/month=2/addition=*"))) <= 4
    stored_df = sinks.read_table(spark, str(tmp_path / "table"), table.schema).filter(
        "month = 2"
    )
    assert sorted(row.id for row in stored_df.collect()) == list(range(90, 1000))


def test_quotes_reuse_model_after_restart(spark, run_with_restart, everything, model):
    fit = make_single_use_callable(model)
    raw = Snapshot(spark, everything).raw_layer()
    quotes_df = run_with_restart(
        lambda raw_streams, stream_dir: models.quote_pickups(
            raw_streams, stream_dir, fit
        )
    )
    assert_same_rows(quotes_df, model.quote(raw.unified(), raw.zones))


def test_daily_error_metrics_include_late_trips(
    spark, run_with_restart, everything, model
):
    fit = make_single_use_callable(model)
    obt_df = Snapshot(spark, everything).raw_layer().obt()
    predictions_df = model.predict(
        select_eligible_rows(obt_df, keep=["pickup_date"]).filter("split != 'train'")
    )
    metrics_df = run_with_restart(
        lambda raw_streams, stream_dir: models.watch_daily_error(
            raw_streams, stream_dir, fit
        )
    )
    assert_same_rows(
        metrics_df,
        error_metrics_by_group(predictions_df, ["service_type", "pickup_date"]),
    )


def test_model_refresh_includes_rows_written_before_failure(
    spark, run_with_restart, everything, model, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def fail_once(drain):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(models, "moment_cells", raise_interrupted)
            drain()

    fit_space = make_single_use_callable(model.space)
    published = run_with_restart(
        lambda raw_streams, stream_dir: models.refresh_model(
            raw_streams, stream_dir, fit_space
        ),
        fail_once,
    ).collect()
    experiment = Experiment(stored_splits(spark, everything))
    expected = experiment.space.coefficients(
        experiment.fit(RIDGE, ["train", "valid", "test"])
    )
    assert {row.feature: row.coef for row in published} == approx(dict(expected))
    assert {row.n for row in published} == {experiment.splits.count()}


def test_running_stream_output_is_readable_between_batches(spark, everything, tmp_path):
    (tmp_path / "yellow").mkdir()
    raw_streams = read_raw_streams(
        {"yellow": str(tmp_path / "yellow")}, Snapshot(spark, everything).zones()
    )
    stream = trips.count_outcomes(
        raw_streams, str(tmp_path / "stream"), every="100 milliseconds"
    )
    try:
        assert stream.read().collect() == []
        for count in (1, 2):
            staged_file = write_parquet(
                tmp_path / f"{count}.parquet", [make_trip()], YELLOW.raw_schema
            )
            staged_file.rename(tmp_path / "yellow" / staged_file.name)
            # The first call can return early if a file listing started just before the file arrived.
            stream.query.processAllAvailable()
            stream.query.processAllAvailable()
            assert stream.read().collect() == [("yellow", 2023, 1, "valid", count)]
    finally:
        stream.query.stop()


def test_ingests_source_file_split_across_batches(spark, tmp_path):
    valid_file = "yellow_tripdata_2024-01.parquet"
    unreadable_file = "yellow_tripdata_2024-02.parquet"
    files = [
        (valid_file, BUILD_TIME, list(YELLOW.data_columns.items())),
        (unreadable_file, BUILD_TIME, None),
    ]
    listing_df = create_local_df(spark, files, to_ddl(FILE_LISTING_SCHEMA))
    schema = {"file_name": "string", **YELLOW.data_columns}
    for batch_id in range(2):
        records = [
            make_trip(file_name=name, payment_type=batch_id)
            for name in (valid_file, unreadable_file, "unlisted.parquet")
        ]
        write_parquet(tmp_path / "records" / f"{batch_id}.parquet", records, schema)
    source_df = read_stream(spark, str(tmp_path / "records"), schema, max_batch_files=1)
    stream = trips.ingest(source_df, listing_df, "yellow", str(tmp_path / "stream"))
    assert sorted(stream.drain().select("source_path", "payment_type").collect()) == [
        (valid_file, 0),
        (valid_file, 1),
    ]
    assert stream.query.lastProgress["batchId"] == 1
