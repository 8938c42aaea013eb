"""Tests for building and maintaining the one big table (OBT): overwrites, appends and failure recovery."""

from dataclasses import replace
from datetime import datetime

import pytest
from farelane.jobs import refresh, upkeep
from farelane.plans.workspace import create_scratch_warehouse
from farelane.sources.warehouse import Warehouse
from tests.builders import (
    generate_priced_trips,
    create_raw_df,
    raw_layer,
    make_trip,
    write_trip_file,
)
from tests.comparison import assert_same_rows

FIRST = datetime(2025, 10, 1)
SECOND = datetime(2025, 10, 2)


def contents(warehouse):
    return sorted(
        (row.month, row.service_type, row.obt_created_at.day)
        for row in warehouse.obt().read().collect()
    )


def test_rejects_table_registered_at_different_location(spark, warehouse, tmp_path):
    warehouse.obt()
    with pytest.raises(ValueError, match="already stands for"):
        Warehouse(
            spark, str(tmp_path), warehouse.raw_namespace, warehouse.analytics_namespace
        ).obt()


def test_append_adds_rows_and_returns_count(spark, warehouse):
    table = warehouse.raw_trips("yellow")
    trips_df = create_raw_df(spark, [make_trip(2023, 1), make_trip(2023, 2)])
    assert [
        table.append(trips_df),
        table.append(trips_df.filter("source_month = 2")),
    ] == [2, 1]
    assert table.row_counts() == {(2023, 1): 1, (2023, 2): 2}


def test_quarantine_is_overwritten_on_each_run(spark, warehouse):
    invalid_trips = [
        make_trip(2023, 1, passenger_count=0),
        make_trip(2023, 2, total_amount=-1.0),
    ]
    upkeep.quarantine_rejected(warehouse, raw_layer(spark, invalid_trips))
    rejected_df = upkeep.quarantine_rejected(
        warehouse, raw_layer(spark, [make_trip(2023, 1), invalid_trips[1]])
    )
    assert rejected_df.select("source_month", "reason").collect() == [(2, "total")]


def test_interrupted_refresh_completes_on_rerun(
    spark, warehouse, tmp_path, monkeypatch
):
    write_trip_file(
        tmp_path, "yellow_tripdata_2024-01.parquet", [make_trip(), make_trip()]
    )
    write_trip_file(tmp_path, "green_tripdata_2024-02.parquet", [make_trip()])
    (tmp_path / "taxi_zone_lookup.csv").write_text(
        "id,borough,zone,area\n1,North,Quay,Core\n"
    )

    def run_refresh(target):
        refresh.refresh_warehouse(target, str(tmp_path), clock=FIRST, built_at=SECOND)
        return target.obt().read()

    def raise_interrupted(*_args, **_kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "rebuild", raise_interrupted)
        run_refresh(warehouse)
    recovered_df = run_refresh(warehouse)
    assert [row.pu_zone for row in recovered_df.collect()] == ["Quay"] * 3
    assert_same_rows(recovered_df, run_refresh(create_scratch_warehouse(spark)))


def test_retraining_uses_only_newly_loaded_rows(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    cache_dir = str(tmp_path / "cache")
    with pytest.raises(FileNotFoundError):
        refresh.refresh_and_retrain(warehouse, str(landing_dir), cache_dir)
    landing_dir.mkdir()
    assert (
        refresh.refresh_and_retrain(warehouse, str(landing_dir), cache_dir).collect()
        == []
    )
    write_trip_file(
        landing_dir, "yellow_tripdata_2023-01.parquet", generate_priced_trips(200)
    )
    write_trip_file(
        landing_dir,
        "yellow_tripdata_2025-01.parquet",
        generate_priced_trips(50, seed=1),
    )
    metrics = refresh.refresh_and_retrain(
        warehouse, str(landing_dir), cache_dir
    ).collect()
    assert sorted((row.split, row.n) for row in metrics) == [
        ("test", 50),
        ("train", 200),
    ]
    assert all(row.r2 > 0.9 for row in metrics)
