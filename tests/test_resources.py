"""Tests for the disk and memory usage of jobs in a caller-provided SparkSession. All trips are synthetic."""

import time

import pyarrow.parquet as pq
import pytest

from farelane import settings
from farelane.jobs.upkeep import apply_zones
from farelane.plans import profiling
from farelane.plans.workspace import create_scratch_warehouse, stored_splits
from farelane.session import SQL_DEFAULTS
from farelane.streaming.sinks import append_stream
from farelane.streaming.sources import read_stream
from tests.builders import create_raw_df, raw_layer, make_trip
from tests.comparison import assert_same_rows
from tests.usage import recorded_tasks

MIXED_MONTH_TRIPS = [
    make_trip(2023, 1 + i % 3, total_amount=10.0 + i) for i in range(300)
]


@pytest.fixture
def plain(spark):
    """Return a session without the SQL defaults set by ``start_session``."""
    session = spark.newSession()
    for key in SQL_DEFAULTS:
        session.conf.unset(key)
    return session


@pytest.mark.parametrize("write", ["append", "overwrite"])
def test_table_write_does_not_buffer_rows_for_sorting(plain, write):
    table = create_scratch_warehouse(plain).raw_trips("yellow")
    df = create_raw_df(plain, MIXED_MONTH_TRIPS)
    with recorded_tasks(plain) as tasks:
        getattr(table, write)(df)
    assert {task.memory for task in tasks if task.rows_written} == {0}
    assert table.row_counts() == {(2023, month): 100 for month in (1, 2, 3)}
    assert plain.conf.get(settings.MAX_FILE_WRITERS_SETTING, None) is None


def test_config_is_restored_after_last_overlapping_override_exits(plain):
    plain.conf.set(settings.MAX_FILE_WRITERS_SETTING, "3")
    first_override = settings.holding(plain, settings.MAX_FILE_WRITERS_SETTING, 9)
    first_override.__enter__()
    with pytest.raises(ZeroDivisionError), settings.holding(
        plain, settings.MAX_FILE_WRITERS_SETTING, 9
    ):
        first_override.__exit__(None, None, None)
        assert plain.conf.get(settings.MAX_FILE_WRITERS_SETTING) == "9"
        raise ZeroDivisionError
    with settings.unsorted_writes(plain):
        assert plain.conf.get(settings.MAX_FILE_WRITERS_SETTING) == "3"


@pytest.mark.parametrize(
    "plan", [profiling.split_quality_check, profiling.model_splits, stored_splits]
)
def test_deduplication_splits_large_file_across_tasks(
    plain, plan, tmp_path, monkeypatch
):
    raw = raw_layer(
        plain, [make_trip(total_amount=1 + i % 3000 / 10) for i in range(4000)]
    )
    raw.zones.write.parquet(f"{tmp_path}/taxi_zone_lookup")
    for service, trips in raw.trips.items():
        trips.coalesce(1).write.option("parquet.block.row.count.limit", 250).parquet(
            f"{tmp_path}/{service}_taxi_trip"
        )
    plain.conf.set("spark.sql.shuffle.partitions", "1")
    plain.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    expected = plan(plain, str(tmp_path)).toArrow()
    original_conf = plain.conf.getAll
    monkeypatch.setattr(settings, "GROUPED_BYTES_PER_TASK", 8000)
    with recorded_tasks(plain) as tasks:
        partitioned_df = plan(plain, str(tmp_path))
    assert (
        0 < max(task.rows_read for task in tasks) <= 1500
        and max(task.rows_written for task in tasks) <= 1500
    )
    assert_same_rows(partitioned_df, expected)
    assert plain.conf.getAll == original_conf


def test_append_stream_batches_do_not_buffer_rows_for_sorting(plain, tmp_path):
    source_df = plain.range(0, 900, 1, 3).selectExpr("id", "int(2023 + id % 3) AS year")
    source_df.write.parquet(f"{tmp_path}/arriving")
    stream_df = read_stream(
        plain, f"{tmp_path}/arriving", dict(source_df.dtypes), max_batch_files=1
    )
    with recorded_tasks(plain) as tasks:
        sink_df = append_stream(stream_df, f"{tmp_path}/sink", ["year"]).drain()
    assert [task.memory for task in tasks if task.rows_written] == [0, 0, 0]
    assert_same_rows(sink_df, source_df)
    deadline = time.monotonic() + 30
    while plain.conf.get(settings.MAX_FILE_WRITERS_SETTING, None) is not None:
        assert (
            time.monotonic() < deadline
        ), "the ended stream left its setting in the session"
        time.sleep(0.05)
