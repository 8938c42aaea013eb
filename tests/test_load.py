"""Tests for ingesting files from a landing folder: schema drift, invalid files, reruns and failures."""

import csv
import os
import random
from datetime import datetime
from math import nan

import pytest
from py4j.protocol import Py4JJavaError
from farelane.operators.deliveries import validate_files
from farelane.operators.zones import parse_zone_lines
from farelane.schemas import ZONE_SCHEMA
from farelane.sources.landing import LandingFolder, unless_unreadable
from farelane.sources.tables import ExternalTable
from farelane.sources.warehouse import Warehouse
from tests.builders import (
    SAMPLE_ZONES,
    create_df,
    make_trip,
    write_parquet,
    write_trip_file,
)

FIXED_NOW = datetime(2025, 10, 1)


def get_totals_by_month(table):
    return sorted(
        (row.source_month, row.total_amount) for row in table.read().collect()
    )


def corrupt_first_page(path):
    """Corrupt the first Parquet page but leave the footer intact, so the file fails only when rows are read."""
    content = bytearray(path.read_bytes())
    content[4:40] = b"\xff" * 36
    path.write_bytes(content)


@pytest.mark.parametrize(
    "outage", ["java.net.SocketTimeoutException", "java.io.FileNotFoundException"]
)
def test_storage_outage_is_not_treated_as_corrupt_file(spark, outage):
    # Simulate an outage, wrapped in the SparkException that Spark raises for any file read failure.
    cause = getattr(spark._jvm, outage)("no answer")
    error = spark._jvm.org.apache.spark.SparkException(
        "[FAILED_READ_FILE.NO_HINT] Encountered error", cause
    )
    with pytest.raises(Py4JJavaError), unless_unreadable(
        "yellow_tripdata_2024-01.parquet"
    ):
        raise Py4JJavaError("the read failed", error)


def test_validates_all_files_in_landing_folder(spark, tmp_path):
    write_trip_file(
        tmp_path,
        "green_tripdata_2024-01.parquet",
        [make_trip()],
        ehail_fee=None,
        extra=None,
    )
    write_trip_file(tmp_path, "green_tripdata_2019-01.parquet", [make_trip()])
    write_trip_file(tmp_path, "Green_tripdata_2024-02.parquet", [make_trip()])
    validation_df = validate_files(LandingFolder(spark, str(tmp_path)).inventory())
    assert validation_df.sort("file_name").select(
        "status", "file_rows", "missing_columns"
    ).collect() == [
        ("bad_name", None, None),
        ("out_of_range", 1, None),
        ("missing_column", 1, "ehail_fee,extra"),
    ]


def test_reads_existing_unversioned_zone_table(spark, tmp_path):
    write_parquet(
        tmp_path / "raw_unversioned" / "taxi_zone_lookup" / "zones.parquet",
        SAMPLE_ZONES,
        ZONE_SCHEMA,
    )
    assert (
        sorted(
            Warehouse(spark, str(tmp_path), "raw_unversioned").zones().read().collect()
        )
        == SAMPLE_ZONES
    )


def test_parse_zone_lines_matches_csv_module(spark):
    rng = random.Random(0)

    def generate_field():
        text = "".join(rng.choices("a ,\"\\'#\té", k=rng.randrange(5)))
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.3
            else text
        )

    lines = [
        ",".join([str(i), *(generate_field() for _ in range(rng.randrange(6)))])
        for i in range(500)
    ]
    expected = [
        (int(zone_id), *(text or None for text in [*rest, "", "", ""][:3]))
        for zone_id, *rest in csv.reader(lines)
    ]
    parsed_df = parse_zone_lines(
        create_df(spark, enumerate(lines), {"line_no": "bigint", "line": "string"})
    )
    assert parsed_df.sort("locationid").collect() == expected[1:]
