"""Builders for small test inputs. All trips, zones and files are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelane.schemas import SERVICES, ZONE_SCHEMA, Schema, to_ddl
from farelane.sources.raw_layer import RawLayer

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp_ns": pa.timestamp("ns"),
    "void": pa.null(),
    "timestamp": pa.timestamp("us", "UTC"),
}

FOLD_BOUNDARY_MONTHS = (1, 4, 5, 8, 9, 12)

SAMPLE_ZONES = [
    (1, "North", "Harbour", "Core"),
    (2, "North", "Market", "Core"),
    (3, "South", "Airfield", "Outer"),
]


def make_trip(
    year: int = 2023, month: int = 1, *, seconds: float | None = 900, **overrides
) -> dict:
    """Build a valid raw trip for either service, optionally overriding its ``pickup`` time or column values."""
    pickup = overrides.pop("pickup", datetime(year, month, 10, 12))
    dropoff = (
        None
        if pickup is None or seconds is None
        else pickup + timedelta(seconds=seconds)
    )
    return {
        "run_id": "earlier_run",
        "source_year": year,
        "source_month": month,
        "ingested_at_utc": "2025-01-01T00:00:00+00:00",
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "lpep_pickup_datetime": pickup,
        "lpep_dropoff_datetime": dropoff,
        "passenger_count": 1,
        "trip_distance": 3.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 14.0,
        **overrides,
    }


def table(rows: Iterable[Mapping | Sequence], schema: Schema) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: Schema
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), to_ddl(schema))


def create_raw_df(
    spark: SparkSession, trips: Iterable[dict], service: str = "yellow"
) -> DataFrame:
    return create_df(spark, trips, SERVICES[service].raw_schema)


def raw_layer(
    spark: SparkSession,
    yellow: Iterable[dict],
    green: Iterable[dict] = (),
    zones=SAMPLE_ZONES,
) -> RawLayer:
    trips = {
        "yellow": create_raw_df(spark, yellow),
        "green": create_raw_df(spark, green, "green"),
    }
    return RawLayer(trips, create_df(spark, zones, ZONE_SCHEMA))


def write_parquet(
    path: Path, rows: Iterable[Mapping | Sequence], schema: Schema
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema), path)
    return path


def write_trip_file(
    folder: Path, file_name: str, trips: Iterable[dict], /, **type_overrides: str | None
) -> Path:
    """Write a trip file for the service that prefixes ``file_name``. A type override of ``None`` omits the column."""
    schema = {
        **SERVICES[file_name.partition("_")[0].lower()].data_columns,
        **type_overrides,
    }
    return write_parquet(
        folder / file_name,
        trips,
        {column: dtype for column, dtype in schema.items() if dtype},
    )


def generate_priced_trips(
    count: int, seed: int = 0, years: Sequence[int] = (2023, 2024, 2025), zones: int = 3
) -> list[dict]:
    """Generate valid trips whose total amount depends on distance, rate code and hour, plus noise."""
    rng = random.Random(seed)
    trips = []
    for _ in range(count):
        year = rng.choice(years)
        month = rng.choice(FOLD_BOUNDARY_MONTHS)
        hour = rng.randrange(24)
        distance = round(rng.lognormvariate(0.8, 0.7), 2)
        rate_code = rng.choice([1, 1, 1, 1, 2, 5])
        fare = round(
            3 + 2.6 * distance + 15 * (rate_code == 2) + 0.1 * hour + rng.uniform(0, 5),
            2,
        )
        trips.append(
            make_trip(
                year,
                month,
                pickup=datetime(
                    year,
                    month,
                    rng.randint(1, 28),
                    hour,
                    rng.randrange(60),
                    rng.randrange(60),
                ),
                seconds=rng.randint(90, 3000),
                trip_distance=distance,
                ratecodeid=rate_code,
                vendorid=rng.choice([1, 2]),
                passenger_count=rng.randint(1, 4),
                pulocationid=rng.choice(
                    [1, rng.randint(1, zones), rng.randint(1, zones)]
                ),
                dolocationid=rng.randint(1, zones),
                fare_amount=fare,
                total_amount=round(fare + 2, 2),
            )
        )
    return trips


EDGE_CASE_ZONES = [
    *SAMPLE_ZONES,
    (2, "North", "Market", "Core"),
    (3, "O'Hara \\ Bay", "${env:HOME}", None),
    (4, None, "Other", "Core"),
    (5, "", None, "Core"),
    (6, "north", "Harbour ", "Core"),
    (7, "Île", "Café", "Outer"),
    (8, "Île", "Café", "Outer"),
    (9, "\U0001f695", "Ａ", "Outer"),
    (10, "Ａ", "", "Outer"),
    (None, "South", "Nowhere", None),
    *(
        (location_id, "South", f"Block {location_id}", "Outer")
        for location_id in range(11, 28)
    ),
]

_EDGE_CASE_VALUES = {
    "vendorid": [None, 7, -3],
    "passenger_count": [None, 0, 6, 7, 9, 10],
    "trip_distance": [None, nan, inf, -0.01, 0.0, 100.0, 499.99, 500.0],
    "ratecodeid": [None, 7, 99],
    "store_and_fwd_flag": [None, "", " y "],
    "pulocationid": [None, 999, 2**40],
    "dolocationid": [None, 0],
    "payment_type": [None, 0, 5],
    "fare_amount": [None, 0.0, -5.0, 14.0, 0.1 + 0.2],
    "tip_amount": [None, nan, -1.0],
    "total_amount": [None, nan, -inf, -0.01, 0.0, 500.01, 10000.0],
    "trip_type": [0.5, 1.5, 2.5, nan, 1e12],
    "run_id": [None, "Earlier_Run"],
    "service_type": ["green", "Yellow"],
    "ingested_at_utc": [
        None,
        "",
        "soon",
        "2025-02-30T00:00:00",
        "2025-03-09 02:30:00.5-05:00",
        "2025-12-01T08:00:00Z",
    ],
}

_EDGE_CASE_ZONE_LINES = [
    "",
    "LocationID,Borough,Zone,service_zone",
    '1,North,"Harbour, ""New""",Core',
    " +3 , South ,N/A",
    "",
    "3,South,Airfield,Outer,surplus",
    '4.0,"",#4,',
    "#5,Île,back\\slash,Core",
    "   ",
    "99999999999999999999,South,Too far,Outer",
    "999,South,Found,Outer",
]


def _generate_edge_case_trips(seed: int) -> list[dict]:
    rng = random.Random(seed)
    trips = generate_priced_trips(700, seed, (2022, 2023, 2023, 2024, 2025), zones=28)
    edge_cases = [
        {**rng.choice(trips), name: value}
        for name, values in _EDGE_CASE_VALUES.items()
        for value in values * 2
    ]
    pickup_before_dst = datetime(2024, 3, 10, 1, 50, 0, 250000)
    durations = (None, -60, 0, 59, 60, 2400, 86400, 86401)
    edge_cases += [
        make_trip(2024, 3, pickup=pickup_before_dst, seconds=seconds)
        for seconds in durations
    ]
    edge_cases += [
        make_trip(2024, 3, pickup=pickup)
        for pickup in (None, datetime(2024, 3, 10, 2, 30), datetime(2041, 1, 1))
    ]
    edge_cases += [
        make_trip(pulocationid=1, dolocationid=23),
        make_trip(pulocationid=12, dolocationid=3),
    ]
    edge_cases += [make_trip(2021, 5, passenger_count=None)]
    all_trips = trips + edge_cases + [make_trip(2023, 6)] * 400
    rng.shuffle(all_trips)
    return all_trips


def _generate_edge_case_deliveries(
    service: str, existing_trips: list[dict]
) -> tuple[list[dict], list[dict]]:
    widened_schema = {**SERVICES[service].data_columns, **SERVICES[service].wider_types}
    all_columns = [
        {"col_name": name.upper(), "col_type": dtype}
        for name, dtype in widened_schema.items()
    ]
    extra_columns = [
        None,
        {"col_name": None, "col_type": "int"},
        {"col_name": "Note", "col_type": "string"},
    ]
    columns_by_suffix = {
        "2023-06.parquet": all_columns,
        "2024-03.parquet": [
            column
            for column in all_columns
            if not column["col_name"].startswith(("AIRPORT", "CBD"))
        ],
        "2024-01.parquet": [
            *extra_columns,
            *all_columns,
            {"col_name": "extra", "col_type": "int"},
        ],
        "2024-02.parquet": None,
        "2024-04.parquet": all_columns[2:],
        "2024-05.parquet": [],
        "2022-01.parquet": all_columns,
        "2024-00.parquet": all_columns,
        "2024-07.parquet\n": all_columns,
        "2025-01.parquet": all_columns,
    }
    listing = [
        {
            "file_name": f"{service}_tripdata_{suffix}",
            "modified_at": datetime(2024 + index % 2, 6, 1),
            "file_columns": columns,
        }
        for index, (suffix, columns) in enumerate(columns_by_suffix.items())
    ]
    int_cast_edge_cases = [
        nan,
        inf,
        1.9,
        -1.9,
        2.0**31,
        2.0**31 - 0.5,
        -(2.0**31) - 0.5,
        None,
    ]
    records = [
        make_trip(passenger_count=value, airport_fee=1.0, cbd_congestion_fee=-0.0)
        for value in int_cast_edge_cases
    ]
    records += [make_trip(vendorid=2**31), *existing_trips[:60]]
    file_names = [file["file_name"] for file in listing[:-1]] + [
        "unlisted.parquet",
        "green_tripdata_2023-06.parquet",
    ]
    rows = [{**record, "file_name": name} for name in file_names for record in records]
    return listing, rows


def write_snapshot(
    folder: Path, yellow: Iterable[dict], green: Iterable[dict] = (), zones=SAMPLE_ZONES
) -> str:
    """Write a snapshot with a raw layer and no deliveries."""
    for service, trips in (("yellow", yellow), ("green", green)):
        write_parquet(
            folder / f"{service}_taxi_trip.parquet", trips, SERVICES[service].raw_schema
        )
    write_parquet(folder / "taxi_zone_lookup.parquet", zones, ZONE_SCHEMA)
    return str(folder)


def write_edge_case_snapshot(folder: Path) -> str:
    trips = {
        service: _generate_edge_case_trips(seed)
        for seed, service in enumerate(SERVICES)
    }
    write_snapshot(folder, trips["yellow"], trips["green"], EDGE_CASE_ZONES)
    lines = [(10 * index, line) for index, line in enumerate(_EDGE_CASE_ZONE_LINES)]
    write_parquet(
        folder / "zone_csv.parquet",
        reversed(lines),
        {"line_no": "bigint", "line": "string"},
    )
    listings = []
    for service in SERVICES:
        listing, rows = _generate_edge_case_deliveries(service, trips[service])
        write_parquet(
            folder / f"{service}_tripdata.parquet",
            rows,
            SERVICES[service].delivered_schema,
        )
        listings += listing
    pq.write_table(pa.Table.from_pylist(listings), folder / "trip_files.parquet")
    return str(folder)
