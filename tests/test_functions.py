"""Tests for row-level rules at and around their boundary values."""

import hashlib
from datetime import datetime
from math import inf, isnan, nan

import pytest

from farelane.functions import casts, times
from farelane.functions.sql import literal, matches_any
from farelane.operators.trips import filter_rejected
from farelane.schemas import OBT_SCHEMA, OBT_REQUIRED_COLUMNS
from tests.builders import create_df, raw_layer, make_trip


def evaluate_expression(spark, expression, sql_type, values):
    input_df = create_df(spark, [(value,) for value in values], {"x": sql_type})
    return [row[0] for row in input_df.selectExpr(expression).collect()]


def build_obt_rows(spark, *trips, **options):
    return raw_layer(spark, trips, **options).obt().collect()


def test_quality_rules_assign_rejection_reasons(spark):
    cases = [
        ({"pickup": None}, "times"),
        *(({"seconds": value}, "times") for value in (None, 0, -60)),
        *(
            ({"trip_distance": value}, "distance")
            for value in (-0.01, 500.0, None, nan, inf)
        ),
        *(({"trip_distance": value}, None) for value in (0.0, -0.0, 499.99)),
        *(
            ({"total_amount": value}, "total")
            for value in (-0.01, 10000.0, None, nan, -inf)
        ),
        *(({"total_amount": value}, None) for value in (0.0, 9999.99)),
        *(({"passenger_count": value}, "passengers") for value in (None, 0, 10)),
        *(({"passenger_count": value}, None) for value in (1, 9)),
        *(({"seconds": value}, "duration") for value in (59.999999, 86400.000001)),
        *(({"seconds": value}, None) for value in (60, 86400)),
        ({"total_amount": None, "passenger_count": 0, "seconds": 5}, "total"),
    ]
    raw = raw_layer(
        spark,
        [
            make_trip(payment_type=case_id, **overrides)
            for case_id, (overrides, _) in enumerate(cases)
        ],
    )
    actual = [(row.payment_type, None) for row in raw.valid().collect()]
    actual += [
        (row.payment_type, row.reason)
        for row in filter_rejected(raw.unified()).collect()
    ]
    assert sorted(actual) == [
        (case_id, reason) for case_id, (_, reason) in enumerate(cases)
    ]


def test_obt_matches_schema_and_required_columns_are_not_null(spark):
    trip_with_nulls = make_trip(
        **dict.fromkeys(
            [
                "vendorid",
                "ratecodeid",
                "pulocationid",
                "fare_amount",
                "tip_amount",
                "run_id",
            ]
        )
    )
    obt_df = raw_layer(spark, [trip_with_nulls], [trip_with_nulls]).obt()
    assert obt_df.dtypes == list(OBT_SCHEMA.items())
    for row in obt_df.collect():
        assert all(row[name] is not None for name in OBT_REQUIRED_COLUMNS)
        assert (row.vendor_name, row.rate_code_desc, row.pu_zone) == (
            "Unknown",
            "Other",
            "Unknown",
        )


def test_trip_id_is_md5_of_concatenated_fields(spark):
    pickup = datetime(2023, 1, 10, 12, 0, 0, 250000)
    first_row, colliding_row, whole_number_row, null_fields_row = build_obt_rows(
        spark,
        make_trip(pickup=pickup, pulocationid=1, dolocationid=23, fare_amount=14.2),
        make_trip(pickup=pickup, pulocationid=12, dolocationid=3, fare_amount=14.2),
        make_trip(fare_amount=14.0),
        make_trip(fare_amount=None, pulocationid=None),
    )

    def md5_hex(text):
        return hashlib.md5(text.encode()).hexdigest()

    assert (
        first_row.trip_id
        == colliding_row.trip_id
        == md5_hex("yellow2023-01-10 12:00:00.252023-01-10 12:15:00.2512314.2")
    )
    assert whole_number_row.trip_id == md5_hex(
        "yellow2023-01-10 12:00:002023-01-10 12:15:001214"
    )
    assert null_fields_row.trip_id == md5_hex(
        "yellow2023-01-10 12:00:002023-01-10 12:15:002"
    )


def test_calendar_features(spark):
    pickup_times = [(6, 59), (7, 0), (9, 59), (10, 0), (16, 59), (19, 59), (20, 0)]
    sunday_rows = build_obt_rows(
        spark, *(make_trip(pickup=datetime(2023, 1, 1, *time)) for time in pickup_times)
    )
    assert [row.is_rush_hour for row in sunday_rows] == [
        False,
        True,
        True,
        False,
        False,
        True,
        False,
    ]
    assert {(row.day_of_week, row.is_weekend) for row in sunday_rows} == {(0, True)}
    (late_row,) = build_obt_rows(
        spark, make_trip(2023, 1, pickup=datetime(2022, 12, 30, 23, 50))
    )
    assert (
        late_row.year,
        late_row.month,
        late_row.day_of_week,
        late_row.is_weekend,
        late_row.dropoff_hour,
    ) == (2023, 1, 5, False, 0)


def test_durations_ignore_daylight_saving(spark):
    (row,) = build_obt_rows(
        spark,
        make_trip(pickup=datetime(2024, 3, 10, 1, 50), seconds=2400, trip_distance=8.0),
    )
    assert (row.trip_duration_min, row.avg_speed_mph, row.dropoff_hour) == (
        40.0,
        12.0,
        2,
    )
    dst_gap_hour = evaluate_expression(
        spark,
        times.truncate_to_hour("x"),
        "timestamp_ntz",
        [datetime(2024, 3, 10, 2, 30)],
    )
    assert dst_gap_hour == [datetime(2024, 3, 10, 2)]


def test_tip_pct_is_computed_before_filling_nulls(spark):
    charges = [
        (10.0, 2.0),
        (0.0, 2.0),
        (None, 2.0),
        (-1.0, 2.0),
        (10.0, None),
        (nan, 2.0),
    ]
    *rows, nan_fare_row = build_obt_rows(
        spark, *(make_trip(fare_amount=fare, tip_amount=tip) for fare, tip in charges)
    )
    assert [(row.tip_amount, row.tip_pct) for row in rows] == [
        (2, 20),
        (2, 0),
        (2, 0),
        (2, 0),
        (0, None),
    ]
    assert isnan(nan_fare_row.tip_pct)


def test_zone_join_fans_out_on_duplicate_keys_and_never_matches_nulls(spark):
    zones = [
        (1, "A", "One", None),
        (1, "B", None, None),
        *[(2, "", "Two", None)] * 2,
        (None, "C", "C", None),
    ]
    rows = build_obt_rows(
        spark, make_trip(), make_trip(pulocationid=None, dolocationid=9), zones=zones
    )
    assert sorted((row.pu_borough, row.pu_zone, row.do_borough) for row in rows) == [
        *[("A", "One", "")] * 2,
        *[("B", "Unknown", "")] * 2,
        ("Unknown", "Unknown", "Unknown"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_return_null_for_invalid_values(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    numbers = [1.9, -1.9, 2.5, 3.5, 2**31 - 0.5, 2.0**31, nan, -inf, None]
    assert evaluate_expression(
        session, casts.truncate_to_int("x"), "double", numbers
    ) == [1, -1, 2, 3, 2**31 - 1, *[None] * 4]
    assert evaluate_expression(session, casts.round_to_int("x"), "double", numbers) == [
        2,
        -2,
        2,
        4,
        *[None] * 5,
    ]
    integer_strings = [" 7 ", "+7", "-7", "7.0", "7\n", "1e3", "", "9" * 20]
    assert evaluate_expression(
        session, casts.parse_integer("x"), "string", integer_strings
    ) == [7, 7, -7, *[None] * 5]
    timestamp_strings = [
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00Z",
        "2024-03-10T02:30:00.000-05:00",
    ]
    parsed = evaluate_expression(
        session,
        casts.parse_timestamp("x"),
        "string",
        [*timestamp_strings, "2024-02-30T00:00:00", "now", ""],
    )
    assert parsed == [*[datetime(2024, 3, 10, 2, 30)] * 3, None, None, None]


def test_sql_literals_round_trip(spark):
    values = [
        "",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "two\nlines",
        "\U0001f695",
        -3,
        0.1,
        -1e-300,
        inf,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_matches_any_filters_by_composite_keys(spark):
    df = spark.range(9).selectExpr("id DIV 3 AS a", "id % 3 AS b")
    assert sorted(
        df.filter(matches_any(["a", "b"], [(0, 1), (2, 0), (0, 2)])).collect()
    ) == [(0, 1), (0, 2), (2, 0)]
    assert df.filter(matches_any(["a", "b"], [])).isEmpty()
