"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from farelane.operators import profile
from farelane.operators.joins import join_lookup
from farelane.plans import cleaning, profiling, reporting
from farelane.plans.workspace import raw_layer
from farelane.schemas import ServiceMonth
from tests.builders import create_raw_df, make_trip
from tests.comparison import assert_same_rows, get_physical_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_obt_plan_has_no_shuffle_or_python_udfs(spark, data_dir):
    operators = get_plan_operators(raw_layer(spark, data_dir).obt())
    assert operators.count("BroadcastHashJoin") == 2
    allowed = {
        "Scan",
        "Filter",
        "Project",
        "Union",
        "BroadcastExchange",
        "BroadcastHashJoin",
        "AdaptiveSparkPlan",
    }
    assert set(operators) <= allowed


def test_profile_pushes_down_filters_and_prunes_columns(spark, data_dir):
    plan = get_physical_plan(profiling.skew_kurtosis(spark, data_dir))
    assert (
        plan.count("EqualTo(source_year,2023)")
        == plan.count("LessThan(trip_distance,100.0)")
        == 2
    )
    assert "fare_amount" not in plan and "md5" not in plan


def test_partial_build_prunes_raw_partitions(spark, warehouse):
    warehouse.raw_trips("yellow").append(
        create_raw_df(spark, [make_trip(2023, 1), make_trip(2023, 2)])
    )
    plan = get_physical_plan(
        warehouse.raw_layer().only([ServiceMonth(2023, 2, "yellow")]).obt()
    )
    assert re.search(r"PartitionFilters: .*source_month#\d+ = 2", plan)
    assert "green_taxi_trip" not in plan


@pytest.mark.parametrize(
    "plan", [cleaning.quality_rule_counts, reporting.monthly_service_summary]
)
def test_monthly_reports_shuffle_once_after_a_partial_aggregate(spark, data_dir, plan):
    operators = get_plan_operators(plan(spark, data_dir))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.parametrize("summarize", [profile.describe, profile.boxplots])
def test_quartiles_are_broadcast_regardless_of_cardinality(spark, summarize):
    plan = get_physical_plan(
        summarize(spark.range(60_000).selectExpr("sqrt(id) AS x"), ["x"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_top_values_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert (
        get_plan_operators(profiling.top_values(spark, data_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_join_salts_skewed_key_when_lookup_is_too_large_to_broadcast(
    spark, nulls_match
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(0, 1600, 1, 16).selectExpr(
        "if(id % 2 = 0, 1, nullif(id % 7, 0)) AS key"
    )
    lookup_df = session.range(6).selectExpr("nullif(id % 4, 0) AS key", "id AS name")
    salted_df = join_lookup(
        skewed_df, lookup_df, ["key"], nulls_match=nulls_match, broadcast_bytes=0
    )
    assert "BroadcastHashJoin" not in get_plan_operators(salted_df)
    assert_same_rows(
        salted_df, join_lookup(skewed_df, lookup_df, ["key"], nulls_match=nulls_match)
    )
    assert (
        len(
            {
                partition
                for key, partition in salted_df.selectExpr(
                    "key", "spark_partition_id()"
                ).collect()
                if key == 1
            }
        )
        >= 4
    )
