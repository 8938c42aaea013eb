"""Tests for quantiles, profiling, sampling and sketches on skewed and degenerate input."""

from collections import Counter
from math import inf, nan, sqrt

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from farelane.operators import profile, quantiles, sampling, sketches, splits
from farelane.plans import profiling, reporting
from farelane.plans.cleaning_sql import ENRICHED_TRIPS
from farelane.plans.profiling_sql import ELIGIBLE_TRIPS
from farelane.plans.reporting_sql import EXACT_DISTINCT_COUNTS
from farelane.sources.snapshot import Snapshot
from tests.builders import create_df, raw_layer, make_trip
from tests.comparison import assert_same_rows, run_sql


def create_numeric_df(spark, *values):
    return create_df(spark, [(value,) for value in values], {"x": "double"})


@pytest.mark.parametrize("max_sorted_values", [10**6, 5000, 20])
def test_quantiles_are_exact_regardless_of_sort_limit(spark, max_sorted_values):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.lognormal(size=3000),
        "huddled": np.append(5 + rng.random(3000) * 1e-4, [-30, 40]),
        "mostly one value": np.append(np.full(1000, 0.25), rng.normal(size=2001)),
        "widest": np.linspace(-1, 1, 101) * 1.7e308,
        "single": np.array([3.0]),
        None: np.arange(100.0),
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in (*values, nan, inf, None)
    ]
    df = create_df(spark, rows, {"key": "string", "x": "double"})
    probabilities = {"lowest": 0.0, **quantiles.QUARTILES, "highest": 1.0}
    counts_df = quantiles.value_counts(df, ["x"], ["key"])
    options = {"max_sorted_values": max_sorted_values}
    from_rows_df = quantiles.quantiles_of_rows(
        df, ["x"], ["key"], probabilities, **options
    )
    for result_df in (
        quantiles.exact_quantiles(counts_df, probabilities, **options),
        from_rows_df,
    ):
        assert {row.key: row[2:] for row in result_df.collect()} == {
            key: approx(
                (len(values), *np.quantile(values, list(probabilities.values()))),
                rel=1e-14,
            )
            for key, values in groups.items()
        }


def test_describe_handles_constant_single_value_and_null_columns(spark):
    df = create_df(
        spark,
        [(0.1, 7.0, None), (0.1, None, None), (0.1, None, None)],
        dict.fromkeys("abc", "double"),
    )
    assert sorted(profile.describe(df, ["a", "b", "c"]).collect()) == [
        ("a", 3, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("b", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("c", 0, *[None] * 7),
    ]
    assert sorted(profile.cardinality(df, ["a", "c"]).collect()) == [("a", 1), ("c", 0)]


def test_skewness_and_kurtosis_are_bias_corrected(spark):
    values = pd.Series([1.0, 2.0, 2.0, 3.0, 10.0])
    assert profile.shape(create_numeric_df(spark, *values), "x").first() == approx(
        (5, values.skew(), values.kurt())
    )
    assert profile.shape(create_numeric_df(spark, *[0.1] * 5), "x").first() == (5, 0, 0)
    assert profile.shape(create_numeric_df(spark, 1.0, 2.0, 3.0), "x").first() == (
        3,
        0,
        None,
    )
    assert profile.shape(create_numeric_df(spark), "x").first() == (0, None, None)


def test_histogram_edges(spark):
    def collect_bins(*values):
        return sorted(
            profile.histogram(create_numeric_df(spark, *values), "x", bins=4).collect()
        )

    assert collect_bins(0.0, 1.0, 4.0) == [
        (0, 0, 1, 1),
        (1, 1, 2, 1),
        (2, 2, 3, 0),
        (3, 3, 4, 1),
    ]
    assert collect_bins(-2.0, -2.0) == [
        (0, -2.5, -2.25, 0),
        (1, -2.25, -2, 0),
        (2, -2, -1.75, 2),
        (3, -1.75, -1.5, 0),
    ]
    assert collect_bins() == []


def test_value_at_iqr_bound_is_not_an_outlier(spark):
    (boxplot,) = profile.boxplots(
        create_numeric_df(spark, -1.1, -1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 7.0, 7.1), ["x"]
    ).collect()
    assert boxplot == ("x", 2, 3, 4, -1, 7, 1, 1)


def test_correlation_with_a_constant_is_null(spark):
    df = create_df(
        spark,
        [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, 0.1)],
        dict.fromkeys("abc", "double"),
    )
    ranked = profile.rank_by_correlation(df, ["c", "b", "a"], "a").collect()
    assert ranked == [("a", 1, 1), ("b", approx(-1), 2), ("c", None, 3)]
    assert [
        row.correlation
        for row in profile.correlations(df.limit(0), ["a", "b"]).collect()
    ] == [None] * 4


def test_empty_splits_are_reported_with_zero_counts(spark):
    eligible_df = splits.select_eligible_rows(
        raw_layer(spark, [make_trip(2024, vendorid=None)] * 3).obt()
    )
    report = {
        row[:2]: row[2:]
        for row in splits.check_quality(
            splits.deduplicate_with_counts(eligible_df)
        ).collect()
    }
    assert (report.pop(("valid", "before")), report.pop(("valid", "after"))) == (
        (3, 14, 3, 2),
        (1, 14, 1, 0),
    )
    assert list(report.values()) == [(0, 14, 0, 0)] * 4
    assert splits.compute_drift(splits.deduplicate(eligible_df)).collect() == []


def test_duplicate_rows_are_sampled_individually(spark, monkeypatch):
    df = spark.range(9030).selectExpr(
        "if(id < 9000, 2, 1) AS month", "if(id < 3000, 0, id) AS value"
    )
    sample = Counter(sampling.sample_periods(df, ["month"], 900).collect())
    assert Counter(row.month for row in sample.elements()) == {2: 900, 1: 30}
    assert sample[2, 0] == approx(300, abs=3 * sqrt(900))
    assert {count for row, count in sample.items() if row.value} == {1}

    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 700)
    monkeypatch.setattr(sampling, "SLACK", -6)
    assert (
        Counter(sampling.sample_periods(df.repartition(5), ["month"], 900).collect())
        == sample
    )
    assert (
        Counter(sampling.sample_periods(df, ["month"], 900, seed=7).collect()) != sample
    )


def test_sampling_reads_its_input_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(100).selectExpr("if(id < 95, 2, 1) AS month", "id")
    df = df.mapInArrow(count_rows, df.schema)
    assert len(sampling.sample_periods(df, ["month"], 10).collect()) == 15
    assert rows_read.value == 200


def test_monthly_samples_are_representative_subsets_of_eligible_rows(
    spark, snapshot_dir
):
    eligible = run_sql(snapshot_dir, ELIGIBLE_TRIPS)
    assert_same_rows(profiling.sample_per_month(spark, snapshot_dir), eligible)

    population = Counter(
        tuple(row.values()) for row in eligible.to_pylist() if row["month"] == 1
    )
    sample = profiling.sample_quick_trial(spark, snapshot_dir).toArrow()
    assert not Counter(tuple(row.values()) for row in sample.to_pylist()) - population
    for year, population_pdf in (
        eligible.to_pandas().query("month == 1").groupby("year")
    ):
        sample_pdf = sample.to_pandas().query(f"year == {year}")
        assert len(sample_pdf) == min(100, len(population_pdf))
        for predicate in (
            "service_type == 'green'",
            "day_of_week == 3",
            "pickup_datetime.dt.day <= 15",
        ):
            expected_count = len(sample_pdf) * population_pdf.eval(predicate).mean()
            assert sample_pdf.eval(predicate).sum() == approx(
                expected_count, abs=3 * sqrt(len(sample_pdf))
            )


def test_approx_quartiles_are_within_rank_error_bound(spark, snapshot_dir):
    groups = (
        run_sql(snapshot_dir, ENRICHED_TRIPS)
        .to_pandas()
        .groupby(["service_type", "source_year", "source_month"])
    )
    rows = reporting.approx_monthly_quartiles(spark, snapshot_dir).collect()
    assert len(rows) == 9 * len(groups)
    for row in rows:
        values = groups.get_group(row[:3])[row.measure].to_numpy()
        assert row.n == len(values) and row.value in values
        assert (values < row.value).sum() <= (row.percent / 100 + 0.001) * row.n + 1
        assert (values <= row.value).sum() >= (row.percent / 100 - 0.001) * row.n - 1


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, snapshot_dir
):
    estimates = {
        row[:2]: row[2:]
        for row in reporting.approx_distinct_counts(spark, snapshot_dir).collect()
    }
    exact = [
        tuple(row.values())
        for row in run_sql(snapshot_dir, EXACT_DISTINCT_COUNTS).to_pylist()
    ]
    assert estimates == {
        row[:2]: (row[2], approx(row[3], rel=0.05), approx(row[4], rel=0.05))
        for row in exact
    }

    trips_df = Snapshot(spark, snapshot_dir).raw_layer().valid()
    doubled = sketches.distinct_counts(
        trips_df.union(trips_df).repartition(5)
    ).collect()
    assert {row[:2]: (row[2] / 2, *row[3:]) for row in doubled} == estimates
