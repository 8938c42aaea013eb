"""Test budget targets against iterative redistribution, and sample positions against the schedule's integral."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from farelane.llm import curriculum
from farelane.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, words

SCHEDULE = {
    "rising": [(0.0, 0.0), (1.0, 6000.0)],
    "pausing": [(0.0, 4000.0), (0.3, 0.0), (0.6, 0.0), (0.8, 1000.0), (1.0, 1000.0)],
    None: [(0.5, 9000.0), (1.0, 9000.0)],
    "absent": [(0.0, 5.0), (1.0, 5.0)],
}
SOURCES = ("rising", "pausing", None, "unscheduled")
ROWS = [
    (doc_id, "word " * (doc_id % 23), None, SOURCES[doc_id % 4])
    for doc_id in range(800)
]


def compute_capped_shares(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = budget * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return shares | {source: max_epochs * sizes[source] for source in capped}
        capped |= over_cap


def compute_cumulative_demand(source, progress):
    points, rates = np.array(SCHEDULE[source]).T
    clipped_points = np.minimum(points, max(progress, points[0]))
    return np.trapezoid(np.interp(clipped_points, points, rates), clipped_points)


@pytest.fixture(scope="module")
def schedule(spark):
    rows = [(source, *point) for source, points in SCHEDULE.items() for point in points]
    return create_local_df(spark, rows, "source string, progress double, rate double")


@pytest.fixture(scope="module")
def draws(spark, schedule):
    return curriculum.sample_documents(
        curriculum.measure(create_documents_df(spark, ROWS)), schedule
    )


@pytest.mark.parametrize("budget", [0.2, 1.5, 3])
def test_targets_match_iterative_redistribution(spark, budget):
    sizes = {
        "B": 10,
        "a": 500,
        "b": 0,
        "c": 70,
        "z": 28,
        "～": 900,
        "\U0001f695": 70,
        None: 300,
    }
    sizes_df = create_local_df(
        spark, sorted(sizes.items(), key=repr), "source string, size bigint"
    )
    targets_df = curriculum.allocate_budget(
        curriculum.assign_weights_round_robin(sizes_df, (5, 2, 1)), budget, 2
    )
    weights = dict(zip(sizes, (5, 2, 1) * 3, strict=False))
    assert {row.source: row.target for row in targets_df.collect()} == approx(
        compute_capped_shares(sizes, weights, budget, 2)
    )


def test_ramp_schedule_preserves_total_rate_and_meets_targets(spark):
    targets_df = create_local_df(
        spark,
        [("a", 5.0, 100.0), ("b", 1.0, 300.0)],
        "source string, weight double, target double",
    )
    ramp = sorted(curriculum.ramp_schedule(targets_df).collect())
    assert [row.rate for row in ramp] == approx([50, 150, 350, 250])


def test_cumulative_demand_at_each_position_matches_sample_midpoint(draws):
    sampled_sizes = Counter()
    draw_counts = defaultdict(Counter)
    for row in draws.sort("position").collect():
        assert compute_cumulative_demand(row.source, row.position) == approx(
            sampled_sizes[row.source] + row.size / 2
        )
        assert (
            row.epoch
            == draw_counts[row.source][row.doc_id]
            >= max(draw_counts[row.source].values(), default=0) - 1
        )
        sampled_sizes[row.source] += row.size
        draw_counts[row.source][row.doc_id] += 1
    assert sampled_sizes == approx(
        {source: compute_cumulative_demand(source, 1) for source in SOURCES[:3]}, abs=11
    )


def test_order_is_independent_of_partitioning(spark, schedule, draws):
    docs_df = create_documents_df(
        spark, ROWS[::-1], ["position", "size", "row"]
    ).repartition(5)
    ordered_df = curriculum.order_by_curriculum(
        docs_df, curriculum.sample_documents(curriculum.measure(docs_df), schedule)
    )
    assert ordered_df.columns == docs_df.columns
    assert [row[:1] for row in ordered_df.collect()] == draws.sort(
        "position", "source"
    ).select("doc_id").collect()


def test_samples_edge_case_and_duplicate_rows_as_often_as_scheduled(spark):
    texts = (*EDGE_CASE_TEXTS, "long " * 100_000)
    docs_df = create_documents_df(
        spark,
        [(doc_id or None, text, None, None) for doc_id, text in enumerate(texts, -3)]
        * 2,
    )
    rate = 4.0 * sum(len(words(text)) for text in texts)
    two_epoch_schedule_df = create_local_df(
        spark,
        [(None, 0.0, rate), (None, 1.0, rate)],
        "source string, progress double, rate double",
    )
    ordered_df = curriculum.order_by_curriculum(
        docs_df,
        curriculum.sample_documents(curriculum.measure(docs_df), two_epoch_schedule_df),
    )
    assert Counter(row.text for row in ordered_df.collect()) == {
        text: 4 for text in texts if words(text)
    }
