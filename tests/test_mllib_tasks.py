"""Tests that MLlib training reads feature vectors in tasks of bounded size. All trips are synthetic."""

import pytest

from farelane.learning import mllib
from farelane.learning.experiment import Experiment
from farelane.learning.models import RIDGE, SGD
from farelane.operators.splits import deduplicate, select_eligible_rows
from farelane.runtime import materialize
from tests.builders import raw_layer, make_trip
from tests.usage import recorded_tasks

TASK_BYTES = 50_000


@pytest.fixture(scope="module")
def experiment(spark):
    """Return an experiment whose rows fit in one small file but whose feature vectors need several tasks."""
    trips = [
        make_trip(
            2023,
            1 + i % 12,
            trip_distance=1.0 + i % 31,
            total_amount=5.0 + 3 * (i % 31) + i % 23,
        )
        for i in range(8000)
    ]
    return Experiment(
        materialize(
            deduplicate(select_eligible_rows(raw_layer(spark, trips).obt())).coalesce(
                1
            ),
            "splits",
        )
    )


@pytest.mark.parametrize("candidate", [RIDGE, SGD], ids=mllib.mllib_method)
def test_vectors_from_one_file_are_split_across_tasks(
    spark, experiment, candidate, monkeypatch
):
    monkeypatch.setattr(mllib, "VECTOR_BYTES_PER_TASK", TASK_BYTES, raising=False)
    with recorded_tasks(spark) as tasks:
        (partitioned_fit,) = mllib.fit_with_mllib(experiment, [candidate])
    assert max(task.bytes_read for task in tasks) < 4 * TASK_BYTES
    monkeypatch.undo()
    (default_fit,) = mllib.fit_with_mllib(experiment, [candidate])
    assert experiment.objective(candidate, partitioned_fit) == pytest.approx(
        experiment.objective(candidate, default_fit), rel=1e-7
    )
