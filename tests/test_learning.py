"""Tests for the solvers, SGD, the split cache and model persistence, using synthetic data."""

from dataclasses import replace
from math import inf
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pytest import approx

from farelane.jobs.train import train_fare_model
from farelane.learning import sgd
from farelane.learning.estimator import FareRegression
from farelane.learning.experiment import Experiment, Trial
from farelane.learning.features import FeatureSpace, NoTrainingRows
from farelane.learning.imputation import train_medians
from farelane.learning.models import LASSO, RIDGE, SGD, Candidate
from farelane.learning.moments import Moments
from farelane.learning.quoting import FareModel
from farelane.learning.scoring import Metrics
from farelane.learning.selection import Leaderboard
from farelane.learning.solvers import solve
from farelane.operators.splits import deduplicate, select_eligible_rows
from farelane.runtime import materialize
from farelane.schemas import MODEL_COLUMNS
from farelane.sources.snapshot import Snapshot
from farelane.sources.split_cache import SplitCache, SplitSettings
from tests import brute_force
from tests.builders import generate_priced_trips, raw_layer, make_trip, write_snapshot


def compute_moments(x, y):
    rows = np.column_stack([x, np.ones(len(y)), y])
    return Moments(rows.T @ rows)


def build_splits(spark, trips):
    return materialize(
        deduplicate(select_eligible_rows(raw_layer(spark, trips).obt())), "splits"
    )


@pytest.fixture(scope="module")
def train(spark):
    long_trip = make_trip(trip_distance=95.0, total_amount=260.0)
    return build_splits(spark, [*generate_priced_trips(604, years=[2023]), long_trip])


@pytest.mark.parametrize(
    "candidate, weight",
    [
        (Candidate("ridge", 2), 1),
        (Candidate("lasso", 1 / 3), 1.5),
        (Candidate("lasso", 2), 0),
        (Candidate("elastic_net", 1, 0.5), 5 / 7),
    ],
)
def test_single_feature_fit_matches_closed_form(candidate, weight):
    model = solve(compute_moments([-1, 0, 1], [1, 3, 5]), candidate)
    assert (*model.weights, model.intercept) == approx((weight, 3))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    n=st.integers(1, 60),
    alpha=st.sampled_from([1e-4, 0.01, 1.0, 10.0]),
    l1_ratio=st.sampled_from([0.0, 0.3, 1.0]),
)
def test_solutions_are_optimal_with_collinear_and_constant_features(
    seed, n, alpha, l1_ratio
):
    rng = np.random.default_rng(seed)
    dense = rng.normal(size=(n, 4))
    one_hot = np.eye(5)[rng.integers(5, size=n)]
    x = np.column_stack(
        [
            dense,
            dense[:, 0],
            dense[:, 1] - dense[:, 2],
            one_hot,
            one_hot[:, :2].sum(axis=1),
            np.ones(n),
        ]
    )
    y = x @ rng.normal(size=x.shape[1]) * 3 + rng.normal(size=n)
    model = solve(compute_moments(x, y), Candidate("elastic_net", alpha, l1_ratio))
    residuals = y - x @ model.weights - model.intercept
    neg_gradient = x.T @ residuals / n - alpha * (1 - l1_ratio) * model.weights
    is_active = model.weights != 0
    assert residuals.mean() == approx(0, abs=1e-8)
    assert neg_gradient[is_active] == approx(
        alpha * l1_ratio * np.sign(model.weights[is_active]), abs=1e-7
    )
    assert (np.abs(neg_gradient[~is_active]) <= alpha * l1_ratio + 1e-7).all()


def test_ridge_stays_accurate_with_negligible_penalty_on_a_trillion_rows():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=1000), np.eye(3)[rng.integers(3, size=1000)]])
    y = x @ [2, 1, 5, 9] + rng.normal(size=1000)
    model = solve(Moments(compute_moments(x, y).matrix * 1e9), Candidate("ridge", 0.01))
    assert model.weights == approx(
        brute_force.fit(x, y, Candidate("ridge", 1e-6))[:-1], abs=1e-6
    )


def test_distributed_sgd_matches_sequential_sgd(train, monkeypatch):
    candidate = Candidate("sgd", 0.01, learning_rate=0.01)
    position_expr = (
        f"shiftrightunsigned(xxhash64(42L, {', '.join(MODEL_COLUMNS)}), 1) AS position"
    )
    pdf = train.selectExpr("*", position_expr).sort("position").toPandas()
    x = brute_force.Encoder(pdf)(pdf)
    y = pdf.total_amount.to_numpy()
    is_holdout = np.arange(1, len(y) + 1) % 10 == 0
    segments = pdf.position.to_numpy() // (2**63 // sgd.SEGMENTS)
    weights = np.zeros(x.shape[1])
    intercept = 0.0
    losses = []
    rng = np.random.default_rng(42)
    rates = np.minimum(0.01, 1 / 17 / np.square(x).max(axis=0).clip(min=1))
    for _ in range(3):
        for segment in rng.permutation(sgd.SEGMENTS):
            for i in np.flatnonzero((segments == segment) & ~is_holdout):
                error = x[i] @ weights + intercept - y[i]
                weights = weights - rates * (error * x[i] + 0.01 * weights)
                intercept = intercept - 0.01 * error
        squared_errors = (x @ weights + intercept - y) ** 2
        losses.append(
            approx(
                (squared_errors[~is_holdout].mean(), squared_errors[is_holdout].mean()),
                rel=1e-9,
            )
        )

    monkeypatch.setattr(sgd, "MERGE_FAN_IN", 2)
    space = FeatureSpace.fit(train)
    for rows_per_shard, train_df in ((10**6, train), (30, train.repartition(3))):
        fit = sgd.fit_sgd(
            train_df,
            space,
            candidate,
            sgd.SgdSettings(max_epochs=3, rows_per_shard=rows_per_shard),
        )
        assert (*fit.model.weights, fit.model.intercept) == approx(
            (*weights, intercept), abs=1e-9
        )
        assert [(epoch.train_mse, epoch.holdout_mse) for epoch in fit.history] == losses


def test_sgd_early_stopping_restores_best_weights(train):
    space = FeatureSpace.fit(train)
    early_stopped_fit = sgd.fit_sgd(
        train, space, SGD, sgd.SgdSettings(patience=3, tolerance=0.5)
    )
    assert early_stopped_fit.history[-1].stale_epochs == 3
    best_epoch_fit = sgd.fit_sgd(
        train,
        space,
        SGD,
        sgd.SgdSettings(max_epochs=len(early_stopped_fit.history) - 3),
    )
    assert early_stopped_fit.model.weights == approx(best_epoch_fit.model.weights)


def test_tiny_train_set_with_empty_folds_and_no_validation_rows(spark):
    flat_fares = [
        make_trip(trip_distance=miles, total_amount=9.0) for miles in (1.0, 2.0, 4.0)
    ]
    experiment = Experiment(build_splits(spark, flat_fares))
    history = sgd.fit_sgd(experiment.splits, experiment.space, SGD).history
    assert len(history) == 500 and {epoch[2:] for epoch in history} == {
        (None, None, None)
    }
    trials = experiment.tune([RIDGE, LASSO, SGD])
    assert {
        (*trial.fold_rmse, trial.rmse("cv"), trial.holdout) for trial in trials
    } == {(*[None] * 4, Metrics())}
    assert experiment.score([trials[0].model], "train")["train"] == [
        (3, approx(0), approx(0), None)
    ]


def test_preprocessing_is_fitted_on_train_split_only(spark):
    trips = [
        make_trip(trip_distance=miles, pulocationid=zone)
        for miles, zone in ((1.0, 2), (2.0, 2), (3.0, 1), (4.0, 3))
    ]
    splits_df = build_splits(
        spark,
        [*trips, make_trip(2025, vendorid=7, pulocationid=None, trip_distance=90.0)],
    )
    train_df = splits_df.where("split = 'train'")
    space = FeatureSpace.fit(train_df, zones_kept=2)
    assert train_medians(train_df)["trip_distance"] == 2.5
    assert space.categories["pu_zone_topk"] == ["Airfield", "Market", "Other"]
    encoded = space.with_features(splits_df.where("split = 'test'")).first().features
    feature_values = dict(
        zip((feature.name for feature in space.features), encoded, strict=True)
    )
    assert (
        feature_values["year"],
        feature_values["vendor_id=1"],
        feature_values["pu_zone_topk=Other"],
    ) == (2, 0, 1)


def test_high_cardinality_vendor_ids_are_all_encoded(spark):
    trips = [
        {**trip, "vendorid": i % 1100}
        for i, trip in enumerate(generate_priced_trips(1300, years=[2023]))
    ]
    experiment = Experiment(build_splits(spark, trips))
    pdf = experiment.space.with_features(experiment.splits).toArrow().to_pandas()
    encoder = brute_force.Encoder(pdf)
    model = experiment.fit(RIDGE)
    assert [
        row.feature for row in experiment.space.catalog(spark).collect()
    ] == encoder.names
    np.testing.assert_allclose(np.stack(pdf.features), encoder(pdf), atol=1e-9)
    expected = brute_force.fit(encoder(pdf), pdf.total_amount.to_numpy(), RIDGE)
    assert (*model.weights, model.intercept) == approx(tuple(expected), abs=1e-8)


def test_sgd_weights_are_unchanged_when_large_summaries_need_multiple_passes(
    train, monkeypatch
):
    def fit_weights():
        candidates = [SGD, replace(SGD, alpha=0.1)]
        run_filters = ["true", "month > 4"]
        fits = sgd.fit_sgd_runs(
            train, space, candidates, run_filters, sgd.SgdSettings(max_epochs=2)
        )
        return np.array(
            [
                run_fits[candidate].model.weights
                for run_fits in fits
                for candidate in candidates
            ]
        )

    space = FeatureSpace.fit(train)
    single_pass_weights = fit_weights()
    monkeypatch.setattr(sgd, "SUMMARY_BYTES", 1)
    monkeypatch.setattr(sgd.kernels, "_CELLS_PER_CHUNK", 1)
    monkeypatch.setattr(sgd.kernels, "_CELLS_PER_BATCH", 1000)
    assert fit_weights() == approx(single_pass_weights, abs=1e-9)


def test_step_limit_and_holdout_share_are_configurable(train):
    space = FeatureSpace.fit(train)
    limited_fit = sgd.fit_sgd(train, space, SGD, sgd.SgdSettings(max_epochs=1))
    unlimited_fit = sgd.fit_sgd(
        train,
        space,
        SGD,
        sgd.SgdSettings(max_epochs=1, step_limit=inf, holdout_share=0),
    )
    assert limited_fit.rates.min() < unlimited_fit.rates.min() == SGD.learning_rate
    assert (
        limited_fit.history[0].holdout_mse > 0
        and unlimited_fit.history[0].holdout_mse is None
    )
    estimator = FareRegression(
        family="sgd",
        alpha=SGD.alpha,
        sgdSettings=sgd.SgdSettings(max_epochs=1, step_limit=1e-9),
    )
    assert estimator.fit(train).fare_model.model.intercept == approx(0, abs=1e-5)


def test_rejects_empty_train_set_and_invalid_hyperparameters(train):
    with pytest.raises(NoTrainingRows):
        FeatureSpace.fit(train.limit(0))
    with pytest.raises(ValueError):
        sgd.SgdSettings(holdout_share=1)
    for candidate_args in (
        ("forest", 1),
        ("ridge", -1),
        ("elastic_net", 1),
        ("sgd", 1),
    ):
        with pytest.raises(ValueError):
            Candidate(*candidate_args)


def test_selects_best_model_even_if_baseline_ranks_higher():
    def make_trial(candidate, rmse):
        return Trial(1, candidate, None, [], Metrics(1, rmse))

    tuned = replace(LASSO, alpha=0.1)
    trials = {
        "ridge_cv": make_trial(RIDGE, 6),
        "lasso_holdout": make_trial(LASSO, 5),
        "lasso_cv": make_trial(tuned, float("nan")),
    }
    leaderboard = Leaderboard(trials, Metrics(1, 4))
    assert leaderboard.ranking == ["baseline", "lasso_holdout", "ridge_cv", "lasso_cv"]
    assert (leaderboard.selected, leaderboard.candidate_to_refit) == (
        "lasso_holdout",
        tuned,
    )
    assert replace(leaderboard, place=2).selected == "ridge_cv"


def test_no_leakage_from_test_split_into_selection_or_training(spark, tmp_path):
    train_valid_trips = generate_priced_trips(500, years=[2023, 2024])
    test_trips = generate_priced_trips(100, years=[2025])
    original, inflated = (
        train_fare_model(
            raw_layer(spark, train_valid_trips + test_split).obt(), str(tmp_path)
        )
        for test_split in (
            test_trips,
            [{**trip, "total_amount": 400.0} for trip in test_trips],
        )
    )
    assert original.leaderboard.ranking == inflated.leaderboard.ranking
    assert original.model.weights == approx(inflated.model.weights)
    assert original.test.r2 > 0.9 and inflated.test.rmse > 300


def test_cache_is_reused_only_when_complete_and_current(spark, tmp_path):
    def build_obt(name, count):
        return (
            Snapshot(
                spark, write_snapshot(tmp_path / name, generate_priced_trips(count))
            )
            .raw_layer()
            .obt()
        )

    def list_cached_files():
        return set(Path(cache.folder).rglob("*.snappy.parquet"))

    obt = build_obt("first", 60)
    cache = SplitCache(spark, str(tmp_path / "cache"))
    assert cache.load(obt).count() == 60
    initial_files = list_cached_files()
    assert cache.load(obt).count() == 60 and list_cached_files() == initial_files
    assert all(row.size_bytes > 0 for row in cache.sizes().collect())

    assert not cache.is_current(build_obt("second", 30))
    assert not cache.is_current(obt.where("service_type = 'green'"))
    assert not replace(cache, settings=SplitSettings(rows_per_month=1)).is_current(obt)
    min(initial_files).write_bytes(b"")
    assert cache.load(obt).count() == 60 and not list_cached_files() & initial_files


def test_cache_is_invalidated_when_source_file_is_overwritten(spark, tmp_path):
    def read_obt():
        return Snapshot(spark, str(tmp_path / "source")).raw_layer().obt()

    cache = SplitCache(spark, str(tmp_path / "cache"))
    for count in (60, 25):
        write_snapshot(tmp_path / "source", generate_priced_trips(count))
        assert cache.load(read_obt()).count() == count
        assert cache.is_current(read_obt())


def test_cache_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "splits").mkdir()
    (tmp_path / "splits" / "notes.txt").write_text("not a cached split")
    with pytest.raises(FileExistsError):
        SplitCache(spark, str(tmp_path)).load(raw_layer(spark, [make_trip()]).obt())


def test_reloaded_model_returns_same_quotes(spark, train, tmp_path):
    model = FareModel.fit(train)
    path = str(tmp_path / "model.json")
    model.save(spark, path)
    raw = raw_layer(
        spark, [make_trip(), make_trip(pickup=None, trip_distance=None, vendorid=None)]
    )
    quotes = model.quote(raw.unified(), raw.zones).collect()
    assert [row.n_filled for row in quotes] == [0, 5]
    assert (
        FareModel.load(spark, path).quote(raw.unified(), raw.zones).collect() == quotes
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_estimator_works_as_mllib_pipeline_stage(train, tmp_path):
    Pipeline(stages=[FareRegression(family="lasso", alpha=0.1)]).fit(train).save(
        str(tmp_path / "stages")
    )
    pdf = PipelineModel.load(str(tmp_path / "stages")).transform(train).toPandas()
    x = brute_force.Encoder(pdf)(pdf)
    expected = brute_force.predict(
        x, brute_force.fit(x, pdf.total_amount.to_numpy(), Candidate("lasso", 0.1))
    )
    assert pdf.predicted_total.to_numpy() == approx(expected)
