"""Tests for the modelling plans against an in-memory reference implementation, on typical and edge-case data."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import Row
from pytest import approx

from farelane.learning.models import (
    ELASTIC_NET,
    EXACT_GRID,
    LASSO,
    RIDGE,
    SGD,
    Candidate,
)
from farelane.plans import modelling, preprocessing, streams
from farelane.plans.modelling_sql import ELIGIBLE_DELIVERED_TRIPS
from farelane.plans.preprocessing_sql import IMPUTED_FEATURES
from farelane.plans.profiling_sql import ELIGIBLE_TRIPS, MODEL_SPLITS
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql, side_by_side

TRAIN = "split == 'train'"
VALID = "split == 'valid'"
TEST = "split == 'test'"
BOTH = "split != 'test'"
FOLD_PREDICATES = ("(month <= 4)", "(5 <= month <= 8)", "(month >= 9)")

PLANS = (
    preprocessing.design_matrix,
    modelling.fit_ridge,
    modelling.fit_lasso,
    modelling.fit_elastic_net,
    modelling.fit_sgd,
    modelling.sgd_loss_history,
    modelling.solver_cross_check,
    modelling.grid_search_sgd,
    modelling.predict_totals,
    modelling.score_raw_trips,
    streams.stream_score_pickups,
    modelling.regression_metrics,
    modelling.error_by_segment,
    streams.stream_daily_error,
    streams.stream_ridge_refresh,
    modelling.grid_search_holdout,
    modelling.grid_search_cv,
    modelling.model_leaderboard,
    modelling.top_coefficients,
    modelling.coefficient_sparsity,
    modelling.refit_train_valid,
    modelling.evaluate_test,
    modelling.monthly_backtest,
    modelling.fare_regression,
    modelling.deploy_fare_model,
)


@pytest.fixture(scope="module")
def table_of(spark, snapshot_dir):
    with side_by_side(spark, snapshot_dir, PLANS) as futures:
        yield lambda plan: futures[plan].result()


@pytest.fixture
def rows_of(table_of):
    return lambda plan: [Row(**record) for record in table_of(plan).to_pylist()]


@pytest.fixture
def study(snapshot_dir):
    return brute_force.study_of(snapshot_dir)


def coefficients(rows, study):
    coef_by_feature = {row.feature: row.coef for row in rows}
    assert len(rows) == len(coef_by_feature) == len(study.encoder.names) + 1
    return np.array(
        [coef_by_feature[name] for name in (*study.encoder.names, "intercept")]
    )


def candidate_from_row(row):
    return Candidate(row.family, row.alpha, row.l1_ratio)


def compute_fold_errors(study, candidate):
    return [
        study.scores(
            study.fit(candidate, f"{TRAIN} and not {fold}"), f"{TRAIN} and {fold}"
        )[0]
        for fold in FOLD_PREDICATES
    ]


def select_best_candidate(study, family, method):
    def compute_rmse(candidate):
        if method == "cv":
            return np.mean(compute_fold_errors(study, candidate))
        return study.scores(study.fit(candidate), VALID)[0]

    return min(
        (candidate for candidate in EXACT_GRID if candidate.family == family),
        key=compute_rmse,
    )


def test_design_matrix(table_of, snapshot_dir, study):
    result = table_of(preprocessing.design_matrix)
    pdf = result.to_pandas()
    np.testing.assert_allclose(
        np.stack(pdf.features), study.encoder(pdf), rtol=1e-9, atol=1e-9
    )
    assert_same_rows(
        result.drop_columns("features"), run_sql(snapshot_dir, MODEL_SPLITS)
    )


def test_ridge(rows_of, study):
    coefs = coefficients(rows_of(modelling.fit_ridge), study)
    assert coefs == approx(study.fit(RIDGE), abs=1e-8)
    assert coefs[study.encoder.names.index("year")] == 0


@pytest.mark.parametrize(
    "plan, candidate",
    [(modelling.fit_lasso, LASSO), (modelling.fit_elastic_net, ELASTIC_NET)],
)
def test_sparse_models_minimize_objective(rows_of, study, plan, candidate):
    rows = rows_of(plan)
    coefs, (x, y) = coefficients(rows, study), study.part(TRAIN)
    assert rows[0].objective == approx(
        brute_force.objective(x, y, coefs, candidate), rel=1e-10
    )
    assert rows[0].objective == approx(
        brute_force.objective(x, y, study.fit(candidate), candidate), rel=1e-10
    )
    neg_gradient = x.T @ (y - brute_force.predict(x, coefs)) / len(y)
    assert not coefs[:-1][
        np.abs(neg_gradient) < 0.99 * candidate.penalties(len(y))[0]
    ].any()
    if candidate is ELASTIC_NET:
        assert coefs == approx(study.fit(candidate), abs=1e-8)


def test_sgd_approximates_ridge(rows_of, study):
    rows = rows_of(modelling.fit_sgd)
    assert rows[0].train_r2 == approx(study.scores(coefficients(rows, study), TRAIN)[2])
    assert rows[0].train_r2 > 0.95 * study.scores(study.fit(RIDGE), TRAIN)[2]

    history = rows_of(modelling.sgd_loss_history)
    assert [epoch.epoch for epoch in history] == list(range(1, rows[0].epochs + 1))
    best_mse, stale_epochs = np.inf, 0
    for epoch in history:
        assert stale_epochs < 20
        improved = epoch.holdout_mse < best_mse - 1e-4
        best_mse, stale_epochs = (
            (epoch.holdout_mse, 0) if improved else (best_mse, stale_epochs + 1)
        )
        assert (epoch.improved, epoch.stale_epochs) == (improved, stale_epochs)
    assert stale_epochs == 20 or len(history) == 500


def test_both_solvers_minimize_objective(rows_of, study):
    rows = rows_of(modelling.solver_cross_check)
    for row, candidate in zip(rows, (RIDGE, LASSO, ELASTIC_NET), strict=True):
        min_objective = brute_force.objective(
            *study.part(TRAIN), study.fit(candidate), candidate
        )
        rmse = study.scores(study.fit(candidate), VALID)[0]
        assert row.family == candidate.family
        assert row[1:5] == approx((min_objective, min_objective, rmse, rmse), rel=1e-6)
        assert row.prediction_gap < 1e-4


def test_mllib_scores_match_farelane_and_brute_force(spark, odd_dir):
    rows = {
        (row.family, row.solver): row
        for row in modelling.mllib_model_scores(spark, odd_dir).collect()
    }
    for family, tolerance in (
        ("sgd", 0.1),
        ("ridge", 1e-6),
        ("lasso", 1e-6),
        ("elastic_net", 1e-6),
    ):
        assert rows[family, "farelane"].rmse == approx(
            rows[family, "mllib"].rmse, rel=tolerance
        )
    methods = [
        "gradient_descent",
        "l-bfgs",
        "normal",
        "normal",
        "active_set",
        "normal",
        "active_set",
        "normal",
    ]
    assert [row.method for row in rows.values()] == methods

    study = brute_force.study_of(odd_dir)
    candidates = {
        candidate.family: candidate for candidate in (RIDGE, LASSO, ELASTIC_NET)
    }
    candidates["sgd"] = Candidate("elastic_net", SGD.alpha, l1_ratio=0)
    for row in rows.values():
        optimal_coefs = study.fit(candidates[row.family])
        tolerance = {"gradient_descent": 0.25, "l-bfgs": 0.01}
        assert row.n == len(study.part(VALID)[1])
        assert row[4:7] == approx(
            study.scores(optimal_coefs, VALID), rel=tolerance.get(row.method, 1e-5)
        )
        assert row.n_coef == np.count_nonzero(np.abs(optimal_coefs[:-1]) > 1e-10)


def test_sgd_grid_search(rows_of, study):
    rows = rows_of(modelling.grid_search_sgd)
    assert [(row.learning_rate, row.alpha) for row in rows] == list(
        product((0.001, 0.01), (0.0001, 0.001, 0.01))
    )
    for row in rows:
        max_rates = 1 / 17 / np.square(study.part(TRAIN)[0]).max(axis=0).clip(min=1)
        capped_rates = [
            pair
            for pair in zip(study.encoder.names, max_rates, strict=True)
            if pair[1] < row.learning_rate
        ]
        assert row.lowest_rate == approx(min(*max_rates, row.learning_rate))
        assert row.slowed_features == ", ".join(
            f"{name} at {rate:.3g}" for name, rate in capped_rates
        )
    (best_holdout,), (best_cv,) = (
        [row for row in rows if row[flag]] for flag in ("is_best_holdout", "is_best_cv")
    )
    assert (
        best_holdout.rmse
        == min(row.rmse for row in rows)
        < 1.1 * study.scores(study.fit(RIDGE), VALID)[0]
    )
    assert (
        best_cv.mean_rmse
        == min(row.mean_rmse for row in rows)
        < 1.1 * np.mean(compute_fold_errors(study, RIDGE))
    )


@pytest.mark.parametrize(
    "plan, unchanged",
    [
        (modelling.predict_totals, MODEL_SPLITS),
        (modelling.score_raw_trips, IMPUTED_FEATURES),
        (streams.stream_score_pickups, IMPUTED_FEATURES),
    ],
    ids=["splits", "raw trips", "stream"],
)
def test_predictions(table_of, snapshot_dir, study, plan, unchanged):
    result = table_of(plan)
    pdf = result.to_pandas()
    expected = brute_force.predict(study.encoder(pdf), study.fit(RIDGE))
    np.testing.assert_allclose(pdf.predicted_total, expected, rtol=1e-8, atol=1e-8)
    assert_same_rows(
        result.drop_columns("predicted_total"), run_sql(snapshot_dir, unchanged)
    )


def test_metrics_per_split(rows_of, study):
    rows = rows_of(modelling.regression_metrics)
    assert {
        row.split: row.n for row in rows
    } == study.rows.split.value_counts().to_dict()
    for row in rows:
        assert row[2:] == approx(
            study.scores(study.fit(RIDGE), f"split == '{row.split}'")
        )


def compute_errors_by_group(pdf, study, keys):
    predicted = brute_force.predict(study.encoder(pdf), study.fit(RIDGE))
    return {
        key: approx(
            (
                len(group),
                np.sqrt((group.e**2).mean()),
                group.e.abs().mean(),
                group.total_amount.mean(),
                group.p.mean(),
            )
        )
        for key, group in pdf.assign(
            p=predicted, e=predicted - pdf.total_amount
        ).groupby(keys)
    }


def test_error_by_segment(rows_of, study):
    eval_pdf = study.rows.query(f"not {TRAIN}")
    expected = {
        (split, dimension, str(segment)): errors
        for dimension in (
            "service_type",
            "rate_code_desc",
            "pu_borough",
            "pickup_hour",
            "month",
        )
        for (split, segment), errors in compute_errors_by_group(
            eval_pdf, study, ["split", dimension]
        ).items()
    }
    assert {row[:3]: row[3:] for row in rows_of(modelling.error_by_segment)} == expected


def test_streaming_daily_error(rows_of, snapshot_dir, study):
    pdf = run_sql(snapshot_dir, ELIGIBLE_TRIPS).to_pandas().query(f"not {TRAIN}")
    expected = compute_errors_by_group(
        pdf.assign(day=pdf.pickup_datetime.dt.date), study, ["service_type", "day"]
    )
    assert {row[:2]: row[2:] for row in rows_of(streams.stream_daily_error)} == expected


def test_streaming_ridge_matches_batch_fit_on_all_rows(rows_of, study):
    rows = rows_of(streams.stream_ridge_refresh)
    assert coefficients(rows, study) == approx(study.fit(RIDGE, "year > 0"), abs=1e-8)
    assert {row.n for row in rows} == {len(study.rows)}


def test_holdout_grid_search(rows_of, study):
    rows = rows_of(modelling.grid_search_holdout)
    assert [(row.candidate, candidate_from_row(row)) for row in rows] == list(
        enumerate(EXACT_GRID, 1)
    )
    for row in rows:
        assert (row.rmse, row.mae, row.r2) == approx(
            study.scores(study.fit(candidate_from_row(row)), VALID)
        )
        assert row.is_best == (
            candidate_from_row(row)
            == select_best_candidate(study, row.family, "holdout")
        )


def test_cross_validated_grid_search(rows_of, study):
    rows = rows_of(modelling.grid_search_cv)
    assert [(row.candidate, candidate_from_row(row)) for row in rows] == list(
        enumerate(EXACT_GRID, 1)
    )
    for row in rows:
        errors = compute_fold_errors(study, candidate_from_row(row))
        assert (
            row.fold1_rmse,
            row.fold2_rmse,
            row.fold3_rmse,
            row.mean_rmse,
        ) == approx((*errors, np.mean(errors)))
        assert row.is_best == (
            candidate_from_row(row) == select_best_candidate(study, row.family, "cv")
        )


def test_leaderboard(rows_of, study):
    rows = rows_of(modelling.model_leaderboard)
    assert [
        row.rank for row in sorted(rows, key=lambda row: (row.rmse, row.model))
    ] == list(range(1, 10))
    assert [row.rank for row in rows if row.is_selected] == [1]
    for row in rows:
        if row.family == "baseline":
            assert (row.rmse, row.mae, row.r2, row.n_coef) == approx(
                (*study.scores(study.baseline(), VALID), 0)
            )
        elif row.family == "sgd":
            assert row.r2 > 0.9 * study.scores(study.fit(RIDGE), VALID)[2]
        else:
            assert candidate_from_row(row) == select_best_candidate(
                study, row.family, row.model.rpartition("_")[2]
            )
            assert (row.rmse, row.mae, row.r2) == approx(
                study.scores(study.fit(candidate_from_row(row)), VALID)
            )


def test_top_coefficients_and_sparsity(rows_of, study):
    top_rows = rows_of(modelling.top_coefficients)
    sparsity_rows = rows_of(modelling.coefficient_sparsity)
    assert {row.model for row in sparsity_rows} == {
        "ridge_holdout",
        "ridge_cv",
        "lasso_holdout",
        "lasso_cv",
    }
    for stats in sparsity_rows:
        candidate = select_best_candidate(study, *stats.model.split("_"))
        weights, (x, y) = study.fit(candidate)[:-1], study.part(TRAIN)
        model_rows = [row for row in top_rows if row.model == stats.model]
        assert [(row.rank, row.alpha) for row in model_rows] == [
            (rank, candidate.alpha) for rank in range(1, 21)
        ]
        assert (stats.n_features, stats.sparsity_pct) == approx(
            (len(weights), 100 * stats.n_zero / len(weights))
        )
        if candidate.family == "ridge":
            assert [row.coef for row in model_rows] == approx(
                [weights[study.encoder.names.index(row.feature)] for row in model_rows]
            )
            assert [abs(row.coef) for row in model_rows] == approx(
                sorted(np.abs(weights), reverse=True)[:20]
            )
            assert stats.n_zero == (np.abs(weights) < 1e-10).sum()
        else:
            abs_gradient = np.abs(
                x.T @ (y - brute_force.predict(x, study.fit(candidate)))
            ) / len(y)
            assert (
                (abs_gradient < 0.99 * candidate.alpha).sum()
                <= stats.n_zero
                < stats.n_features
            )


def test_refit_and_test_scores(rows_of, study):
    refits = rows_of(modelling.refit_train_valid)
    test_scores = rows_of(modelling.evaluate_test)
    assert len(test_scores) == 6
    for row in test_scores:
        candidate, (x, y) = select_best_candidate(study, row.family, "cv"), study.part(
            BOTH
        )
        family_rows = [refit for refit in refits if refit.family == row.family]
        coefs = coefficients(family_rows, study)
        assert (candidate_from_row(family_rows[0]), family_rows[0].n) == (
            candidate,
            len(y),
        )
        min_objective = brute_force.objective(
            x, y, study.fit(candidate, BOTH), candidate
        )
        assert brute_force.objective(x, y, coefs, candidate) == approx(
            min_objective, rel=1e-10
        )
        rmse, mae, r2 = study.scores(coefs, TEST)
        baseline_rmse, baseline_mae, _ = study.scores(
            study.baseline(), f"split == '{row.baseline_split}'"
        )
        gains = (100 * (1 - rmse / baseline_rmse), 100 * (1 - mae / baseline_mae))
        assert row[2:] == approx(
            (
                len(study.part(TEST)[1]),
                rmse,
                mae,
                r2,
                baseline_rmse,
                baseline_mae,
                *gains,
            )
        )


def test_monthly_backtest(rows_of, study):
    rows = rows_of(modelling.monthly_backtest)
    assert [row[:2] for row in rows] == sorted(
        study.rows.query(f"not {TRAIN}").groupby(["year", "month"]).groups
    )
    for row in rows:
        train_filter, eval_filter = (
            f"year * 12 + month {op} {row.year * 12 + row.month}" for op in ("<", "==")
        )
        retrained = study.scores(study.fit(RIDGE, train_filter), eval_filter)
        static = study.scores(study.fit(RIDGE), eval_filter)
        assert row[2:] == approx(
            (
                len(study.part(train_filter)[1]),
                len(study.part(eval_filter)[1]),
                *retrained[:2],
                *static[:2],
            )
        )


def test_sample_fit_rmse_is_close_to_full_fit(spark, data_dir):
    study = brute_force.study_of(data_dir)
    full_rmse = study.scores(study.fit(RIDGE), VALID)[0]
    full_result = modelling.fit_on_monthly_sample(spark, data_dir).first()
    assert full_result[1:] == approx(
        (len(study.part(TRAIN)[1]), len(study.part(VALID)[1]), full_rmse, full_rmse)
    )
    sample_result = modelling.fit_on_monthly_sample(
        spark, data_dir, rows_per_month=500
    ).first()
    assert sample_result.fitted_rows <= sample_result.sampled_rows == 12 * 500
    assert sample_result.sample_rmse == approx(full_rmse, rel=0.05)


def test_training_job_end_to_end(rows_of, study):
    (row,) = rows_of(modelling.fare_regression)
    assert (row.n_train, row.n_valid, row.n_test) == tuple(
        len(study.part(split)[1]) for split in (TRAIN, VALID, TEST)
    )
    assert row.valid_rmse <= 1.000001 * min(
        study.scores(study.fit(candidate), VALID)[0] for candidate in EXACT_GRID
    )
    assert (row.baseline_valid_rmse, row.baseline_valid_mae) == approx(
        study.scores(study.baseline(), VALID)[:2]
    )
    assert (row.baseline_test_rmse, row.baseline_test_mae) == approx(
        study.scores(study.baseline(), TEST)[:2]
    )
    assert row.rmse_gain_pct == approx(100 * (1 - row.rmse / row.baseline_valid_rmse))
    assert row.rmse < row.baseline_test_rmse
    if row.family != "sgd":
        assert candidate_from_row(row) == select_best_candidate(study, row.family, "cv")
        assert (row.rmse, row.mae, row.r2) == approx(
            study.scores(study.fit(candidate_from_row(row), BOTH), TEST)
        )


def test_saved_model_scores_delivered_trips(table_of, rows_of, snapshot_dir, study):
    result, (selected_model,) = table_of(modelling.deploy_fare_model), rows_of(
        modelling.fare_regression
    )
    param_columns = ["family", "alpha", "l1_ratio", "learning_rate"]
    input_table = result.drop_columns([*param_columns, "predicted_total"])
    assert_same_rows(input_table, run_sql(snapshot_dir, ELIGIBLE_DELIVERED_TRIPS))
    assert all(
        result[name].unique().to_pylist() == [selected_model[name]]
        for name in param_columns
    )
    pdf = result.to_pandas()
    assert np.isfinite(pdf.predicted_total).all()
    if selected_model.family != "sgd":
        expected = brute_force.predict(
            study.encoder(pdf), study.fit(candidate_from_row(selected_model), BOTH)
        )
        np.testing.assert_allclose(pdf.predicted_total, expected, rtol=1e-6, atol=1e-6)
