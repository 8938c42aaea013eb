"""Training job: select, refit and evaluate a fare model on the one big table (OBT)."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from farelane import files
from farelane.learning.evaluation import REFIT_SPLITS
from farelane.learning.experiment import Experiment
from farelane.learning.imputation import train_medians
from farelane.learning.models import FULL_GRID, Candidate, LinearModel
from farelane.learning.quoting import FareModel
from farelane.learning.scoring import Metrics, gain_pct
from farelane.learning.selection import Leaderboard
from farelane.learning.sgd import DEFAULT_SETTINGS, SgdSettings
from farelane.runtime import create_local_df
from farelane.sources.split_cache import SplitCache, SplitSettings

log = logging.getLogger(__name__)


def prepare_splits(
    obt_df: DataFrame,
    cache_folder: str,
    settings: SplitSettings | None = None,
    *,
    refresh: bool = False,
) -> DataFrame:
    """Return the deduplicated splits, cached in ``cache_folder``, and log their quality and sizes."""
    cache = SplitCache(obt_df.sparkSession, cache_folder, settings or SplitSettings())
    splits_df = cache.load(obt_df, refresh=refresh)
    for row in cache.report().collect():
        log.info("splits: %s", row.asDict())
    return splits_df


@dataclass(frozen=True)
class TrainingReport:
    """The result of :func:`train_fare_model`."""

    experiment: Experiment
    leaderboard: Leaderboard
    model: LinearModel
    test: Metrics
    baseline_test: Metrics

    def summary(self) -> DataFrame:
        """Return one row with the selected model, split sizes, test metrics and gain over the validation baseline."""
        leaderboard = self.leaderboard
        baseline = self.leaderboard.baseline
        model_config = (leaderboard.selected, *astuple(leaderboard.candidate_to_refit))
        split_sizes = (self.experiment.moments("train").n, baseline.n, self.test.n)
        metrics = (
            leaderboard.models[leaderboard.selected].holdout.rmse,
            self.test.rmse,
            self.test.mae,
            self.test.r2,
        )
        baseline_metrics = (
            baseline.rmse,
            baseline.mae,
            self.baseline_test.rmse,
            self.baseline_test.mae,
        )
        gains = (
            gain_pct(baseline.rmse, self.test.rmse),
            gain_pct(baseline.mae, self.test.mae),
        )
        return create_local_df(
            self.experiment.spark,
            [(*model_config, *split_sizes, *metrics, *baseline_metrics, *gains)],
            "model string, family string, alpha double, l1_ratio double, learning_rate double,"
            " n_train bigint, n_valid bigint, n_test bigint, valid_rmse double, rmse double, mae double, r2 double,"
            " baseline_valid_rmse double, baseline_valid_mae double, baseline_test_rmse double,"
            " baseline_test_mae double, rmse_gain_pct double, mae_gain_pct double",
        )

    def fare_model(self) -> FareModel:
        """Bundle the refitted model with its preprocessing, for saving and for inference on raw trips."""
        medians = train_medians(self.experiment.rows("train"))
        return FareModel(
            medians,
            self.experiment.space,
            self.model,
            self.leaderboard.candidate_to_refit,
        )


def train_fare_model(
    obt_df: DataFrame,
    cache_folder: str,
    settings: SplitSettings | None = None,
    *,
    candidates: Sequence[Candidate] = FULL_GRID,
    sgd_settings: SgdSettings = DEFAULT_SETTINGS,
    rank: int = 1,
    refresh: bool = False,
    model_path: str | None = None,
) -> TrainingReport:
    """Tune the candidates with holdout validation and cross-validation, then refit and evaluate the best family.

    The refit uses both the train and validation splits. The test split is used only for the final evaluation.
    ``rank`` selects the leaderboard position to refit, such as 2 for the second best. If ``model_path`` is set,
    the refitted model is saved to that new file with its preprocessing and hyperparameters.
    """
    if model_path and files.exists(obt_df.sparkSession, model_path):
        raise FileExistsError(model_path)
    experiment = Experiment(
        prepare_splits(obt_df, cache_folder, settings, refresh=refresh), sgd_settings
    )
    leaderboard = Leaderboard.of(experiment, candidates, rank)
    for row in leaderboard.table(experiment.spark).collect():
        log.info("leaderboard: %s", row.asDict())
    model = experiment.fit(leaderboard.candidate_to_refit, REFIT_SPLITS)
    test_metrics, baseline_test_metrics = experiment.score(
        [model, experiment.baseline()], "test"
    )["test"]
    report = TrainingReport(
        experiment, leaderboard, model, test_metrics, baseline_test_metrics
    )
    if model_path:
        report.fare_model().save(experiment.spark, model_path)
    return report
