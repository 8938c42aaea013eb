"""Per-row stochastic gradient descent with early stopping, computed from a single pass over the data.

A gradient step on squared error is an affine function of the weights. Each task can therefore reduce its shard of
the shuffled rows to one matrix without knowing its initial weights, and the product of those matrices is exactly
equivalent to sequential SGD (Maleki, Musuvathi and Mytkowicz, "Parallel Stochastic Gradient Descent with Sound
Combiners", 2017). The shards are merged into a few segments; every epoch applies them in a new random order and
computes its losses from the moments of the data. Hundreds of epochs, for all candidates and folds, thus cost one
shuffle and one scan.

The squared distance of a very long trip would make plain SGD diverge, so the learning rate is capped per feature
to keep any step from overshooting its row's target (see ``SgdSettings.step_limit``). Unlike clipping the gradients
of outlier rows, this preserves every row's full weight in the objective.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from farelane.functions.sql import with_columns
from farelane.learning import kernels
from farelane.learning.features import FeatureSpace, NoTrainingRows
from farelane.learning.models import Candidate, LinearModel
from farelane.learning.moments import Moments
from farelane.schemas import MODEL_COLUMNS

SEGMENTS = 8
MERGE_FAN_IN = 32

# Approximate memory budgets. Very wide feature spaces get fewer fits per pass and a lower merge fan-in.
SUMMARY_BYTES = 2**24
MERGE_BYTES = 2**27


@dataclass(frozen=True)
class SgdSettings:
    """Early stopping and step size settings for SGD.

    A random ``holdout_share`` of the rows, rounded down, is held out for early stopping; 0 disables it. Each
    feature's learning rate is capped so that no step corrects more than ``step_limit`` times its row's residual.
    SGD cannot diverge with a limit of up to 2, and ``math.inf`` applies the candidate's rate to every feature.
    """

    max_epochs: int = 500
    patience: int = 20
    tolerance: float = 1e-4
    holdout_share: float = 0.1
    seed: int = 42
    step_limit: float = 1.0
    rows_per_shard: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.holdout_share < 1:
            raise ValueError("holdout_share must be at least 0 and below 1")
        if (
            min(self.max_epochs, self.patience, self.step_limit, self.rows_per_shard)
            <= 0
        ):
            raise ValueError(
                "max_epochs, patience, step_limit and rows_per_shard must be positive"
            )


DEFAULT_SETTINGS = SgdSettings()


class Epoch(NamedTuple):
    """The losses after an epoch. The last three fields are ``None`` when the holdout set is empty."""

    number: int
    train_mse: float
    holdout_mse: float | None = None
    improved: bool | None = None
    stale_epochs: int | None = None


class SgdFit(NamedTuple):
    """A fitted model, its loss history, the moments of all input rows, and the per-coefficient learning rates."""

    model: LinearModel
    history: list[Epoch]
    moments: Moments
    rates: np.ndarray


def fit_sgd(
    rows: DataFrame,
    space: FeatureSpace,
    candidate: Candidate,
    settings: SgdSettings = DEFAULT_SETTINGS,
) -> SgdFit:
    """Fit one candidate on all of ``rows``."""
    return fit_sgd_runs(rows, space, [candidate], ["true"], settings)[0][candidate]


def fit_sgd_runs(
    rows: DataFrame,
    space: FeatureSpace,
    candidates: Sequence[Candidate],
    runs: Sequence[str],
    settings: SgdSettings = DEFAULT_SETTINGS,
) -> list[dict[Candidate, SgdFit]]:
    """Fit every candidate once per run. Each run is a SQL predicate on ``rows``; an empty run produces no fits.

    The input should be deduplicated: rows are shuffled by content hash, so duplicates would stay adjacent.
    """
    n_rows, feature_maxima = space.peaks(rows)
    if not n_rows:
        raise NoTrainingRows("there are no rows to fit on")
    max_rates = (
        settings.step_limit
        / (space.entries_per_row + 1)
        / np.append(feature_maxima, 1.0) ** 2
    )
    max_matrices = SUMMARY_BYTES // _matrix_bytes(space)
    fits_per_pass = max(max_matrices - 2, 1)
    runs_per_pass = max(max_matrices // (2 + len(candidates)), 1)
    results = [{} for _ in runs]
    for run_offset, fit_offset in product(
        range(0, len(runs), runs_per_pass), range(0, len(candidates), fits_per_pass)
    ):
        rates = {
            c: np.minimum(c.learning_rate, max_rates)
            for c in candidates[fit_offset:][:fits_per_pass]
        }
        segments = _summarize_segments(
            rows, n_rows, space, rates, runs[run_offset:][:runs_per_pass], settings
        )
        for fits, run_segments in zip(
            results[run_offset:], segments.swapaxes(0, 1), strict=False
        ):
            train, holdout = (
                Moments(run_segments[:, index].sum(axis=0)) for index in (0, 1)
            )
            for index, candidate in enumerate(rates if train.n else (), 2):
                model, history = _descend(
                    run_segments[:, index], train, holdout, settings
                )
                fits[candidate] = SgdFit(
                    model, history, Moments.total([train, holdout]), rates[candidate]
                )
    return results


def _matrix_bytes(space: FeatureSpace) -> int:
    return 8 * (space.width + 2) ** 2


def _summarize_segments(
    rows: DataFrame,
    n_rows: int,
    space: FeatureSpace,
    rates: Mapping[Candidate, np.ndarray],
    runs: Sequence[str],
    settings: SgdSettings,
) -> np.ndarray:
    """Shuffle the rows and summarize them in at most ``SEGMENTS`` contiguous segments (see ``kernels.followed_by``)."""
    n_shards = SEGMENTS * math.ceil(n_rows / (SEGMENTS * settings.rows_per_shard))
    # Rows are ordered by content hash and each shard is a hash range, so the result is independent of partitioning.
    sort_key = (
        f"shiftrightunsigned(xxhash64({settings.seed}L, {', '.join(MODEL_COLUMNS)}), 1)"
    )
    run_flags = {f"run_{index}": predicate for index, predicate in enumerate(runs)}
    rows = with_columns(
        rows,
        position=sort_key,
        shard=f"shiftright(shiftright({sort_key}, 32) * {n_shards}, 31)",
        **run_flags,
    )
    shard_sizes = dict(rows.groupBy("shard").count().collect())

    summarize_shard = partial(
        kernels.summarize_shard,
        width=space.width,
        rates_and_alphas=[
            (coef_rates, candidate.alpha) for candidate, coef_rates in rates.items()
        ],
        runs=len(runs),
        shard_starts=list(
            accumulate(
                (shard_sizes.get(shard, 0) for shard in range(n_shards)), initial=0
            )
        ),
        holdout_share=Fraction(settings.holdout_share).limit_denominator(10_000),
    )
    schema = "shard bigint, summary binary"
    summaries = (
        space.compact(rows, ["CAST(shard AS INT) AS shard", "position", *run_flags])
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("position")
        .mapInArrow(summarize_shard, schema)
    )
    fan_in = min(
        MERGE_FAN_IN,
        max(MERGE_BYTES // (len(runs) * (2 + len(rates)) * _matrix_bytes(space)), 2),
    )
    while n_shards > SEGMENTS:
        shards_per_segment = n_shards // SEGMENTS
        merged_per_segment = math.ceil(shards_per_segment / fan_in)
        merge_key = f"shard DIV {shards_per_segment} * {merged_per_segment} + shard % {shards_per_segment} DIV {fan_in}"
        summaries = (
            with_columns(summaries, merged=merge_key)
            .groupBy("merged")
            .applyInArrow(kernels.merge_shards, schema)
        )
        n_shards = SEGMENTS * merged_per_segment
    return np.array(list(kernels.unpack_in_order(summaries.toArrow())))


def _descend(
    segment_transforms: np.ndarray,
    train: Moments,
    holdout: Moments,
    settings: SgdSettings,
) -> tuple[LinearModel, list[Epoch]]:
    """Run SGD epochs from zero-initialized weights, restoring the best weights if training stops early."""
    rng = np.random.default_rng(settings.seed)
    model = LinearModel(np.zeros(len(train.matrix) - 2), 0.0)
    best_model = model
    best_loss = math.inf
    best_epoch = 0
    history = []
    for epoch in range(1, settings.max_epochs + 1):
        state = model.error_vector
        for segment in rng.permutation(len(segment_transforms)):
            state = segment_transforms[segment] @ state
        model = LinearModel(state[:-2], float(state[-2]))
        if not holdout.n:
            history.append(Epoch(epoch, train.mean_squared_error(model)))
            continue
        loss = holdout.mean_squared_error(model)
        if loss < best_loss - settings.tolerance:
            best_model = model
            best_loss = loss
            best_epoch = epoch
        history.append(
            Epoch(
                epoch,
                train.mean_squared_error(model),
                loss,
                epoch == best_epoch,
                epoch - best_epoch,
            )
        )
        if epoch - best_epoch >= settings.patience:
            model = best_model
            break
    return LinearModel.of(model.weights, model.intercept), history
