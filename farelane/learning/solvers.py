"""Exact ridge, lasso and elastic-net fits from moments. The cost does not depend on the number of rows."""

from __future__ import annotations

import numpy as np

from farelane.learning.models import Candidate, LinearModel
from farelane.learning.moments import Moments

_ROUNDING_TOLERANCE = 1e-12


def solve(moments: Moments, candidate: Candidate) -> LinearModel:
    """Return the model that minimises the candidate's objective on the data summarized by ``moments``.

    Centering eliminates the intercept from the optimization, and constant features get zero weight.
    """
    l1, l2 = candidate.penalties(moments.n)
    non_constant = moments.varying
    covariance = moments.covariance
    means = moments.means
    cov_xx = covariance[np.ix_(non_constant, non_constant)]
    cov_xy = covariance[non_constant, -1]
    weights = np.zeros(len(means) - 2)
    if len(non_constant) and l1:
        weights[non_constant] = _solve_sparse(
            cov_xx + l2 * np.eye(len(non_constant)), cov_xy, l1
        )
    elif len(non_constant):
        weights[non_constant] = _solve_dense(cov_xx, cov_xy, l2)
    return LinearModel.of(weights, means[-1] - means[:-2] @ weights)


def _solve_dense(cov_xx: np.ndarray, cov_xy: np.ndarray, l2: float) -> np.ndarray:
    """Solve for the ridge weights within the column space of the feature covariance matrix.

    Full one-hot blocks are collinear. On very large datasets the penalty that regularizes the null space is smaller
    than the rounding error of the sums, so the null space is excluded; the minimiser has no component in it.
    """
    stddevs = np.sqrt(cov_xx.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(cov_xx / np.outer(stddevs, stddevs))
    basis, _ = np.linalg.qr(
        stddevs[:, None]
        * eigenvectors[:, eigenvalues > _ROUNDING_TOLERANCE * eigenvalues[-1]]
    )
    reduced_hessian = basis.T @ cov_xx @ basis + l2 * np.eye(basis.shape[1])
    return basis @ np.linalg.solve(reduced_hessian, basis.T @ cov_xy)


def _solve_sparse(hessian: np.ndarray, cov_xy: np.ndarray, l1: float) -> np.ndarray:
    """Minimise ``w @ hessian @ w / 2 - cov_xy @ w + l1 * sum(|w|)`` with an active-set method.

    Each iteration adds the feature that most violates the optimality conditions, then solves exactly over the
    active set with signs held fixed (Osborne, Presnell and Turlach, IMA J. Numer. Anal. 20, 2000).
    """
    # A tiny ridge term keeps the system nonsingular when the active features are collinear.
    hessian = hessian + _ROUNDING_TOLERANCE * np.diag(hessian.diagonal())
    tolerance = 1e-9 * max(l1, np.abs(cov_xy).max())
    weights = np.zeros(len(cov_xy))
    for _ in range(100 * len(weights)):
        neg_gradient = np.where(weights == 0, cov_xy - hessian @ weights, 0.0)
        max_abs_gradient = np.abs(neg_gradient).max()
        if max_abs_gradient <= l1 + tolerance:
            return weights
        # Break ties between collinear features by index so rounding error, which varies with partitioning, cannot decide.
        entering_index = np.flatnonzero(
            np.abs(neg_gradient) > max_abs_gradient - tolerance / 2
        )[0]
        signs = np.sign(weights)
        signs[entering_index] = np.sign(neg_gradient[entering_index])
        while True:
            active = np.flatnonzero(signs)
            proposed_weights = np.zeros_like(weights)
            proposed_weights[active] = np.linalg.solve(
                hessian[np.ix_(active, active)], (cov_xy - l1 * signs)[active]
            )
            sign_flips = np.flatnonzero(proposed_weights * signs < 0)
            if not len(sign_flips):
                weights = proposed_weights
                break
            # Step only to the first zero crossing and remove that feature from the active set.
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - proposed_weights[sign_flips]
            )
            weights = weights + step_sizes.min() * (proposed_weights - weights)
            leaving_index = sign_flips[step_sizes.argmin()]
            weights[leaving_index] = signs[leaving_index] = 0.0
    raise ArithmeticError("the active-set search did not converge")
