"""NumPy kernels that process Arrow batches inside Spark tasks.

Each design matrix row is ``[features, 1, target]``. This module is pickled by value, so executors need NumPy and
PyArrow but no installed copy of the library; it must not import the library's other modules.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS_PER_BLOCK = 32
_CELLS_PER_CHUNK = 2**19
_CELLS_PER_BATCH = 2**21


def _slice_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the memory used by each design matrix, regardless of the number of features."""
    max_rows = max(_CELLS_PER_BATCH // (width + 2), 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def to_design_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Expand a batch of compact rows into a dense design matrix.

    ``value_<i>`` holds feature i. Each ``hot_*`` column holds the position of the active one-hot feature, or -1
    for an unseen category.
    """
    matrix = np.zeros((batch.num_rows, width + 2))
    for name in batch.schema.names:
        prefix, _, suffix = name.partition("_")
        if prefix == "value":
            matrix[:, int(suffix)] = batch[name].to_numpy()
        elif prefix == "hot":
            positions = batch[name].to_numpy()
            row_indices = np.flatnonzero(positions >= 0)
            matrix[row_indices, positions[row_indices]] = 1.0
    matrix[:, -2] = 1.0
    matrix[:, -1] = batch["target"].to_numpy()
    return matrix


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Return the upper triangle of the Gram matrix of ``rows``."""
    return np.triu(rows.T @ rows)


def error_sums(rows: np.ndarray, error_vectors: np.ndarray) -> np.ndarray:
    """Return the row count, the target's sum and sum of squares, then per-model absolute and squared error sums."""
    target = rows[:, -1]
    errors = rows @ error_vectors.T
    totals = [len(rows), target.sum(), np.square(target).sum()]
    return np.concatenate(
        [totals, np.abs(errors).sum(axis=0), np.square(errors).sum(axis=0)]
    )


def sum_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    width: int,
    summarize: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Sum ``summarize`` over each group's design matrix rows within a partition and yield the non-zero cells."""
    sums: dict[tuple, np.ndarray] = {}
    for batch in _slice_batches(batches, width):
        rows = to_design_matrix(batch, width)
        indexed_keys = pa.table(
            {**{key: batch[key] for key in keys}, "row": np.arange(len(rows))}
        )
        groups = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
            [("row", "list")]
        )
        for *key, row_indices in zip(
            *(groups[name] for name in (*keys, "row_list")), strict=True
        ):
            sums[tuple(key)] = sums.get(tuple(key), 0) + summarize(
                rows[row_indices.values.to_numpy()]
            )
    for key, total in sums.items():
        cells = np.flatnonzero(total)
        repeated_key = [pa.repeat(value, len(cells)) for value in key]
        yield pa.record_batch(
            [*repeated_key, cells, total.ravel()[cells]], names=[*keys, "cell", "total"]
        )


def sgd_update_matrix(rows: np.ndarray, rates: np.ndarray, alpha: float) -> np.ndarray:
    """Return the matrix that applies one SGD step per row, in row order, to ``[weights, intercept, -1]``.

    A gradient step on squared error is linear in that vector, so a sequence of steps is a matrix product.
    ``rates`` holds the learning rate of each weight, followed by that of the intercept.
    """
    size = rows.shape[1]
    step_sizes = np.append(rates, 0.0)
    decay = np.append(1 - rates[:-1] * alpha, (1.0, 1.0))
    chunk_rows = _STEPS_PER_BLOCK * max(1, _CELLS_PER_CHUNK // size**2)
    full_blocks_end = len(rows) - len(rows) % _STEPS_PER_BLOCK
    result = np.eye(size)
    for chunk in np.split(
        rows, [*range(chunk_rows, full_blocks_end, chunk_rows), full_blocks_end]
    ):
        if len(chunk):
            blocks = chunk.reshape(-1, min(len(chunk), _STEPS_PER_BLOCK), size)
            result = _apply_block_updates(result, blocks, step_sizes, decay)
    return result


def _apply_block_updates(
    start: np.ndarray, blocks: np.ndarray, step_sizes: np.ndarray, decay: np.ndarray
) -> np.ndarray:
    """Apply each block's SGD steps to the update matrix ``start``. A block's update is diagonal plus low-rank."""
    _, block_length, size = blocks.shape
    decay_powers = decay ** np.arange(block_length + 1)[:, None]
    step_vectors = blocks * (step_sizes / decay_powers[1:])
    # errors[b, t] @ state is the prediction error for row t of block b after the preceding rows' updates.
    errors = blocks * decay_powers[:-1]
    coupling = errors @ step_vectors.transpose(0, 2, 1)
    for row in range(1, block_length):
        errors[:, row : row + 1] -= coupling[:, row : row + 1, :row] @ errors[:, :row]
    left_factors = (step_vectors * -decay_powers[-1]).transpose(0, 2, 1)
    if len(blocks) == 1:
        return decay_powers[-1, :, None] * start + left_factors[0] @ (errors[0] @ start)
    updates = left_factors @ errors
    updates[:, np.arange(size), np.arange(size)] += decay_powers[-1]
    return _compose_updates(updates) @ start


def _compose_updates(updates: np.ndarray) -> np.ndarray:
    """Multiply update matrices pairwise into a single matrix that applies them in order."""
    while len(updates) > 1:
        n_paired = len(updates) // 2 * 2
        updates = np.concatenate(
            [updates[1:n_paired:2] @ updates[:n_paired:2], updates[n_paired:]]
        )
    return updates[0]


def followed_by(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Merge the summaries of two consecutive row ranges.

    For each run, a summary stacks the Gram matrix of its training rows, the Gram matrix of its holdout rows, and
    one SGD update matrix per candidate.
    """
    return np.concatenate(
        [earlier[:, :2] + later[:, :2], later[:, 2:] @ earlier[:, 2:]], axis=1
    )


def summarize_shard(
    batches: Iterable[pa.RecordBatch],
    width: int,
    rates_and_alphas: Sequence[tuple[np.ndarray, float]],
    runs: int,
    shard_starts: Sequence[int],
    holdout_share: Fraction,
) -> Iterator[pa.RecordBatch]:
    """Yield the summary of one shard of shuffled rows. Column ``run_<i>`` flags the rows included in run i."""
    summary, row_offset = None, 0
    for batch in _slice_batches(batches, width):
        shard = batch["shard"][0].as_py()
        rows = to_design_matrix(batch, width)
        row_numbers = shard_starts[shard] + row_offset + np.arange(1, len(rows) + 1)
        is_holdout = (
            row_numbers * holdout_share.numerator % holdout_share.denominator
            < holdout_share.numerator
        )
        row_offset += len(rows)
        run_summaries = []
        for run in range(runs):
            in_run = batch[f"run_{run}"].to_numpy(zero_copy_only=False)
            train_rows, holdout_rows = (
                rows[in_run & ~is_holdout],
                rows[in_run & is_holdout],
            )
            updates = [
                sgd_update_matrix(train_rows, rates, alpha)
                for rates, alpha in rates_and_alphas
            ]
            run_summaries.append(
                [train_rows.T @ train_rows, holdout_rows.T @ holdout_rows, *updates]
            )
        summary = (
            np.array(run_summaries)
            if summary is None
            else followed_by(summary, np.array(run_summaries))
        )
    if summary is not None:
        yield pa.record_batch({"shard": [shard], "summary": [_pack(summary)]})


def merge_shards(key: tuple[pa.Scalar, ...], shards: pa.Table) -> pa.Table:
    """Merge the summaries of consecutive shards into one, using ``key`` as the new shard number."""
    return pa.table(
        {
            "shard": [key[0].as_py()],
            "summary": [_pack(reduce(followed_by, unpack_in_order(shards)))],
        }
    )


def unpack_in_order(shards: pa.Table) -> Iterator[np.ndarray]:
    """Deserialize the summaries in ascending shard order."""
    return (
        np.load(io.BytesIO(summary.as_py()))
        for summary in shards.sort_by("shard")["summary"]
    )


def _pack(summary: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, summary)
    return buffer.getvalue()
