"""Fixed-size uniform sampling per period, deterministic regardless of row order or partitioning.

Each row gets a sample key from a seeded hash of its content and its index among its duplicates, and the rows with
the smallest keys in each period are selected (bottom-k sampling). To avoid a full sort, only keys below a threshold
estimated from the period's row count are ranked. The first scan materializes a count per 128-bit fingerprint, from
which the sample is drawn; the second retrieves the sampled rows and all rows of periods within the sample size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from farelane.functions.sql import with_columns, literal, matches_any, aliased_columns
from farelane.operators.joins import join_lookup
from farelane.runtime import materialize

# Sample key generation is split across tasks for rows with more copies than this.
COPIES_PER_TASK = 100_000

# Initial oversampling margin for the candidates to rank, in standard deviations.
SLACK = 6

# Fingerprints are fixed-width and do not compress, so their stored size is close to their size in memory.
_SAMPLE_BROADCAST_BYTES = 64 * 2**20
_FINGERPRINT_COLUMNS = ["_hash_a", "_hash_b"]


def sample_periods(
    rows: DataFrame, period_columns: Sequence[str], size: int, seed: int = 42
) -> DataFrame:
    """Sample exactly ``size`` rows per period without replacement, or all rows if the period has fewer.

    ``period_columns`` must be non-null calendar columns, such as year and month.
    """
    if size < 1:
        raise ValueError(f"size must be positive, not {size}")
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in rows.columns)
    hashed_df = with_columns(
        rows,
        _hash_a=f"xxhash64({seed}L, {hash_args})",
        _hash_b=f"xxhash64({hash_args}, {seed}L)",
    )
    counts_df = materialize(
        hashed_df.groupBy(*period_columns, *_FINGERPRINT_COLUMNS).agg(
            *aliased_columns(_copies="count(*)")
        ),
        "fingerprints",
    )
    period_sizes = counts_df.groupBy(*period_columns).sum("_copies").collect()
    large_periods = {tuple(key): count for *key, count in period_sizes if count > size}
    if not large_periods:
        return rows

    is_large = matches_any(period_columns, large_periods)
    sample_counts_df = _count_sampled_copies(
        _assign_sample_keys(counts_df.filter(is_large), max(large_periods.values())),
        period_columns,
        large_periods,
        size,
    )
    joined_df = join_lookup(
        hashed_df,
        sample_counts_df,
        _FINGERPRINT_COLUMNS,
        broadcast_bytes=_SAMPLE_BROADCAST_BYTES,
    )
    sampled_groups = joined_df.filter(
        f"_drawn IS NOT NULL OR NOT ({is_large})"
    ).groupBy(*rows.columns, "_drawn")
    return sampled_groups.agg(
        *aliased_columns(_copy="explode(sequence(1, coalesce(_drawn, count(*))))")
    ).select(*rows.columns)


def _assign_sample_keys(counts_df: DataFrame, max_copies: int) -> DataFrame:
    """Explode fingerprint counts to one row per copy, with a sample key ``_ticket`` that is uniform on [0, 1)."""
    ranges_df = with_columns(
        counts_df.filter(f"_copies <= {COPIES_PER_TASK}"), _first="1L"
    )
    if max_copies > COPIES_PER_TASK:
        skewed_df = counts_df.filter(f"_copies > {COPIES_PER_TASK}")
        skewed_df = with_columns(
            skewed_df, _first=f"explode(sequence(1L, _copies, {COPIES_PER_TASK}L))"
        )
        ranges_df = ranges_df.union(
            skewed_df.repartition(
                counts_df.sparkSession.sparkContext.defaultParallelism,
                "_hash_a",
                "_first",
            )
        )
    copies_df = with_columns(
        ranges_df,
        _copy=f"explode(sequence(_first, least(_first + {COPIES_PER_TASK - 1}, _copies)))",
    )
    return with_columns(
        copies_df,
        _ticket="shiftrightunsigned(xxhash64(_hash_a, _hash_b, _copy), 11) / pow(2, 53)",
    )


def _count_sampled_copies(
    sample_keys_df: DataFrame,
    period_columns: Sequence[str],
    period_sizes: Mapping[tuple, int],
    size: int,
) -> DataFrame:
    """Count the copies of each fingerprint among the ``size`` smallest sample keys of its period."""
    cases = " ".join(
        f"WHEN {matches_any(period_columns, [key])} THEN {count}L"
        for key, count in period_sizes.items()
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(period_columns)} ORDER BY _ticket, _hash_a, _hash_b)"
    expected_candidates = size + SLACK * (math.sqrt(size) + 3)
    while True:
        candidates_df = sample_keys_df.filter(
            f"_ticket < {literal(expected_candidates)} / CASE {cases} END"
        )
        sampled_df = with_columns(candidates_df, _place=rank_expr).filter(
            f"_place <= {size}"
        )
        sample_counts_df = materialize(
            sampled_df.groupBy(*period_columns, *_FINGERPRINT_COLUMNS)
            .agg(*aliased_columns(_drawn="count(*)"))
            .drop(*period_columns),
            "draw",
        )
        if sample_counts_df.selectExpr("sum(_drawn)").collect()[0][0] == size * len(
            period_sizes
        ):
            return sample_counts_df
        expected_candidates *= 2
