"""Lookup joins that avoid data skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.sql import with_columns
from farelane.runtime import estimated_bytes

BROADCAST_THRESHOLD_BYTES = 16 * 2**20
MAX_SALTS = 256


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` with a left or inner equi-join.

    A lookup of at most ``broadcast_bytes`` is broadcast, so ``df`` is not shuffled. A larger one is
    replicated once per salt and both sides are shuffled on join key and salt, which spreads a hot key over many
    tasks. The salt is derived from the input partition ID, so duplicate rows are spread too and the
    partitioning is deterministic across task retries.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    can_broadcast = estimated_bytes(lookup_df) <= broadcast_bytes
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), F.expr(condition), how).drop(
            *key_aliases.values()
        )

    num_salts = min(
        MAX_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    df = with_columns(df, _salt=f"spark_partition_id() % {num_salts}")
    lookup_df = with_columns(
        lookup_df, _lookup_salt=f"explode(sequence(0, {num_salts - 1}))"
    ).hint("merge")
    joined_df = df.join(lookup_df, F.expr(f"{condition} AND _salt = _lookup_salt"), how)
    return joined_df.drop("_salt", "_lookup_salt", *key_aliases.values())
