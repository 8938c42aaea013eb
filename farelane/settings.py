"""Temporary Spark SQL setting overrides, applied to any session for the duration of a pipeline step."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from farelane.runtime import scanned_bytes
from farelane.session import SQL_DEFAULTS

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A hash table of distinct trips needs over ten times their on-disk size in memory.
GROUPED_BYTES_PER_TASK = 16 * 2**20

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_lock = Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def holding(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a setting. If overrides overlap, the original value is restored when the last one exits."""
    key = spark, name
    with _lock:
        previous = spark.conf.get(name, None)
        spark.conf.set(name, str(value))
        _original_values.setdefault(key, previous)
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                if (original := _original_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output file writers, respecting any limit already set on the session.

    By default, Spark sorts each task's rows by partition before writing, which fills memory and spills to disk.
    """
    return holding(
        spark,
        MAX_FILE_WRITERS_SETTING,
        spark.conf.get(
            MAX_FILE_WRITERS_SETTING, SQL_DEFAULTS[MAX_FILE_WRITERS_SETTING]
        ),
    )


@contextmanager
def small_groupings(rows: DataFrame) -> Iterator[None]:
    """Cap partition sizes for a high-cardinality aggregation of ``rows``, so the task count scales with the input.

    Tasks on both sides of the shuffle hold all their distinct rows in a hash table. Lower session limits are kept.
    """
    spark = rows.sparkSession

    def cap_size_setting(name: str, max_bytes: int) -> AbstractContextManager[None]:
        current_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(name)
            )
        )
        return holding(spark, name, min(current_bytes, max_bytes))

    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    with (
        cap_size_setting(_MAX_PARTITION_BYTES_SETTING, GROUPED_BYTES_PER_TASK),
        cap_size_setting(_ADVISORY_PARTITION_BYTES_SETTING, GROUPED_BYTES_PER_TASK),
        holding(
            spark,
            _INITIAL_PARTITIONS_SETTING,
            max(num_partitions, scanned_bytes(rows) // GROUPED_BYTES_PER_TASK),
        ),
    ):
        yield
