"""Intermediate tables materialized to shared cluster storage. They truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelane import files
from farelane.operators.joins import BROADCAST_THRESHOLD_BYTES
from farelane.runtime import estimated_bytes, scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class ScratchDirectory:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts as long as the Spark application. Used in a ``with`` block, it goes when the block ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = scratch_path(spark, "tables")
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def store(
        self, df: DataFrame, label: str, rows_per_group: int | None = None
    ) -> DataFrame:
        """Materialize ``df`` as Parquet. For very large rows, set ``rows_per_group`` to limit reader memory use."""
        path = f"{self._folder}/{next(self._numbers)}_{label}"
        writer = df.write.option("compression", "zstd")
        if rows_per_group:
            writer = writer.option("parquet.block.row.count.limit", rows_per_group)
        with freeing_shuffles(self._spark):
            writer.parquet(path)
        return self._spark.read.schema(df.schema).parquet(files.escape_glob(path))

    def store_counted(
        self, df: DataFrame, label: str, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Materialize ``df`` and count the rows matching ``condition`` in the same job."""
        observation = Observation()
        materialized = self.store(
            df.observe(observation, F.count_if(F.expr(condition)).alias("rows")), label
        )
        return materialized, observation.get["rows"]


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a scratch table that lasts for the lifetime of the Spark application."""
    return ScratchDirectory(df.sparkSession).store(df, label)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files are small. Larger tables use a regular shuffle join."""
    return (
        F.broadcast(df) if estimated_bytes(df) <= BROADCAST_THRESHOLD_BYTES // 2 else df
    )
