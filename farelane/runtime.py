"""Helpers for multi-step Spark pipelines: scratch paths, materialized intermediates and concurrent jobs."""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane import files

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts as long as the Spark application."""
    return f"{files.create_temporary_folder(spark, _shared_folder(spark))}/{label}"


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, so it survives executor loss and has a known size."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(files.escape_glob(path))
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: file size for a scan, or a very large value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Return the total input size of ``df`` in bytes, excluding inputs of unknown size."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    default_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def source_digest(df: DataFrame) -> str | None:
    """Hash the query plan of ``df`` and the path, length and modification time of every input file.

    Return ``None`` if any input is not file-based, as its changes are undetectable. Executors sum the file hashes.
    """
    spark = df.sparkSession
    execution = df._jdf.queryExecution()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    root_paths = set()
    for leaf in as_java(execution.analyzed().collectLeaves()):
        if (
            leaf.nodeName() != "LogicalRelation"
            or leaf.relation().getClass().getSimpleName() != "HadoopFsRelation"
        ):
            return None
        root_paths.update(
            files.escape_glob(root.toString())
            for root in as_java(leaf.relation().location().rootPaths())
        )
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(sorted(root_paths))
    )
    (checksum,) = files_df.selectExpr(
        "sum(CAST(xxhash64(path, length, modificationTime) AS DECIMAL(20)))"
    ).first()
    plan_without_ids = re.sub(r"#\d+", "", execution.optimizedPlan().toString())
    return hashlib.sha256(f"{checksum} {plan_without_ids}".encode()).hexdigest()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small driver-local DataFrame, e.g. a report or coefficients, readable without running tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
