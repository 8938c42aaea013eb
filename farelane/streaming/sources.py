"""Streaming file sources for Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from farelane import files
from farelane.schemas import SERVICES, Schema, to_ddl
from farelane.sources.raw_layer import RawLayer

# Limits reprocessing if a batch fails; a backlog is processed over several batches.
MAX_BATCH_FILES = 2000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_batch_files: int = MAX_BATCH_FILES,
) -> DataFrame:
    """Read a single Parquet file, or a folder including any files added later, as a stream."""
    pattern = files.escape_glob(path)
    if files.is_file(spark, path):
        # The file source accepts a single file only as a glob, so wrap the file name in braces.
        folder, _, file_name = pattern.rpartition("/")
        pattern = f"{folder}/{{{file_name}}}"
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxFilesPerTrigger", max_batch_files)
        .parquet(pattern)
    )


def read_raw_streams(
    paths: Mapping[str, str],
    zones_df: DataFrame,
    max_batch_files: int = MAX_BATCH_FILES,
) -> RawLayer:
    """Return a raw layer that streams trips from each service's path, with ``zones_df`` as a static lookup."""
    trip_streams = {
        service: read_stream(
            zones_df.sparkSession, path, SERVICES[service].raw_schema, max_batch_files
        )
        for service, path in paths.items()
    }
    return RawLayer(trip_streams, zones_df)
