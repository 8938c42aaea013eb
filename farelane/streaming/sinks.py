"""Three streaming sinks for Parquet tables, each safe to stop at any point and restart.

A sink owns a folder, with the data in ``table`` and the stream's progress in ``checkpoint``. If ``every`` gives a
trigger interval (such as ``"5 minutes"``), the stream keeps running; otherwise it processes the available data and stops.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelane import files
from farelane.functions.sql import with_columns, matches_any, aliased_columns
from farelane.runtime import create_local_df
from farelane.schemas import Schema, to_ddl
from farelane.settings import unsorted_writes

# Batches up to this size broadcast their row hashes to prefilter the existing rows for possible duplicates.
MAX_BROADCAST_ROWS = 2_000_000

# A partition is compacted into one folder once it has this many batch folders.
MAX_ADDITIONS = 64
_MERGED_BATCH_ID = -1


@dataclass(frozen=True)
class StreamHandle:
    """A started streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for the query to terminate and return its output table. Raises if a batch failed."""
        self.query.awaitTermination()
        return self.read()


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], to_ddl(schema))
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(files.escape_glob(path))
        .selectExpr(*schema)
    )


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows``, committing once all of them are written."""
    rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path, mode="overwrite")


def _start_stream(
    stream_df: DataFrame, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamHandle:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    return StreamHandle(
        query,
        lambda: read_table(
            stream_df.sparkSession, f"{folder}/table", dict(stream_df.dtypes)
        ),
    )


def append_stream(
    stream_df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    every: str | None = None,
) -> StreamHandle:
    """Append every row exactly once. Readers see a batch's files only after the sink's metadata log lists them."""
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", f"{folder}/table")
    )
    with ExitStack() as stack:
        stack.enter_context(unsorted_writes(stream_df.sparkSession))
        handle = _start_stream(stream_df, writer, folder, every)
        # The file sink rereads the session config for every batch, so the override must last as long as the stream.
        Thread(
            target=_release_on_termination,
            args=(handle.query, stack.pop_all()),
            daemon=True,
        ).start()
    return handle


def _release_on_termination(query: StreamingQuery, held: ExitStack) -> None:
    """Close ``held`` when the query terminates. Query and session errors surface in ``StreamHandle.drain`` instead."""
    with suppress(StreamingQueryException, Py4JError), held:
        query.awaitTermination()


def upsert_aggregates(
    aggregates_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    period_expr: str,
    every: str | None = None,
) -> StreamHandle:
    """Upsert a streaming aggregation by key, rewriting only the period partitions that a batch changes.

    ``keys`` must be non-null and ``period_expr`` is an integer expression over them. There is no watermark, so
    late data is always counted; state grows with the number of keys, not rows.
    """
    table_path = f"{folder}/table"
    staging_path = f"{folder}/pending"
    partitioned_df = with_columns(aggregates_df, key_period=period_expr)
    schema = dict(partitioned_df.dtypes)

    def overwrite_periods(df: DataFrame) -> None:
        replace_partitions(df.repartition("key_period"), table_path, ["key_period"])

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        spark = updates_df.sparkSession
        if batch_id == 0:
            overwrite_periods(updates_df)
            return
        # Stage the merged partitions before overwriting the table, so an interrupted write loses no existing keys.
        marker_path = f"{staging_path}/_batch-{batch_id}"
        updates_df.persist()
        try:
            partition_filter = matches_any(
                ["key_period"], updates_df.select("key_period").distinct().collect()
            )
            if not files.exists(spark, marker_path):
                unchanged_df = (
                    read_table(spark, table_path, schema)
                    .filter(partition_filter)
                    .join(updates_df, list(keys), "left_anti")
                )
                updates_df.unionByName(unchanged_df).write.parquet(
                    staging_path, mode="overwrite"
                )
                files.create_text(spark, marker_path, "")
        finally:
            updates_df.unpersist()
        overwrite_periods(read_table(spark, staging_path, schema))

    return _start_stream(
        aggregates_df,
        partitioned_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        every,
    )


@dataclass(frozen=True)
class DeduplicatedTable:
    """A table of distinct rows stored in ``folder``. Each batch writes its own subfolder within a partition.

    Values of the ``partition_by`` columns must be non-null numbers or strings that need no path escaping.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    partition_by: Sequence[str]

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the rows not seen in earlier batches. Replaying a batch rewrites the same rows."""
        batch_df.persist()
        try:
            sizes = {
                tuple(key): count
                for *key, count in batch_df.groupBy(*self.partition_by)
                .count()
                .collect()
            }
            self._merge_crowded(sorted(sizes), batch_id)
            new_df = with_columns(
                self.unseen(batch_df, sizes, batch_id), addition=str(batch_id)
            )
            replace_partitions(
                new_df, f"{self.folder}/table", [*self.partition_by, "addition"]
            )
        finally:
            batch_df.unpersist()
        return self._read(
            [f"{self._path(key)}/addition={batch_id}" for key in sizes]
        ).select(*self.schema)

    def unseen(
        self, batch_df: DataFrame, sizes: Mapping[tuple, int], batch_id: int
    ) -> DataFrame:
        """Return a batch's distinct new rows, given its row counts per partition. Only those partitions are listed and
        read, and unless the batch is too large to broadcast, only existing rows with a matching hash are shuffled.
        """
        existing_df = (
            self._read(map(self._path, sizes))
            .filter(f"addition != {batch_id}")
            .select(*self.schema)
        )
        if sum(sizes.values()) <= MAX_BROADCAST_ROWS:
            hashes_df = F.broadcast(
                batch_df.select(F.xxhash64(*self.schema).alias("_hash"))
            )
            existing_df = existing_df.join(
                hashes_df, F.xxhash64(*self.schema) == F.col("_hash"), "left_semi"
            )
        flagged_df = with_columns(batch_df, is_stored="false").union(
            with_columns(existing_df, is_stored="true")
        )
        return (
            flagged_df.groupBy(*self.schema)
            .agg(*aliased_columns(seen="any(is_stored)"))
            .filter("NOT seen")
            .drop("seen")
        )

    def _merge_crowded(self, keys: Sequence[tuple], batch_id: int) -> None:
        """Compact partitions with too many batch folders. Rows are staged first, so an interruption loses no data."""
        staging_path = f"{self.folder}/pending"
        marker_path = f"{staging_path}/_batch-{batch_id}"
        if not files.exists(self.spark, marker_path):
            keys_to_compact = [
                key
                for key in keys
                if len(files.list_folder(self.spark, self._path(key))) >= MAX_ADDITIONS
            ]
            if not keys_to_compact:
                return
            existing_df = self._read(map(self._path, keys_to_compact)).filter(
                f"addition != {batch_id}"
            )
            existing_df.select(*self.schema).write.parquet(
                staging_path, mode="overwrite"
            )
            files.create_text(self.spark, marker_path, json.dumps(keys_to_compact))
        for key in json.loads(files.read_text(self.spark, marker_path)):
            partition_df = read_table(self.spark, staging_path, self.schema).filter(
                matches_any(self.partition_by, [key])
            )
            writer = with_columns(
                partition_df.drop(*self.partition_by), addition=str(_MERGED_BATCH_ID)
            ).write.partitionBy("addition")
            writer.option("partitionOverwriteMode", "static").parquet(
                self._path(key), mode="overwrite"
            )

    def _path(self, key: Sequence) -> str:
        segments = (
            f"{name}={value}"
            for name, value in zip(self.partition_by, key, strict=True)
        )
        return "/".join([self.folder, "table", *segments])

    def _read(self, paths: Iterable[str]) -> DataFrame:
        existing_paths = [
            files.escape_glob(path) for path in paths if files.exists(self.spark, path)
        ]
        schema = to_ddl({**self.schema, "addition": "bigint"})
        if not existing_paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.folder}/table")
            .parquet(*existing_paths)
        )


def append_distinct(
    stream_df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    every: str | None = None,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamHandle:
    """Append each distinct row once, however far apart its duplicates arrive.

    Rows are deduplicated against the table itself, so executors hold no state that grows with the row count.
    ``after_batch`` receives each batch's new rows and ID, and is called again with the same values on replay.
    """
    schema = dict(stream_df.dtypes)

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        new_df = DeduplicatedTable(
            batch_df.sparkSession, folder, schema, partition_by
        ).add(batch_df, batch_id)
        if after_batch:
            after_batch(new_df, batch_id)

    return _start_stream(
        stream_df, stream_df.writeStream.foreachBatch(append_new_rows), folder, every
    )
