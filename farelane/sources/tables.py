"""Parquet tables in the Spark catalog, with support for adding, overwriting, truncating and dropping partitions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession

from farelane import files
from farelane.functions.sql import with_columns, literal, matches_any, aliased_columns
from farelane.runtime import materialize
from farelane.schemas import Schema, to_ddl
from farelane.settings import unsorted_writes

Partition = tuple
"""The values of a table's partition columns, in order."""

_CURRENT_VERSION = "current"


class PartitionStats(NamedTuple):
    """A partition's row count and first file name. Spark file names are unique, so any rewrite changes ``first_file``."""

    rows: int
    first_file: str


def quote_location(path: str) -> str:
    """Quote a path as a SQL string literal for a ``LOCATION`` clause."""
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class ExternalTable:
    """An external table whose files persist across sessions and can be registered in any catalog.

    Writes are staged and committed per partition once all tasks succeed, so a failed write leaves the table
    unchanged. A null in a ``required`` column fails the write. Assumes a single writer at a time.
    """

    spark: SparkSession
    name: str
    location: str
    schema: Schema
    partition_columns: Sequence[str]
    required: Collection[str] = ()

    def create(self) -> ExternalTable:
        """Register the table if it does not exist and recover any existing partitions at its location."""
        if self.spark.catalog.tableExists(self.name):
            details = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
            location = next(
                row.data_type for row in details if row.col_name == "Location"
            )
            if unquote(files.qualify_path(self.spark, location)) != unquote(
                self.location
            ):
                raise ValueError(
                    f"{self.name} already stands for {location}, not {self.location}"
                )
            return self
        files.create_folder(self.spark, self.location)
        partition_clause = f"PARTITIONED BY ({', '.join(self.partition_columns)})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.schema)}) USING parquet"
            " OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd')"
            f" {partition_clause} LOCATION {quote_location(self.location)}"
        )
        if files.list_folder(self.spark, self.location):
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, with columns in schema order."""
        return self._scan(partitions).selectExpr(*self.schema)

    def row_counts(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, int]:
        """Return the row count of each non-empty partition, reading only Parquet footers."""
        return {
            partition: stats.rows
            for partition, stats in self.contents(partitions).items()
        }

    def contents(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, PartitionStats]:
        """Return statistics for each non-empty partition, reading only Parquet footers."""
        file_names_df = self._scan(partitions).select(
            *self.partition_columns, "_metadata.file_name"
        )
        counts_df = file_names_df.groupBy(*file_names_df.columns).count()
        stats_df = counts_df.groupBy(*self.partition_columns).agg(
            *aliased_columns(rows="sum(count)", first="min(file_name)")
        )
        return {
            tuple(partition): PartitionStats(row_count, first_file)
            for *partition, row_count, first_file in stats_df.collect()
        }

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        observation = Observation()
        with unsorted_writes(df.sparkSession):
            self._in_table_order(df).observe(
                observation, *aliased_columns(rows="count(*)")
            ).write.insertInto(self.name)
        return observation.get["rows"]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        with unsorted_writes(df.sparkSession):
            self._in_table_order(df).write.insertInto(self.name, overwrite=True)

    def replace_all(self, df: DataFrame) -> None:
        """Replace all table data with ``df``. Stale partitions are dropped only after the write succeeds."""
        old_partitions = set(self.partitions())
        self.overwrite(df)
        if old_partitions:
            written_partitions = df.select(*self.partition_columns).distinct().collect()
            self.drop_partitions(old_partitions - set(map(tuple, written_partitions)))

    def partitions(self) -> list[Partition]:
        """List the partitions in ascending order, including empty ones."""
        parsed = (
            self._parse_partition(path)
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )
        return sorted(partition for partition in parsed if partition is not None)

    def add_partitions(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Add the given partitions if missing, and return those that were added."""
        missing = sorted(set(partitions) - set(self.partitions()))
        if missing:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(self._spec, missing))}"
            )
        return missing

    def drop_partitions(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Drop the given partitions and their data, and return those that existed."""
        requested = set(partitions)
        existing = (
            sorted(requested.intersection(self.partitions())) if requested else []
        )
        if existing:
            # Dropping an external table's partition does not delete its files, so overwrite it with no rows first.
            empty_query = f"SELECT {', '.join(f'NULL AS {name}' for name in self._data_columns())} WHERE false"
            for partition in existing:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {self._spec(partition)} {empty_query}"
                )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._spec, existing))}"
            )
        return existing

    def empty_partitions(self, partitions: Collection[Partition]) -> None:
        """Truncate partitions, keeping them in the catalog. Each runs a Spark job, so pass only non-empty ones."""
        if partitions:
            self.drop_partitions(partitions)
            self.add_partitions(partitions)

    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(matches_any(self.partition_columns, partitions))
        )

    def _data_columns(self) -> list[str]:
        return [name for name in self.schema if name not in self.partition_columns]

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        not_null_exprs = {
            name: f"coalesce({name}, raise_error('{name} must not be null'))"
            for name in self.required
        }
        return df.selectExpr(
            *(
                not_null_exprs.get(name, name)
                for name in (*self._data_columns(), *self.partition_columns)
            )
        )

    def _spec(self, partition: Partition) -> str:
        pairs = zip(self.partition_columns, partition, strict=True)
        return f"PARTITION ({', '.join(f'{name} = {literal(value)}' for name, value in pairs)})"

    def _parse_partition(self, path: str) -> Partition | None:
        values = [unquote(segment.partition("=")[2]) for segment in path.split("/")]
        try:
            pairs = zip(self.partition_columns, values, strict=True)
            return tuple(
                int(value) if self.schema[name] == "int" else value
                for name, value in pairs
            )
        except ValueError:
            return None


class FullRefreshTable(ExternalTable):
    """A table that is always overwritten in full.

    Spark truncates an unpartitioned table before overwriting it. To avoid that, the data is stored in a single hidden
    partition, so a new version is staged alongside the old one and replaces it only when complete.
    """

    @classmethod
    def of(
        cls, spark: SparkSession, name: str, location: str, schema: Schema
    ) -> FullRefreshTable:
        return cls(spark, name, location, {**schema, "edition": "string"}, ["edition"])

    def create(self) -> ExternalTable:
        """Register the table and migrate any existing unpartitioned data into the hidden partition."""
        super().create()
        if files.list_folder(self.spark, self.location) and not self.partitions():
            self.overwrite(
                materialize(
                    self.spark.read.parquet(files.escape_glob(self.location)),
                    "first_edition",
                )
            )
        return self

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        # Spark only looks up the size when given a partition filter. Without it, joins shuffle instead of broadcasting.
        return (
            super()
            .read([(_CURRENT_VERSION,)] if partitions is None else partitions)
            .drop("edition")
        )

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        return super()._in_table_order(
            with_columns(df, edition=literal(_CURRENT_VERSION))
        )
