"""Landing area for monthly trip files, backed by a folder or by staging tables."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelane import files
from farelane.functions.casts import cast_to_warehouse_type
from farelane.functions.sql import with_columns, is_in, literal, aliased_columns
from farelane.operators.deliveries import conform_to_raw_schema, validate_files
from farelane.runtime import run_concurrently, create_local_df, union_all
from farelane.schemas import (
    FILE_LISTING_SCHEMA,
    OPTIONAL_COLUMNS,
    SERVICES,
    ServiceMonth,
    to_ddl,
)
from farelane.sources.parquet_files import (
    SPARK_ERRORS,
    STRICT,
    content_fault,
    footer_columns,
    read_columns,
)

log = logging.getLogger(__name__)


@contextmanager
def unless_unreadable(file_name: str) -> Iterator[None]:
    """Log and suppress file content errors. Re-raise cluster or storage errors so the file is not marked unreadable."""
    try:
        yield
    except SPARK_ERRORS as error:
        content_error = content_fault(error)
        if not content_error:
            raise
        log.warning("cannot read %s: %s", file_name, content_error)


@dataclass(frozen=True)
class Delivery:
    """The source file for a service-month and its validation result. ``columns`` holds (name, type) pairs."""

    month: ServiceMonth
    status: str
    rows: int = 0
    modified_at: datetime | None = None
    columns: tuple[tuple[str, str], ...] = ()

    @property
    def is_ok(self) -> bool:
        return self.status == "ok"

    def has_column(self, name: str) -> bool:
        return any(col_name.lower() == name for col_name, _ in self.columns)


def find_deliveries(
    inventory_df: DataFrame, expected_months: Collection[ServiceMonth]
) -> list[Delivery]:
    """Return a validation result per expected service-month, with status ``missing`` if no file name matches."""
    expected_files_df = inventory_df.filter(
        is_in("file_name", [month.file_name for month in expected_months])
    )
    deliveries_by_month = {}
    for file in validate_files(
        expected_files_df, {month.year for month in expected_months}
    ).collect():
        month = ServiceMonth(file.source_year, file.source_month, file.service_type)
        columns = tuple(
            tuple(column)
            for column in file.file_columns or ()
            if column and column.col_name is not None
        )
        row_count = 0 if file.status == "unreadable" else file.file_rows or 0
        deliveries_by_month[month] = Delivery(
            month, file.status, row_count, file.modified_at, columns
        )
    return [
        deliveries_by_month.get(month, Delivery(month, "missing"))
        for month in expected_months
    ]


class Landing(ABC):
    """A source of files named ``{service}_tripdata_{YYYY}-{MM}.parquet``, each with its own schema."""

    @abstractmethod
    def inventory(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Return ``file_name, modified_at, file_columns, file_rows`` per file, optionally filtered by name."""

    @abstractmethod
    def read(self, service: str, deliveries: Sequence[Delivery]) -> list[DataFrame]:
        """Read a service's source files with a ``file_name`` column. The DataFrames may have different schemas."""

    def deliveries(self, expected_months: Collection[ServiceMonth]) -> list[Delivery]:
        return find_deliveries(
            self.inventory({month.file_name for month in expected_months}),
            expected_months,
        )

    def raw_rows(
        self, service: str, deliveries: Sequence[Delivery], ingested_at: datetime
    ) -> DataFrame:
        """Read a service's source files, conform them to its raw schema and add lineage columns."""
        return union_all(
            conform_to_raw_schema(df, SERVICES[service], ingested_at)
            for df in self.read(service, deliveries)
        )


@dataclass(frozen=True)
class LandingFolder(Landing):
    """A folder-backed landing area. A large month may arrive as a subfolder of part files under the same name."""

    spark: SparkSession
    folder: str

    def inventory(self, file_names: Collection[str] | None = None) -> DataFrame:
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"there is no landing folder {self.folder}")
        entries = files.list_folder(self.spark, self.folder)
        selected_entries = [
            entry for entry in entries if file_names is None or entry.name in file_names
        ]
        inventory_rows = run_concurrently(
            self.spark, [partial(self._inspect, entry) for entry in selected_entries]
        )
        return create_local_df(
            self.spark,
            inventory_rows,
            to_ddl({**FILE_LISTING_SCHEMA, "file_rows": "bigint"}),
        )

    def read(self, service: str, deliveries: Sequence[Delivery]) -> list[DataFrame]:
        # Schema merging cannot reconcile a column that is a long in one file and a double in another.
        dfs = []
        for delivery in deliveries:
            file_name = delivery.month.file_name
            df = read_columns(
                self.spark,
                f"{self.folder}/{file_name}",
                delivery.columns,
                SERVICES[service].data_columns,
            )
            dfs.append(with_columns(df, file_name=literal(file_name)))
        return dfs

    def _inspect(self, entry: files.FileEntry) -> tuple:
        """Build a file's inventory row, reading only its Parquet footers."""
        path = f"{self.folder}/{entry.name}"
        with unless_unreadable(entry.name):
            if (columns := footer_columns(self.spark, path)) is not None:
                df = (
                    self.spark.read.options(**STRICT)
                    .schema("unread int")
                    .parquet(files.escape_glob(path))
                )
                modified_at_expr = cast_to_warehouse_type(
                    "max(_metadata.file_modification_time)",
                    "timestamp",
                    "timestamp_ntz",
                )
                row_count, modified_at = df.selectExpr(
                    "count(*)", modified_at_expr
                ).collect()[0]
                return entry.name, modified_at or entry.modified_at, columns, row_count
        return entry.name, entry.modified_at, None, 0


@dataclass(frozen=True)
class LandingTables(Landing):
    """A table-backed landing area: a file ``listing`` and each service's rows, tagged with ``file_name``."""

    listing: DataFrame
    rows: Mapping[str, DataFrame]

    def rows_of(self, service: str) -> DataFrame:
        """Return a service's rows, excluding any whose ``file_name`` lacks that service's prefix."""
        return self.rows[service].filter(
            f"startswith(file_name, {literal(service + '_')})"
        )

    def inventory(self, file_names: Collection[str] | None = None) -> DataFrame:
        file_filter = (
            "true" if file_names is None else is_in("file_name", sorted(file_names))
        )
        file_names_df = union_all(
            self.rows_of(service).select("file_name") for service in self.rows
        )
        counts_df = (
            file_names_df.filter(file_filter)
            .groupBy("file_name")
            .agg(*aliased_columns(file_rows="count(*)"))
        )
        return with_columns(
            self.listing.filter(file_filter).join(counts_df, "file_name", "left"),
            file_rows="coalesce(file_rows, 0)",
        )

    def read(self, service: str, deliveries: Sequence[Delivery]) -> list[DataFrame]:
        def build_file_filter(selected_deliveries: Collection[Delivery]) -> str:
            return is_in(
                "file_name",
                [delivery.month.file_name for delivery in selected_deliveries],
            )

        df = self.rows[service].filter(build_file_filter(deliveries))
        optional_column_exprs = {
            name: f"CASE WHEN {build_file_filter([delivery for delivery in deliveries if delivery.has_column(name)])} THEN {name} END"
            for name in map(str.lower, df.columns)
            if name in OPTIONAL_COLUMNS
        }
        return [with_columns(df, **optional_column_exprs)]


def as_landing(spark: SparkSession, landing: Landing | str) -> Landing:
    """Wrap a path in a :class:`LandingFolder`, or return an existing :class:`Landing` unchanged."""
    return (
        landing if isinstance(landing, Landing) else LandingFolder(spark, str(landing))
    )
