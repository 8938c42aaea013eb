"""Shared helpers for plans: scratch warehouses and databases, materialized splits, and fixed timestamps."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterable
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs.build import BuildReport, build_obt
from farelane.operators.splits import deduplicate, select_eligible_rows
from farelane.runtime import run_concurrently, materialize, scratch_path
from farelane.schemas import ALL_SERVICES, SPLIT_YEARS
from farelane.settings import small_groupings
from farelane.sources.database import Database
from farelane.sources.raw_layer import RawLayer
from farelane.sources.snapshot import Snapshot
from farelane.sources.warehouse import Warehouse

# Plans use fixed timestamps instead of the current time, so their output is deterministic for a given snapshot.
LOAD_TIME = datetime(2025, 10, 1)
BUILD_TIME = datetime(2025, 10, 2)
REBUILD_TIME = datetime(2025, 10, 3)

JDBC_URL_SETTING = "spark.farelane.jdbc.url"


def raw_layer(spark: SparkSession, data_dir: str) -> RawLayer:
    return Snapshot(spark, data_dir).raw_layer()


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with unique namespaces, scoped to the lifetime of the Spark application."""
    suffix = uuid.uuid4().hex[:12]
    namespaces = f"raw_{suffix}", f"analytics_{suffix}"
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(_unregister, spark, namespaces)
    return Warehouse(spark, scratch_path(spark, "warehouse"), *namespaces)


def _unregister(spark: SparkSession, namespaces: Iterable[str]) -> None:
    """Drop a scratch warehouse's namespaces from a persistent catalog."""
    if SparkSession.getActiveSession() is not None:
        for namespace in namespaces:
            spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")


def restore_trips(
    warehouse: Warehouse, raw: RawLayer, services: Iterable[str] = ALL_SERVICES
) -> None:
    """Overwrite the warehouse's raw trip tables with those from a snapshot."""
    write_actions = [
        partial(warehouse.raw_trips(service).overwrite, raw.trips[service])
        for service in services
    ]
    run_concurrently(warehouse.spark, write_actions)


def run_full_build(warehouse: Warehouse, raw: RawLayer) -> BuildReport:
    """Build the warehouse's one big table (OBT) directly from a snapshot's raw layer."""
    return build_obt(warehouse, "full", overwrite=True, built_at=BUILD_TIME, raw=raw)


def read_eligible_rows(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the given splits (all by default) without deduplicating. Only the matching years are scanned."""
    years = {split: SPLIT_YEARS[split] for split in splits or SPLIT_YEARS}
    return select_eligible_rows(raw_layer(spark, data_dir).obt(), years)


def read_split_rows(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read and deduplicate the given splits (all by default)."""
    return deduplicate(read_eligible_rows(spark, data_dir, *splits))


def stored_splits(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Materialize the result of :func:`read_split_rows` to avoid recomputing it on repeated reads."""
    splits_df = read_split_rows(spark, data_dir, *splits)
    with small_groupings(splits_df):
        return materialize(splits_df, "splits", [] if len(splits) == 1 else ["split"])


def create_scratch_database(spark: SparkSession) -> Database:
    """Create a unique namespace in the database configured by ``spark.farelane.jdbc.url``.

    If the URL is not set, fall back to an embedded Derby database. Derby ships with Spark, but the
    embedded database is only accessible in local mode.
    """
    namespace = f"farelane_{uuid.uuid4().hex[:12]}"
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return Database(spark, url, namespace).create()
    # Derby inserts into a table one row at a time, so more writers would only add contention.
    return Database(
        spark,
        _embedded_database_url(spark),
        namespace,
        max_writers=2,
        max_transactions=1,
    ).create()


@cache
def _embedded_database_url(spark: SparkSession) -> str:
    path = scratch_path(spark, "database")
    if spark.sparkContext.master.partition("[")[0] != "local" or not path.startswith(
        "file:"
    ):
        raise RuntimeError(
            f"set {JDBC_URL_SETTING} to a database that every executor can reach"
        )
    db_dir = path.removeprefix("file:")
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_dir}.log"
    )
    url = f"jdbc:derby:{db_dir};create=true"
    # Disable lock escalation and wait timeouts so concurrent bulk writers don't retry table locks or time out.
    lock_properties = {
        "derby.locks.escalationThreshold": 2**31 - 1,
        "derby.locks.waitTimeout": -1,
    }
    Database(spark, url, "APP").execute(
        *(
            f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{name}', '{value}')"
            for name, value in lock_properties.items()
        )
    )
    return url
