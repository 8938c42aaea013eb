"""Monthly refresh job: load the landing folder, rebuild the one big table (OBT) and retrain the model.

Every stage overwrites its output, so a run that fails at any point can safely be rerun from the start.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from farelane.jobs.build import BuildReport, build_obt, rebuild
from farelane.jobs.load import LoadReport, ZoneLoad, load_trips, load_zones
from farelane.jobs.train import prepare_splits
from farelane.learning.evaluation import SPLIT_METRICS_SCHEMA, evaluate_splits
from farelane.learning.experiment import Experiment
from farelane.learning.features import NoTrainingRows
from farelane.learning.models import RIDGE, Candidate
from farelane.operators.deliveries import LOAD_YEARS
from farelane.runtime import run_concurrently, create_local_df
from farelane.schemas import ALL_MONTHS, ServiceMonth
from farelane.sources.warehouse import Warehouse
from farelane.sources.zone_file import ZONE_FILE_NAME


class RefreshReport(NamedTuple):
    """The outcome of each stage of :func:`refresh_warehouse`."""

    zones: ZoneLoad
    trips: LoadReport
    build: BuildReport


def refresh_warehouse(
    warehouse: Warehouse,
    landing_folder: str,
    *,
    years: Iterable[int] = LOAD_YEARS,
    months: Iterable[int] = ALL_MONTHS,
    clock: datetime | None = None,
    built_at: datetime | None = None,
    only_changed: bool = False,
    full_build: bool = False,
) -> RefreshReport:
    """Load the zone and trip files from the landing folder, then rebuild the loaded service-months.

    With ``only_changed``, files already loaded by an earlier run are skipped, and their months are rebuilt only
    if that run stopped before building them. With ``full_build``, the whole OBT is rebuilt so that unchanged
    months also pick up the new zone names.
    """
    load_options = {"years": years, "months": months, "only_changed": only_changed}
    zones, trips = run_concurrently(
        warehouse.spark,
        [
            lambda: load_zones(warehouse, f"{landing_folder}/{ZONE_FILE_NAME}"),
            lambda: load_trips(warehouse, landing_folder, clock=clock, **load_options),
        ],
    )
    if full_build:
        return RefreshReport(
            zones,
            trips,
            build_obt(warehouse, "full", overwrite=True, built_at=built_at),
        )
    months_to_rebuild = [*trips.loaded_months, *_find_unbuilt_months(warehouse, trips)]
    return RefreshReport(
        zones, trips, rebuild(warehouse, months_to_rebuild, built_at=built_at)
    )


def _find_unbuilt_months(warehouse: Warehouse, trips: LoadReport) -> list[ServiceMonth]:
    """Return the service-months of skipped files whose OBT partitions are missing or stale.

    A partition is stale if its latest ``ingested_at_utc`` differs from the file's last load timestamp.
    """
    loaded_at_by_month = {
        load.delivery.month: load.last_loaded_at
        for load in trips.loads
        if load.action == "kept"
    }
    if not loaded_at_by_month:
        return []
    table = warehouse.obt()
    max_ingested_df = (
        table.read(loaded_at_by_month)
        .groupBy(*table.partition_columns)
        .agg({"ingested_at_utc": "max"})
    )
    ingested_at_by_month = {
        ServiceMonth(*month): ingested_at
        for *month, ingested_at in max_ingested_df.collect()
    }
    return [
        month
        for month, loaded_at in loaded_at_by_month.items()
        if ingested_at_by_month.get(month) != loaded_at
    ]


def refresh_and_retrain(
    warehouse: Warehouse,
    landing_folder: str,
    cache_folder: str,
    *,
    candidate: Candidate = RIDGE,
    **load_options,
) -> DataFrame:
    """Load the files, fully rebuild the OBT, refresh the cached splits, then retrain and evaluate ``candidate``.

    ``load_options`` are passed to :func:`refresh_warehouse`. Returns the metrics for each split, or an empty
    DataFrame if there are no training rows.
    """
    refresh_warehouse(warehouse, landing_folder, full_build=True, **load_options)
    splits = prepare_splits(warehouse.obt().read(), cache_folder, refresh=True)
    try:
        return evaluate_splits(Experiment(splits), candidate)
    except NoTrainingRows:
        return create_local_df(warehouse.spark, [], SPLIT_METRICS_SCHEMA)
