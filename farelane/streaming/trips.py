"""Streaming jobs that ingest raw trips, append to the one big table (OBT) and maintain running counts.

Each starts a stream into ``folder`` and returns its :class:`StreamHandle`; see :mod:`farelane.streaming.sinks`.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from farelane.clock import as_utc
from farelane.functions import rules, times
from farelane.functions.sql import with_columns, aliased_columns
from farelane.operators.deliveries import LOAD_YEARS
from farelane.schemas import OBT_PARTITION_COLUMNS, PERIOD_COLUMNS, service_months
from farelane.sources.landing import LandingTables, find_deliveries
from farelane.sources.raw_layer import RawLayer
from farelane.streaming.sinks import StreamHandle, append_stream, upsert_aggregates


def ingest(
    records_df: DataFrame,
    listing_df: DataFrame,
    service: str,
    folder: str,
    *,
    years: Iterable[int] = LOAD_YEARS,
    clock: datetime | None = None,
    every: str | None = None,
) -> StreamHandle:
    """Append one service's delivered records, each tagged with its ``file_name``, to a raw table.

    Records are skipped if their file is missing from the static ``listing_df`` or fails validation.
    """
    # A file that produces a record cannot be empty, so only its name and schema need validating.
    deliveries = find_deliveries(
        with_columns(listing_df, file_rows="1L"),
        service_months(years, services=[service]),
    )
    valid_deliveries = [delivery for delivery in deliveries if delivery.is_ok]
    raw_df = LandingTables(listing_df, {service: records_df}).raw_rows(
        service, valid_deliveries, as_utc(clock)
    )
    return append_stream(raw_df, folder, PERIOD_COLUMNS, every)


def grow_obt(
    raw: RawLayer,
    folder: str,
    *,
    built_at: datetime | None = None,
    every: str | None = None,
) -> StreamHandle:
    """Filter, enrich and append incoming trips to the OBT, using the same rules as the batch build."""
    return append_stream(raw.obt(built_at), folder, OBT_PARTITION_COLUMNS, every)


def count_outcomes(
    raw: RawLayer, folder: str, *, every: str | None = None
) -> StreamHandle:
    """Count trips per service, month and validation outcome (valid, or the rejection reason)."""
    keys = ["service_type", *PERIOD_COLUMNS, "outcome"]
    outcomes_df = with_columns(
        raw.unified(), outcome=f"coalesce({rules.rejection_reason()}, 'valid')"
    )
    return upsert_aggregates(
        outcomes_df.groupBy(*keys).agg(*aliased_columns(trips="count(*)")),
        folder,
        keys,
        "source_year",
        every,
    )


def count_hourly_pickups(
    raw: RawLayer, folder: str, *, every: str | None = None
) -> StreamHandle:
    """Count valid trips and sum their revenue per service, borough and wall-clock hour of pickup."""
    keys = ["service_type", "pu_borough", "hour_start"]
    pickups_df = with_columns(
        raw.obt(), hour_start=times.truncate_to_hour("pickup_datetime")
    )
    totals_df = pickups_df.groupBy(*keys).agg(
        *aliased_columns(trips="count(*)", revenue="sum(total_amount)")
    )
    return upsert_aggregates(
        totals_df, folder, keys, times.month_number("hour_start"), every
    )
