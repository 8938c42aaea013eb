"""The command line: ``python -m farelane <command>``. Each command runs one job and prints its report."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs import build, load, price, publish, refresh, train, upkeep
from farelane.learning.quoting import FareModel
from farelane.learning.sgd import DEFAULT_SETTINGS, SgdSettings
from farelane.operators.deliveries import LOAD_YEARS, validate_files
from farelane.plans import (
    building,
    cleaning,
    exchange,
    loading,
    modelling,
    preprocessing,
    profiling,
    reporting,
    streams,
)
from farelane.runtime import create_local_df
from farelane.schemas import ALL_MONTHS, ALL_SERVICES, service_months
from farelane.session import start_session
from farelane.sources.database import Database
from farelane.sources.landing import LandingFolder
from farelane.sources.split_cache import SplitSettings
from farelane.sources.warehouse import Warehouse
from farelane.sources.zone_file import read_zone_file
from farelane.streaming import models as live_models
from farelane.streaming import trips as live_trips
from farelane.streaming.sources import read_raw_streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        loading,
        cleaning,
        building,
        exchange,
        reporting,
        profiling,
        preprocessing,
        modelling,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def numbers(text: str) -> list[int]:
    """Numbers and inclusive ranges, such as ``1-3,7``."""
    chosen = []
    for part in text.split(","):
        first, _, last = part.partition("-")
        span = range(int(first), int(last or first) + 1)
        if not span:
            raise ValueError(part)
        chosen += span
    return chosen


def period(text: str) -> tuple[int, int]:
    """A month such as ``2025-09``."""
    first_day = datetime.strptime(text, "%Y-%m")
    return first_day.year, first_day.month


def setting(text: str) -> tuple[str, str]:
    """A Spark option such as ``spark.sql.shuffle.partitions=8``."""
    name, value = text.split("=", 1)
    return name, value


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.raw_namespace, args.analytics_namespace
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Say for every file in a landing folder whether it can be loaded."""
    return validate_files(
        LandingFolder(spark, args.landing).inventory(), args.years
    ).drop("file_columns")


def _load_zones(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the zone table with a CSV file."""
    outcome = load.load_zones(_create_warehouse(spark, args), args.file)
    return create_local_df(spark, [outcome], "rows_read bigint, rows_written bigint")


def _load_trips(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load monthly trip files into the raw tables, each replacing its month."""
    report = load.load_trips(
        _create_warehouse(spark, args),
        args.landing,
        services=args.services,
        years=args.years,
        months=args.months,
        clock=args.clock,
        only_changed=args.only_changed,
    )
    return report.audit().sort("service_type", "source_year", "source_month")


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the one big table, in full or for chosen service-months."""
    report = build.build_obt(
        _create_warehouse(spark, args),
        args.mode,
        overwrite=args.overwrite,
        years=args.years,
        months=args.months,
        services=args.services,
        run_id=args.run_id,
        built_at=args.clock,
    )
    return report.audit()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a landing folder and rebuild what was loaded; or rebuild everything and retrain."""
    options = {
        "years": args.years,
        "clock": args.clock,
        "built_at": args.clock,
        "only_changed": args.only_changed,
    }
    if args.retrain_with_cache:
        return refresh.refresh_and_retrain(
            _create_warehouse(spark, args),
            args.landing,
            args.retrain_with_cache,
            **options,
        )
    return refresh.refresh_warehouse(
        _create_warehouse(spark, args), args.landing, **options
    ).build.audit()


def _months(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add, drop and list the months of the one big table."""
    months = upkeep.maintain_months(
        _create_warehouse(spark, args), add=args.add, drop=args.drop
    )
    return months.sort("partition_year", "partition_month")


def _apply_zones(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring the zone names of the one big table in line with the zone table."""
    return upkeep.apply_zones(
        _create_warehouse(spark, args), built_at=args.clock
    ).audit()


def _audit_nulls(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the nulls in each column of the one big table, and flag those in required columns."""
    return upkeep.audit_nulls(_create_warehouse(spark, args))


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the raw trips that a build drops, and count them by reason."""
    return (
        upkeep.quarantine_rejected(_create_warehouse(spark, args))
        .groupBy("service_type", "reason")
        .count()
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune, choose, refit and test a fare model on the one big table."""
    settings = SplitSettings(months=args.months, rows_per_month=args.rows_per_month)
    descent = SgdSettings(
        **{name: getattr(args, f"sgd_{name}") for name in asdict(DEFAULT_SETTINGS)}
    )
    obt = _create_warehouse(spark, args).obt().read()
    return train.train_fare_model(
        obt, args.cache, settings, sgd_settings=descent, model_path=args.save_model
    ).summary()


def _price(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Price the trips in a landing folder with a saved model and a zone CSV file."""
    zones = read_zone_file(spark, args.zones)
    if zones.isEmpty():
        raise SystemExit(f"there are no zones in {args.zones}")
    return price.price_landing_trips(args.model, args.landing, zones, years=args.years)


def _quote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quote a total for raw trips with a saved model."""
    raw = (
        _create_warehouse(spark, args)
        .raw_layer()
        .only(service_months(args.years, args.months, args.services))
    )
    return FareModel.load(spark, args.model).quote(raw.unified(), raw.zones)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Send the zones and chosen service-months of the raw trips and the one big table to a database."""
    warehouse = _create_warehouse(spark, args)
    properties = (
        json.loads(Path(args.properties).read_text()) if args.properties else {}
    )
    raw = Database(spark, args.url, warehouse.raw_namespace, properties)
    analytics = Database(spark, args.url, warehouse.analytics_namespace, properties)
    publish.publish_zones(raw, warehouse.zones().read())
    choice = {"years": args.years, "months": args.months, "services": args.services}
    return publish.publish_months(warehouse, raw, analytics, **choice).filter(
        "rows_deleted + rows_written > 0"
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a live table from raw trips that arrive under FEED/yellow and FEED/green, with the warehouse's zones."""
    paths = {service: f"{args.feed}/{service}" for service in args.services}
    arriving = read_raw_streams(paths, _create_warehouse(spark, args).zones().read())

    def saved_model() -> FareModel:
        if not args.model:
            raise SystemExit(
                f"the first start of the {args.table} stream needs --model"
            )
        return FareModel.load(spark, args.model)

    starts = {
        "obt": live_trips.grow_obt,
        "outcomes": live_trips.count_outcomes,
        "pickups": live_trips.count_hourly_pickups,
        "splits": live_models.grow_splits,
        "quotes": partial(live_models.quote_pickups, fit=saved_model),
        "errors": partial(live_models.watch_daily_error, fit=saved_model),
        "coefficients": partial(
            live_models.refresh_model, fit_space=lambda: saved_model().space
        ),
    }
    return starts[args.table](arriving, args.folder, every=args.every).drain()


def _plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a snapshot folder, or over the raw namespace of a warehouse."""
    return QUERIES[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelane", description="A taxi-trip warehouse and fare models on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *positionals: str, clock: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for positional in positionals:
            sub.add_argument(positional)
        sub.add_argument("--master", help="Spark master; leave out under spark-submit")
        sub.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="Spark option",
        )
        sub.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of printing it",
        )
        sub.add_argument(
            "--show", type=int, default=200, help="rows to print (default: %(default)s)"
        )
        if "warehouse" in positionals:
            sub.add_argument("--raw-namespace", default="raw")
            sub.add_argument("--analytics-namespace", default="analytics")
        if clock:
            sub.add_argument(
                "--clock",
                type=datetime.fromisoformat,
                help="time to stamp rows with (default: now)",
            )
        return sub

    def scope(
        sub: argparse.ArgumentParser, years: range, *, months_and_services: bool = True
    ) -> None:
        sub.add_argument(
            "--years",
            type=numbers,
            default=years,
            help=f"default: {years[0]}-{years[-1]}",
        )
        if months_and_services:
            sub.add_argument(
                "--months",
                type=numbers,
                default=ALL_MONTHS,
                help="such as 1-3,7 (default: all)",
            )
            sub.add_argument(
                "--services", nargs="+", choices=ALL_SERVICES, default=ALL_SERVICES
            )

    scope(command(_validate, "landing"), LOAD_YEARS, months_and_services=False)
    command(_load_zones, "warehouse", "file")

    sub = command(_load_trips, "warehouse", "landing", clock=True)
    scope(sub, LOAD_YEARS)
    sub.add_argument(
        "--only-changed",
        action="store_true",
        help="skip files no newer than their stored month",
    )

    sub = command(_build, "warehouse", clock=True)
    scope(sub, build.BUILD_YEARS)
    sub.add_argument("--mode", choices=build.MODES, default="by-partition")
    sub.add_argument(
        "--overwrite",
        action="store_true",
        help="in a full build, drop periods that raw no longer has",
    )
    sub.add_argument("--run-id")

    sub = command(_refresh, "warehouse", "landing", clock=True)
    scope(sub, LOAD_YEARS, months_and_services=False)
    sub.add_argument(
        "--only-changed",
        action="store_true",
        help="skip files no newer than their stored month",
    )
    sub.add_argument(
        "--retrain-with-cache",
        metavar="CACHE",
        help="also retrain, keeping the splits in this folder",
    )

    sub = command(_months, "warehouse")
    sub.add_argument("--add", nargs="+", type=period, default=(), metavar="YYYY-MM")
    sub.add_argument("--drop", nargs="+", type=period, default=(), metavar="YYYY-MM")

    command(_apply_zones, "warehouse", clock=True)
    command(_audit_nulls, "warehouse")
    command(_quarantine, "warehouse")

    sub = command(_train, "warehouse", "cache")
    sub.add_argument(
        "--months", type=numbers, help="use only these months of each year"
    )
    sub.add_argument(
        "--rows-per-month", type=int, help="train on a random sample of each month"
    )
    sub.add_argument(
        "--save-model",
        metavar="FILE",
        help="save the refitted model to this new JSON file",
    )
    for name, default in asdict(DEFAULT_SETTINGS).items():
        option = f"--sgd-{name.replace('_', '-')}"
        sub.add_argument(
            option, type=type(default), default=default, help="default: %(default)s"
        )

    scope(
        command(_price, "model", "landing", "zones"),
        LOAD_YEARS,
        months_and_services=False,
    )
    scope(command(_quote, "warehouse", "model"), build.BUILD_YEARS)

    sub = command(_publish, "warehouse", "url")
    scope(sub, build.BUILD_YEARS)
    sub.add_argument(
        "--properties",
        metavar="FILE",
        help="JSON file of JDBC properties, such as user and password",
    )

    sub = command(_stream, "warehouse", "feed", "folder")
    sub.add_argument(
        "table",
        choices=(
            "obt",
            "outcomes",
            "pickups",
            "splits",
            "quotes",
            "errors",
            "coefficients",
        ),
    )
    sub.add_argument(
        "--services", nargs="+", choices=ALL_SERVICES, default=ALL_SERVICES
    )
    sub.add_argument(
        "--every", help="such as '5 minutes' (default: take what has arrived, then end)"
    )
    sub.add_argument(
        "--model", metavar="FILE", help="a model saved by the train command"
    )

    sub = command(_plan)
    sub.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    sub.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelane").setLevel(logging.INFO)
    result = args.run(start_session(args.master, dict(args.conf)), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)
