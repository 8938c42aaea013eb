"""Batch inference on landing trip files using a saved model. Requires no warehouse or training."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame

from farelane.clock import as_utc
from farelane.functions import rules
from farelane.functions.sql import with_columns, literal
from farelane.learning.quoting import FareModel
from farelane.operators.deliveries import LOAD_YEARS
from farelane.operators.splits import model_columns
from farelane.runtime import create_local_df
from farelane.schemas import ALL_MONTHS, SERVICES, to_ddl, service_months
from farelane.sources.landing import Landing, as_landing
from farelane.sources.raw_layer import RawLayer


def price_landing_trips(
    model_path: str,
    landing: Landing | str,
    zones_df: DataFrame,
    *,
    years: Iterable[int] = LOAD_YEARS,
    months: Iterable[int] = ALL_MONTHS,
) -> DataFrame:
    """Return the landing trips eligible for modelling, with the model's hyperparameters and ``predicted_total``.

    Duplicates are kept and files that fail validation are skipped. No shuffle is needed if the zone table is small.
    """
    spark = zones_df.sparkSession
    model, landing = FareModel.load(spark, model_path), as_landing(spark, landing)
    valid_deliveries = [
        delivery
        for delivery in landing.deliveries(service_months(years, months))
        if delivery.is_ok
    ]
    trips_by_service = {}
    for name, service in SERVICES.items():
        service_deliveries = [
            delivery for delivery in valid_deliveries if delivery.month.service == name
        ]
        empty_df = create_local_df(spark, [], to_ddl(service.raw_schema))
        trips_by_service[name] = (
            landing.raw_rows(name, service_deliveries, as_utc(None))
            if service_deliveries
            else empty_df
        )
    eligible_df = (
        RawLayer(trips_by_service, zones_df)
        .obt()
        .filter(rules.IS_ELIGIBLE)
        .selectExpr("pickup_datetime", *model_columns())
    )
    hyperparams = {
        name: f"double({literal(value)})"
        for name, value in asdict(model.candidate).items()
        if name != "family"
    }
    return model.predict(
        with_columns(eligible_df, family=literal(model.candidate.family), **hyperparams)
    )
