"""Parse the zone lookup and enrich trips with zone names.

The zone table has no unique key, so a duplicate id fans out the matching trips, as in any SQL join.
:func:`audit_zone_join` reports the affected ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions import casts
from farelane.functions.codes import text_or_unknown
from farelane.functions.sql import with_columns, aliased_columns, select_expressions
from farelane.operators.joins import join_lookup
from farelane.schemas import ZONE_SCHEMA, to_ddl

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def parse_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Parse zone rows from CSV lines, given as a ``line`` column and an ordering column ``line_no``.

    The first non-empty line is the header. Empty and missing fields become null, extra fields are dropped,
    and records with a non-integer id are kept with a null id.
    """
    non_empty_df = lines_df.filter("line != ''")
    header_line_no = non_empty_df.agg(F.min("line_no")).first()[0]
    record_col = F.from_csv(
        "line", to_ddl(dict.fromkeys(ZONE_SCHEMA, "string")), _CSV_OPTIONS
    ).alias("record")
    column_exprs = {name: f"nullif(record.{name}, '')" for name in ZONE_SCHEMA}
    column_exprs["locationid"] = casts.parse_integer("record.locationid")
    return select_expressions(
        non_empty_df.filter(F.col("line_no") > header_line_no).select(record_col),
        **column_exprs,
    )


def add_zone_names(trips_df: DataFrame, zones_df: DataFrame, side: str) -> DataFrame:
    """Add ``{side}_zone`` and ``{side}_borough`` for side ``pu`` or ``do``, keeping unmatched trips."""
    zone_col = f"{side}_zone"
    borough_col = f"{side}_borough"
    lookup_df = zones_df.selectExpr(
        f"locationid AS {side}_location_id",
        f"zone AS {zone_col}",
        f"borough AS {borough_col}",
    )
    joined_df = join_lookup(trips_df, lookup_df, [f"{side}_location_id"])
    return with_columns(
        joined_df,
        **{
            zone_col: text_or_unknown(zone_col),
            borough_col: text_or_unknown(borough_col),
        },
    )


def add_pickup_dropoff_zones(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add the zone and borough of both the pickup and the dropoff."""
    return add_zone_names(add_zone_names(trips_df, zones_df, "pu"), zones_df, "do")


def audit_zone_join(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Report location ids that would cause missing zone names or duplicate trips in the zone join."""
    locations_df = trips_df.selectExpr(
        "stack(2, 'pickup', pu_location_id, 'dropoff', do_location_id) AS (side, location_id)"
    )
    trip_counts_df = locations_df.groupBy("side", "location_id").agg(
        *aliased_columns(trips="count(*)")
    )
    lookup_stats_df = zones_df.groupBy(*aliased_columns(location_id="locationid")).agg(
        *aliased_columns(
            lookup_rows="count(*)", unnamed="any(zone IS NULL OR borough IS NULL)"
        )
    )
    problem_expr = """CASE WHEN location_id IS NULL THEN 'null_id'
                      WHEN lookup_rows IS NULL THEN 'unmatched'
                      WHEN lookup_rows > 1 THEN 'repeated'
                      WHEN unnamed THEN 'unnamed' END"""
    return (
        trip_counts_df.join(lookup_stats_df, "location_id", "left")
        .select(
            "side",
            "location_id",
            "trips",
            *aliased_columns(
                lookup_rows="coalesce(lookup_rows, 0)", problem=problem_expr
            ),
        )
        .filter("problem IS NOT NULL")
    )
