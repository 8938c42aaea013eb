"""Reader for the taxi zone lookup CSV, which has a header and one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane import files
from farelane.operators.zones import parse_zone_lines
from farelane.runtime import create_local_df
from farelane.schemas import ZONE_SCHEMA, to_ddl

ZONE_FILE_NAME = "taxi_zone_lookup.csv"


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read zones from a CSV file. Return an empty DataFrame if the file is missing or has no records."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], to_ddl(ZONE_SCHEMA))
    # Spark assigns a single file's input splits to partitions in order, so the IDs follow line order.
    lines_df = spark.read.text(files.escape_glob(path))
    return parse_zone_lines(
        lines_df.selectExpr("monotonically_increasing_id() AS line_no", "value AS line")
    )
