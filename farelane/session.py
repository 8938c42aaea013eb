"""SparkSession setup tuned for the jobs. The library also works with any caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The jobs reuse wide projections, which would be recompiled with the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column costs more than planning a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    # Each task writes few monthly partitions, so it can keep a writer open for each and avoid a sort and spill.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Initializing ICU case mappings adds seconds to the first ``lower`` call, which is only needed for column names.
    "spark.sql.icu.caseMappings.enabled": "false",
}

CLUSTER_DEFAULTS = {
    # Deduplication shuffles the whole modelling dataset. Start with many partitions and let AQE coalesce small ones.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using ``spark-submit``, which sets it.

    ``settings`` take highest precedence, and SQL options set by the cluster override the module defaults.
    """
    builder = SparkSession.builder.appName("farelane").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    is_local = spark.sparkContext.master.startswith("local")
    existing_conf = spark.conf.getAll
    for name, value in (
        SQL_DEFAULTS if is_local else SQL_DEFAULTS | CLUSTER_DEFAULTS
    ).items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark
