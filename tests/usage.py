"""Collect per-task metrics from Spark's status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    """Metrics for one task. ``memory`` is the peak execution memory used for sorts, hash tables and joins."""

    stage: int
    rows_read: int
    rows_shuffled: int
    rows_written: int
    bytes_read: int
    bytes_spilled: int
    memory: int


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[TaskMetrics]]:
    """Yield a list that is populated on exit with metrics for the tasks that ran inside the block."""
    spark_context = spark.sparkContext._jsc.sc()
    status_store = spark_context.statusStore()
    to_java_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_stage() -> int:
        spark.range(0, 1, 1, 1).collect()
        spark_context.listenerBus().waitUntilEmpty()
        return max(to_java_list(status_store.jobsList(None).head().stageIds()))

    start_marker_id, tasks = run_marker_stage(), []
    yield tasks
    for stage_id in range(start_marker_id + 1, run_marker_stage()):
        for task in to_java_list(status_store.taskList(stage_id, 0, 10_000)):
            if task.taskMetrics().isDefined():
                metrics = task.taskMetrics().get()
                input_metrics = metrics.inputMetrics()
                shuffle_metrics = metrics.shuffleWriteMetrics()
                output_metrics = metrics.outputMetrics()
                row_counts = (
                    input_metrics.recordsRead(),
                    shuffle_metrics.recordsWritten(),
                    output_metrics.recordsWritten(),
                )
                tasks.append(
                    TaskMetrics(
                        stage_id,
                        *row_counts,
                        input_metrics.bytesRead(),
                        metrics.diskBytesSpilled(),
                        metrics.peakExecutionMemory(),
                    )
                )
