"""Collect per-stage input and shuffle read metrics from the Spark status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    """The number of rows a stage read from files and the shuffle bytes read by each task."""

    rows_read: int
    shuffled_bytes: list[int]


@contextmanager
def watched_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    scala_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = scala_context.dagScheduler().nextStageId()
    yield stages
    scala_context.listenerBus().waitUntilEmpty()
    status_store = scala_context.statusStore()
    for stage_id in range(first_stage_id, scala_context.dagScheduler().nextStageId()):
        tasks = status_store.taskList(stage_id, 0, 10_000)
        task_metrics = (tasks.apply(n).taskMetrics().get() for n in range(tasks.size()))
        shuffle_read_bytes = [
            metrics.shuffleReadMetrics().localBytesRead() for metrics in task_metrics
        ]
        if shuffle_read_bytes:
            stages.append(
                StageMetrics(
                    status_store.lastStageAttempt(stage_id).inputRecords(),
                    shuffle_read_bytes,
                )
            )
