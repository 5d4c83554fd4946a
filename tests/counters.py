"""Collect Spark input and shuffle metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics summed over stages run by any thread during the block, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
