"""Fault injection helpers that simulate cluster failures."""

from contextlib import AbstractContextManager
from typing import Literal
from unittest.mock import patch

from pyspark.sql import SparkSession

from spendcast.sources.folders import Folder


def inject_commit_failure(when: Literal["before", "after"]) -> AbstractContextManager:
    """Fail after a batch's data files are written, either just before or just after writing its commit marker."""
    original_mark = Folder.mark

    def mark_with_failure(folder: Folder, marker: str) -> None:
        is_batch_marker = marker[0].isdigit()
        if when == "after" or not is_batch_marker:
            original_mark(folder, marker)
        if is_batch_marker:
            raise InterruptedError("stopped by the test")

    return patch.object(Folder, "mark", mark_with_failure)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
