"""Helpers to simulate application and executor failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from cohortgauge.sources import filesystem


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_marker(containing: str = "") -> Iterator[None]:
    """Simulate a crash after data is written but before its marker file is created.

    Only markers whose path includes the substring ``containing`` are affected.
    """
    original_touch = filesystem.touch

    def touch_or_fail(spark, path: str) -> None:
        if containing in path:
            raise Stopped(path)
        original_touch(spark, path)

    with mock.patch.object(filesystem, "touch", touch_or_fail):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss in a local session by removing shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
