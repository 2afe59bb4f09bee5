"""Temporary configuration overrides for the shared Spark session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from cohortgauge.operators import skew


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply Spark settings and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def planned_as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force shuffle joins and hot-key salting so that small inputs are planned like large ones."""
    with (
        changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        mock.patch.object(skew, "HARMLESS_BYTES", 0),
    ):
        yield
