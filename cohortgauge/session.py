"""Build a Spark session with the recommended settings for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    # Capturing the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and executor sizing are left to ``spark-submit``."""
    options = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("cohortgauge").config(map=options).getOrCreate()
