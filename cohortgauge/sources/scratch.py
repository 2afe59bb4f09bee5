"""Materialise intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder: executors on other machines could
    not see it.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortgauge-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/cohortgauge-{uuid.uuid4().hex}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialise ``df`` immediately and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_eagerly``, but via Parquet, so later plans get accurate size statistics.

    Use this in loops: a checkpoint retains the old size estimate, which each join multiplies.
    """
    staging_dir = new_scratch_path(df.sparkSession)
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)
