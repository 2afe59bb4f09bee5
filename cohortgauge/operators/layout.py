"""Repartitioning to avoid small files when writing partitioned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from cohortgauge.operators import skew
from cohortgauge.operators.joins import null_safe_join


def deduplicate_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Deduplicate rows and cluster each table partition into adjacent tasks in a single shuffle.

    Rows are range-partitioned by the partition columns and row hash, so a large table partition
    spans many tasks and the file count stays below tasks plus table partitions. This shuffle has no
    map-side aggregation, so heavily duplicated rows are removed first and one copy is added back.
    """
    if (hot_rows := skew.find_hot_rows(df)) is not None:
        df = null_safe_join(df, broadcast(hot_rows), df.columns, "anti").union(hot_rows)
    hashed = df.withColumn("_bucket", xxhash64(*df.columns))
    return (
        hashed.repartitionByRange(*partition_by, "_bucket").distinct().drop("_bucket")
    )
