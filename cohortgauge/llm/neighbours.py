"""Pair each document with its predecessor in id order, shuffling the texts only once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    lag,
    lit,
    posexplode,
    spark_partition_id,
)

from cohortgauge.llm.tasks import CachedBroadcast
from cohortgauge.operators.frames import alias_columns

_MIN_ID = -(2**63)


def with_neighbour(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``neighbour``, the text of the previous document by id.

    The order wraps around: the first document's neighbour is the last, and a single document is its
    own neighbour. Ids are integers, with nulls first. Rows with the same id share a partition and
    are ordered by text. Null text is treated as empty and other columns are ignored. Empty input
    returns an empty DataFrame.

    Ids are range-partitioned evenly, and each range gets a copy of the previous range's last
    document so that the lag works across partition boundaries.
    """
    rows = docs.select(*alias_columns(doc_id=col(doc_id), text=coalesce(text, lit(""))))
    key = coalesce(col("doc_id").cast("long"), lit(_MIN_ID))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.select(key.alias("key")).repartitionByRange(n_partitions, "key")
    ranges = (
        ranges.withColumn("range", spark_partition_id()).groupBy("range").max("key")
    )
    upper_bounds = np.unique(ranges.toArrow()["max(key)"])
    broadcast_bounds = CachedBroadcast(docs.sparkSession, upper_bounds)

    @arrow_udf("array<int>")
    def assign_ranges(keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(broadcast_bounds.value, keys)
        candidates = np.column_stack(
            [range_ids, (range_ids + 1) % len(broadcast_bounds.value)]
        ).astype(np.int32)
        mask = np.column_stack(
            [
                np.ones(len(range_ids), bool),
                broadcast_bounds.value[range_ids] == np.asarray(keys),
            ]
        )
        return pa.ListArray.from_arrays(
            np.append(0, mask.sum(axis=1).cumsum()), candidates[mask]
        )

    exploded = rows.select(
        "*", posexplode(assign_ranges(key)).alias("is_lent", "range")
    )
    window = Window.partitionBy("range").orderBy(desc("is_lent"), "doc_id", "text")
    return (
        exploded.repartitionById(max(len(upper_bounds), 1), "range")
        .withColumn("neighbour", lag("text").over(window))
        .filter("is_lent = 0")
        .select("doc_id", "text", "neighbour")
    )
