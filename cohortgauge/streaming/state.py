"""Stateful stream deduplication that combines duplicates before the shuffle to avoid skew."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    explode,
    lit,
    struct,
    udf,
    when,
)

from cohortgauge.operators.frames import explode_rows, alias_columns


def _current_batch_id(spark: SparkSession) -> Column:
    """Return the current micro-batch ID, which Spark exposes to tasks but not to SQL.

    The UDF runs in a scalar subquery in each batch, so stream rows are not serialized to Python.
    """

    def get_batch_id() -> int:
        return int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))

    return spark.range(1, numPartitions=1).select(udf(get_batch_id, "long")()).scalar()


def flag_first_occurrences(
    stream: DataFrame,
    keys: Sequence[str],
    bucketed_col: str | None = None,
    **conditions: Column
) -> DataFrame:
    """Flag the conditions each key in a micro-batch meets for the first time (update mode).

    Partial aggregation combines each key's rows before the shuffle. The state stores the ID of the
    first batch that met each condition and of the key's latest batch, which is the current one.
    Batch IDs increase monotonically and are stable on replay, so no timestamps are needed.

    State store cost scales with row count, so keys that differ only in ``bucketed_col`` can share
    one state row (a bucket). A key is then emitted once per newly met condition. Keep buckets
    small: each is rewritten in full and has an entry for every batch in which a key appeared.
    """
    df = stream.withColumn("_batch", _current_batch_id(stream.sparkSession))
    if bucketed_col:
        return _flag_first_occurrences_in_buckets(df, keys, bucketed_col, conditions)
    batch_id = col("_batch")
    flags = {
        name: F.min(when(cond, batch_id)).eqNullSafe(F.max(batch_id))
        for name, cond in conditions.items()
    }
    return df.groupBy(*keys).agg(*alias_columns(**flags))


def _flag_first_occurrences_in_buckets(
    df: DataFrame, keys: Sequence[str], bucketed_col: str, conditions: dict[str, Column]
) -> DataFrame:
    bucket_keys = [name for name in keys if name != bucketed_col]
    occurrence = struct(
        *alias_columns(value=col(bucketed_col), batch=col("_batch"), **conditions)
    )
    buckets = df.groupBy(*bucket_keys).agg(
        *alias_columns(_sightings=collect_set(occurrence), _running=F.max("_batch"))
    )

    def find_new_matches(cond_name: str) -> dict[str, Column]:
        current = F.filter(
            "_sightings", lambda x: x[cond_name] & (x.batch == col("_running"))
        )
        previous = F.filter(
            "_sightings", lambda x: x[cond_name] & (x.batch < col("_running"))
        )
        flags = {name: lit(name == cond_name) for name in conditions}
        return {bucketed_col: array_except(current.value, previous.value), **flags}

    new_matches = buckets.select(
        *bucket_keys, explode_rows(*map(find_new_matches, conditions))
    )
    return new_matches.withColumn(bucketed_col, explode(bucketed_col)).select(
        *keys, *conditions
    )


def deduplicate_rows(stream: DataFrame, bucketed_col: str | None = None) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears (update mode)."""
    flagged = flag_first_occurrences(
        stream, stream.columns, bucketed_col, _is_new=lit(True)
    )
    return flagged.filter("_is_new").drop("_is_new")


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in append mode, which stream-stream joins require.

    Aggregations are not allowed here, so each Arrow batch is deduplicated before the shuffle instead.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
