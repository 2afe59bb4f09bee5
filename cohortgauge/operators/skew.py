"""Hot key detection and salting for skewed joins."""

from collections.abc import Mapping
from math import ceil

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

SALT = "_salt"

# A column up to this size cannot overload a task, regardless of skew.
HARMLESS_BYTES = 2**20
_SAMPLE_ROWS = 200_000
_BYTES_PER_ROW = 100
# Key counts below this threshold may be sampling noise.
_MIN_SIGHTINGS = 100
# False positives cost nothing for hot rows, so a lower threshold is enough.
_MIN_ROW_SIGHTINGS = 10
# Keep salt buckets smaller than an average partition, as several may hash to the same one.
_PARTS_PER_TASK = 4

HotKeys = Mapping[object, int]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark derives from the input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_input_bytes(df: DataFrame) -> int:
    """Return the total input file size. Unlike the plan estimate, joins do not inflate it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _get_total_salt_buckets(df: DataFrame) -> int:
    return _PARTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Map each hot key, including null, to the number of salt buckets it needs.

    Bucket counts are proportional to each key's share of a sample, so the total is only a few per
    shuffle partition. Small columns are skipped. Otherwise the column is scanned once, with a
    sampling fraction estimated from the input size, and rescanned only if that is far too low.
    """
    keys = df.select(key)
    if estimate_size_bytes(keys) <= HARMLESS_BYTES:
        return {}
    n_buckets = _get_total_salt_buckets(df)
    fraction = _SAMPLE_ROWS * _BYTES_PER_ROW / max(_get_input_bytes(keys), 1)
    while True:
        # The rollup's grand total row holds the sample size and sorts first.
        key_counts = keys.sample(min(fraction, 1.0), seed=0).rollup(key)
        key_counts = key_counts.agg(
            count("*").alias("_n"), grouping(key).alias("_is_total")
        )
        ranked = key_counts.orderBy(desc("_is_total"), desc("_n"))
        rows = ranked.filter(f"_is_total = 1 OR _n >= {_MIN_SIGHTINGS}").take(
            1 + n_buckets // 2
        )
        n_sampled = rows[0]["_n"] if rows else 0
        if fraction >= 1 or n_sampled >= _SAMPLE_ROWS / 10:
            shares = {value: n / n_sampled for value, n, _ in rows[1:]}
            return {
                v: ceil(n_buckets * share)
                for v, share in shares.items()
                if n_buckets * share >= 2
            }
        fraction *= _SAMPLE_ROWS / max(n_sampled, 1)


def find_hot_rows(df: DataFrame) -> DataFrame | None:
    """Return the distinct rows with enough duplicates to skew a task, or None if there are none.

    The sample size is capped, which bounds the result. Broadcastable tables are not sampled.
    """
    if can_broadcast(df):
        return None
    fraction = min(_SAMPLE_ROWS * _BYTES_PER_ROW / max(_get_input_bytes(df), 1), 1.0)
    sample = df.sample(fraction, seed=0).orderBy(rand(1)).limit(_SAMPLE_ROWS).toArrow()
    row_counts = sample.group_by(df.columns).aggregate([([], "count_all")])
    min_count = max(len(sample) / _get_total_salt_buckets(df), _MIN_ROW_SIGHTINGS)
    hot_rows = row_counts.filter(pc.field("count_all") >= min_count).select(df.columns)
    return (
        df.sparkSession.createDataFrame(hot_rows, df.schema) if len(hot_rows) else None
    )


def salt_bucket_count(key: str, hot: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
    values = [value for value in hot if value is not None]
    n_buckets = when(isnull(key), hot.get(None, 1))
    if values:
        buckets_by_key = map_from_arrays(
            lit(values), lit([hot[value] for value in values])
        )
        n_buckets = n_buckets.when(col(key).isin(values), buckets_by_key[col(key)])
    return n_buckets.otherwise(1)


def add_salt(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Add a salt column that distributes each hot key's rows across its salt buckets.

    Hashing the row's values spreads a key within a partition, and hashing the partition ID spreads
    duplicate rows. Both are deterministic, so a task retried after executor loss sends every row
    to the same shuffle partition. All columns are read, so select the required ones first.
    """
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype
    ]
    row_hash = xxhash64(spark_partition_id(), *hashable_cols)
    return df.withColumn(SALT, pmod(row_hash, salt_bucket_count(key, hot)).cast("int"))


def replicate_for_salts(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Replicate hot key rows for every salt that ``add_salt`` may assign, dropping null keys."""
    salts = sequence(lit(0), salt_bucket_count(key, hot) - 1)
    return df.filter(isnotnull(key)).withColumn(SALT, explode(salts))
