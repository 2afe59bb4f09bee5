"""Data profiling: null counts, duplicate values and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    min_by,
    pmod,
    struct,
    trim,
    when,
    xxhash64,
)

from cohortgauge.functions.measures import sum_if
from cohortgauge.operators.frames import fill_missing_keys, alias_columns

_BUCKETS = 8192


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank and distinct counts and most frequent value.

    Values are compared as strings, and ties for the most frequent value are broken in code point
    order. All columns share one scan and one shuffle of value counts.
    """
    string_df = df.selectExpr(
        *(f"CAST(`{name}` AS STRING) AS `{name}`" for name in df.columns)
    )
    unpivoted = string_df.unpivot([], df.columns, "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("n"))
    value, n = col("value"), col("n")
    is_not_null = value.isNotNull()
    measures = dict(
        n_rows=F.sum(n),
        n_null=sum_if(~is_not_null, n),
        n_blank=sum_if(trim(value) == "", n),
        n_distinct=count(value),
        n_repeated=count_if(is_not_null & (n > 1)),
        top_value=min_by(value, when(is_not_null, struct(-n, value))),
        top_count=F.max(when(is_not_null, n)),
    )
    return fill_missing_keys(
        counts.groupBy("column_name").agg(*alias_columns(**measures)),
        expected=[[name] for name in df.columns],
        keys="column_name string",
        zero=[name for name in measures if name != "top_value"],
    )


def find_heavy_hitters(
    df: DataFrame, value: str, by: Sequence[str], min_share: float
) -> DataFrame:
    """Return values with at least ``min_share`` of their group, with ``n`` and ``group_total``.

    The result is exact and avoids shuffling the long tail of values. The first pass counts rows
    per hash bucket. A heavy hitter's bucket must also meet the threshold, so the second pass only
    counts values in those buckets. Rows with a null value or group key are ignored.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie above 0 and be at most 1")
    rows = df.select(*by, value).dropna()
    rows = rows.withColumn("_bucket", pmod(xxhash64(value), lit(_BUCKETS)))
    is_heavy = col("n") / col("group_total") >= min_share
    heavy_buckets = (
        rows.groupBy(*by, "_bucket")
        .agg(count("*").alias("n"))
        .withColumn("group_total", F.sum("n").over(Window.partitionBy(*by)))
        .filter(is_heavy)
        .drop("n")
    )
    # Broadcast the heavy buckets: each group has at most 1 / min_share of them.
    return (
        rows.join(broadcast(heavy_buckets), [*by, "_bucket"])
        .groupBy(*by, value, "group_total")
        .agg(count("*").alias("n"))
        .filter(is_heavy)
        .select(*by, value, "n", "group_total")
    )
