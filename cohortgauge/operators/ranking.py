"""Per-group ranking and running totals that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from cohortgauge.operators.frames import alias_columns
from cohortgauge.sources.scratch import checkpoint_eagerly

_SUBGROUPS = 256


def nulls_last(value: Column) -> Column:
    """Return a sort key for ``top_row_per_group`` that sorts nulls last."""
    return struct(value.isNull(), value)


def top_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    highest: bool = False,
    **aggs: Column,
) -> DataFrame:
    """Return the lowest (or ``highest``) row per group, plus the group aggregates in ``aggs``.

    Uses an aggregate instead of a window, so each task shuffles only one row per group. Nulls
    sort lowest. ``order_by`` should break all ties between distinct rows.
    """
    agg_fn = max_by if highest else min_by
    values = struct(*(name for name in df.columns if name not in keys))
    top_rows = df.groupBy(*keys).agg(
        *alias_columns(_best=agg_fn(values, struct(*order_by)), **aggs)
    )
    return top_rows.select(*keys, "_best.*", *aggs)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle if ``n`` is at most
    ``windowGroupLimitThreshold``. For larger ``n``, salted subgroups are limited first.
    """

    def limit_per_group(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, pmod(xxhash64(*df.columns), lit(_SUBGROUPS)))
    return limit_per_group(df, *keys)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Add running totals in ascending ``order_by`` order, for groups of any size.

    ``running`` is the inclusive cumulative sum of ``amount_col``, ``group_total`` is its group sum,
    and ``following`` is the next row's value of the first ``order_by`` column. Key and sort columns
    must be non-null and uniquely identify a row. Without keys, the whole table is one group.

    Rows are range-partitioned evenly and summed within each partition. Groups that span
    partitions are then corrected using one summary row per group and partition.
    """
    partitioned = checkpoint_eagerly(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    summaries = partitioned.groupBy(*keys, "_range").agg(
        *alias_columns(_sum=F.sum(amount_col), _first=F.min(order_by[0]))
    )
    group_window = Window.partitionBy(*keys)
    ordered_group_window = group_window.orderBy("_range")
    corrections = summaries.select(
        *keys,
        "_range",
        *alias_columns(
            _before=F.sum("_sum").over(ordered_group_window) - col("_sum"),
            _total=F.sum("_sum").over(group_window),
            _next=lead("_first").over(ordered_group_window),
            _straddles=count("*").over(group_window) > 1,
        ),
    ).filter("_straddles")

    local_window = Window.partitionBy(*keys, "_range")
    ordered_local_window = local_window.orderBy(*order_by)
    # Only a partition's first and last groups can cross a boundary: at most two corrections each.
    return partitioned.join(broadcast(corrections), [*keys, "_range"], "left").select(
        *df.columns,
        *alias_columns(
            running=F.sum(amount_col).over(ordered_local_window)
            + coalesce("_before", lit(0)),
            group_total=coalesce("_total", F.sum(amount_col).over(local_window)),
            following=coalesce(lead(order_by[0]).over(ordered_local_window), "_next"),
        ),
    )
