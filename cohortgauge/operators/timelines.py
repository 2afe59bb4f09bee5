"""Operators on per-entity event timelines.

Each operator first aggregates events to one row per entity and day. Window partitions are then
bounded by the number of days, even for a placeholder ID with billions of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
)

from cohortgauge.operators.frames import alias_columns, union_by_name
from cohortgauge.operators.joins import lookup_join


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_date: str,
    event_date: str,
    prefer: Sequence[Column | str],
) -> DataFrame:
    """Left join each row to the latest event with the same key on or before its date.

    Same-day ties are broken by the highest ``prefer`` value. Rows and events are unioned into one
    timeline per key to avoid a many-to-many join.
    """
    payload = [name for name in events.columns if name != key]
    candidates = events.select(
        key,
        *alias_columns(
            _day=col(event_date), _event=struct(*payload), _rank=struct(*prefer)
        ),
    )
    lookup_dates = df.select(key, *alias_columns(_day=col(row_date), _asked=lit(True)))
    daily = (
        union_by_name([candidates, lookup_dates])
        .dropna(subset=[key, "_day"])
        .groupBy(key, "_day")
        .agg(*alias_columns(_event=max_by("_event", "_rank"), _asked=bool_or("_asked")))
    )
    latest = last("_event", ignorenulls=True).over(
        Window.partitionBy(key).orderBy("_day")
    )
    matches = (
        daily.withColumn("_event", latest)
        .filter("_asked")
        .withColumnRenamed("_day", row_date)
    )
    return lookup_join(df, matches, [key, row_date]).select(*df.columns, "_event.*")


def merge_intervals(
    df: DataFrame, key: str, start: str, end: str, count_col: str
) -> DataFrame:
    """Transitively merge overlapping date intervals per key and count the source intervals.

    Both bounds are inclusive. An interval that starts the day after another ends is not merged.
    """
    daily = df.groupBy(key, start).agg(
        F.max(end).alias(end), count("*").alias(count_col)
    )
    window = Window.partitionBy(key).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_start = when(prev_max_end.isNull() | (prev_max_end < col(start)), col(start))
    return (
        daily.withColumn("_opening", merged_start)
        .withColumn(start, F.max("_opening").over(window))
        .groupBy(key, start)
        .agg(F.max(end).alias(end), F.sum(count_col).alias(count_col))
    )


def summarise_timelines(
    df: DataFrame, key: str, day: str, **counts: Column
) -> DataFrame:
    """Return ``counts``, ``first_day``, ``last_day`` and ``longest_gap_days`` for each key.

    ``counts`` must be additive. Events with a null date are counted but don't affect dates or gaps.
    """
    daily = df.groupBy(key, day).agg(*alias_columns(**counts))
    prev_day = lag(day).over(Window.partitionBy(key).orderBy(day))
    return (
        daily.withColumn("_gap", datediff(day, prev_day))
        .groupBy(key)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            *alias_columns(
                first_day=F.min(day),
                last_day=F.max(day),
                longest_gap_days=F.max("_gap"),
            ),
        )
    )
