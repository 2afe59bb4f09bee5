"""Tests comparing ranking operators with the plain window functions they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead

from cohortgauge.operators.frames import create_literal_df
from cohortgauge.operators.ranking import (
    top_row_per_group,
    nulls_last,
    with_running_totals,
    top_n_per_group,
)
from tests.comparison import assert_same_rows, get_physical_plan, to_sorted_rows


@pytest.fixture
def events(spark):
    """Return skewed events with half of the rows on one key and many ties on time."""
    return spark.range(2000).selectExpr(
        "if(id % 2 = 0, 100, id % 301) AS key",
        "id % 5 AS time",
        "id",
        "id % 3 AS amount",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_across_range_partitions(events, configure, keys):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("time", "id")
    expected_df = events.withColumns(
        {
            "running": F.sum("amount").over(ordered_window),
            "group_total": F.sum("amount").over(group_window),
            "following": lead("time").over(ordered_window),
        }
    )
    assert_same_rows(
        with_running_totals(events, keys, ["time", "id"], "amount"), expected_df
    )


@pytest.mark.parametrize(
    ("limit_threshold", "early_trim"), [(1000, "Partial"), (-1, "xxhash64")]
)
def test_top_n_per_group_limits_rows_before_shuffle(
    events, configure, limit_threshold, early_trim
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", limit_threshold)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    top_df = top_n_per_group(events, ["key"], [desc("id")], 3, "rank")
    assert early_trim in get_physical_plan(top_df)
    assert_same_rows(top_df, events.withColumn("rank", row_number).filter("rank <= 3"))


def test_top_row_per_group_sorts_nulls_first_by_default(spark):
    df = create_literal_df(spark, [(1, None), (1, 5), (1, 9)], "key int, value int")
    assert to_sorted_rows(top_row_per_group(df, ["key"], ["value"])) == [(1, None)]
    assert to_sorted_rows(
        top_row_per_group(df, ["key"], [nulls_last(col("value"))])
    ) == [(1, 5)]
    assert to_sorted_rows(
        top_row_per_group(df, ["key"], ["value"], highest=True, n=count("*"))
    ) == [(1, 9, 3)]
