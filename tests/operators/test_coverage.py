"""Tests for rate, subtotal and funnel aggregations."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from cohortgauge.operators.coverage import (
    Rate,
    all_grains,
    count_distinct_cube,
    count_funnel_stages,
    margins,
)
from cohortgauge.operators.frames import fill_missing_keys, create_literal_df
from cohortgauge.operators.profiling import find_heavy_hitters
from tests.comparison import to_sorted_rows

RATE = Rate("part", "whole")


def test_rates_are_pooled_from_counts_not_averaged(spark):
    counts_df = create_literal_df(
        spark, [("a", 1, 1), ("a", None, 9)], "group string, part int, whole int"
    )
    assert to_sorted_rows(RATE.pool(counts_df, ["group"])) == [("a", 1, 10, 0.1)]


def test_null_category_is_not_treated_as_subtotal(spark):
    counts_df = create_literal_df(
        spark, [(2011, None, 1), (2011, 5, 2)], "year int, band int, n int"
    )
    report_df = margins(counts_df, [["year"], ["year", "band"]], n=F.sum("n"))
    assert set(to_sorted_rows(report_df)) == {
        (2011, "All", 3),
        (2011, "5", 2),
        (2011, None, 1),
    }


def test_subtotals_count_distinct_entities(spark):
    rows = [(n % 7, n % 7 < 3, "ab"[n % 2], [None, 1, 2][n % 3]) for n in range(25)]
    df = create_literal_df(spark, rows, "id int, flag boolean, kind string, year int")
    expected_df = margins(
        df,
        all_grains("kind", "year"),
        flagged=count_distinct(when(col("flag"), col("id"))),
        n=count_distinct("id"),
    )
    report_df = count_distinct_cube(
        df, "id", {"kind": ["a", "b", "c"], "year": [1, 2]}, "flag"
    )
    assert to_sorted_rows(report_df) == to_sorted_rows(expected_df)


def test_funnel_stage_requires_all_previous_stages(spark):
    rows = [("x", True, True), ("x", True, None), ("x", False, True)]
    df = create_literal_df(spark, rows, "group string, first boolean, second boolean")
    stages = {"n_first": col("first"), "n_second": col("second")}
    assert to_sorted_rows(count_funnel_stages(df, stages, ["group"])) == [("x", 2, 1)]


def test_fill_missing_keys_preserves_unexpected_rows(spark):
    report_df = create_literal_df(
        spark, [(1, 5, 0.5), (None, 2, 1.0)], "year int, n int, rate double"
    )
    filled_df = fill_missing_keys(report_df, [[1], [2]], "year int", zero=["n"])
    assert to_sorted_rows(filled_df) == [(1, 5, 0.5), (2, 0, None), (None, 2, 1.0)]


def test_heavy_hitters_are_exact_at_threshold(spark):
    value_expr = "CASE WHEN id < 300 THEN -1 WHEN id < 599 THEN -2 WHEN id < 100000 THEN id END AS value"
    df = spark.range(120_000).selectExpr("'all' AS group", value_expr)
    assert to_sorted_rows(find_heavy_hitters(df, "value", ["group"], 0.003)) == [
        ("all", -1, 300, 100_000)
    ]
