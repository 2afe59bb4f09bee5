"""Tests that skew-aware joins match plain joins and produce balanced partitions."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from cohortgauge.functions.text import canonical_key
from cohortgauge.operators import audits, joins, skew
from cohortgauge.operators.frames import create_literal_df
from tests.comparison import (
    assert_same_rows,
    to_dicts,
    get_physical_plan,
    to_sorted_rows,
)


def make_skewed_df(spark, n_rows: int, hot: int = 7):
    """Build a DataFrame where a third of the rows have the hot key and a sixth have a null key."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot} WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(0, n_rows, 1, 32).selectExpr(key_expr, "id")


def make_even_keys_df(spark, n_rows: int):
    return (
        spark.range(n_rows)
        .filter("id % 2 = 0 OR id = 7")
        .selectExpr("id AS key", "-id AS value")
    )


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)


def test_hot_keys_are_split_in_proportion_to_frequency(spark, configure):
    configure("spark.sql.shuffle.partitions", 300)
    hot_keys = skew.find_hot_keys(make_skewed_df(spark, 300_000), "key")
    assert hot_keys == pytest.approx({7: 400, None: 200}, rel=0.03)
    assert skew.find_hot_keys(make_skewed_df(spark, 3_000), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    skewed_df = make_skewed_df(spark, 900)
    lookup_df = make_even_keys_df(spark, 900)
    salted_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert skew.SALT in get_physical_plan(salted_df)
    assert_same_rows(salted_df, skewed_df.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_key_across_partitions(spark, many_tasks):
    skewed_df = make_skewed_df(spark, 300_000)
    lookup_df = make_even_keys_df(spark, 300_000)
    assert get_max_partition_share(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_share(joins.lookup_join(skewed_df, lookup_df, ["key"])) < 0.1
    )


def test_lookup_join_spreads_hot_key_from_single_input_partition(spark, many_tasks):
    skewed_df = spark.range(0, 300_000, 1, 3).selectExpr(
        "if(id < 100000, 7, id) AS key", "id"
    )
    assert (
        get_max_partition_share(
            joins.lookup_join(skewed_df, make_even_keys_df(spark, 300_000), ["key"])
        )
        < 0.1
    )


def test_find_hot_keys_resamples_when_sample_is_too_small(spark, as_if_large):
    df = spark.range(10**8).filter("id % 100000 = 0").selectExpr("id % 3 AS key")
    assert skew.find_hot_keys(df, "key").keys() == {0, 1, 2}


def test_lookup_join_with_counts_balances_partitions_without_sampling(
    spark, many_tasks
):
    skewed_df = make_skewed_df(spark, 30_000).selectExpr(
        "key", "if(key <=> 7, 0, id) AS id"
    )
    joined_df = joins.lookup_join_with_counts(
        skewed_df, make_even_keys_df(spark, 30_000), "key", "count"
    )
    expected_groups = skewed_df.join(
        make_even_keys_df(spark, 30_000), "key", "left"
    ).groupBy("key", "id", "value")
    assert_same_rows(
        joined_df.select("key", "id", "value", "count"), expected_groups.count()
    )
    assert get_max_partition_share(joined_df) < 0.1


def test_lookup_join_respects_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 10_000)
    skewed_df = make_skewed_df(spark, 900)
    assert "Broadcast" in get_physical_plan(
        joins.lookup_join(skewed_df, make_even_keys_df(spark, 100), ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(skewed_df, make_even_keys_df(spark, 100_000), ["key"])
    )


def test_join_all_matches_allows_hot_keys_on_both_sides(spark, as_if_large):
    left_df = make_skewed_df(spark, 900)
    right_df = make_skewed_df(spark, 600, hot=8).toDF("key", "other")
    expected_df = left_df.join(right_df, "key", "left")
    assert_same_rows(joins.join_all_matches(left_df, right_df, "key"), expected_df)


def test_join_all_matches_spreads_right_side_hot_key(spark, many_tasks):
    joined_df = joins.join_all_matches(
        make_even_keys_df(spark, 300_000), make_skewed_df(spark, 300_000), "key"
    )
    assert get_max_partition_share(joined_df) < 0.1


def test_flag_members_ignores_duplicate_and_null_members(spark):
    df = create_literal_df(spark, [["a"], ["b"], [None]], "key string")
    members_df = create_literal_df(spark, [["a"], ["a"], [None]], "id string")
    flagged_df = joins.flag_members(df, members_df, "key", "is_member")
    assert to_sorted_rows(flagged_df) == [("a", True), ("b", False), (None, False)]


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_literal_df(spark, [[None], [1]], "key int")
    right_df = create_literal_df(spark, [[None, "found"]], "key int, value string")
    assert to_sorted_rows(joins.null_safe_join(left_df, right_df, ["key"])) == [
        (1, None),
        (None, "found"),
    ]


def test_audit_counts_fan_out_without_materialising_join(spark):
    keys_df = spark.range(1_000_000).select(lit("shared"))
    [audit] = to_dicts(audits.audit_left_join(keys_df, keys_df))
    assert (audit["n_joined"], audit["max_matches"], audit["rows_kept"]) == (
        10**12,
        10**6,
        False,
    )


def test_key_cleaning_audit_separates_exact_gained_and_ambiguous_matches(spark):
    left_df = create_literal_df(
        spark, [["A"], ["a "], ["b\t"], ["c"], [" "], [None]], "key string"
    )
    right_df = create_literal_df(
        spark, [["A"], ["B"], ["b"], [""], [None]], "key string"
    )
    assert to_dicts(audits.audit_key_cleaning(left_df, right_df, canonical_key)) == [
        {"n_left": 6, "n_matched": 1, "n_gained": 2, "n_ambiguous": 1}
    ]
