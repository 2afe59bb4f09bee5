"""Joins that handle data skew caused by hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cohortgauge.operators import skew
from cohortgauge.operators.frames import alias_columns, union_by_name


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``df`` may be skewed on the first join key.

    ``lookup_df`` is broadcast if it passes the size check. Otherwise ``df`` is sampled to detect
    hot keys, and only those are salted. If ``df`` is expensive to compute, pass a cheaper DataFrame
    to sample as ``skewed_like``, such as its upstream input.
    """
    if skew.can_broadcast(lookup_df):
        # Without the hint, Spark may still shuffle on the hot key to avoid a later shuffle.
        return df.join(broadcast(lookup_df), list(keys), how)
    key = keys[0]
    hot_keys = skew.find_hot_keys(df if skewed_like is None else skewed_like, key)
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    salted = skew.add_salt(df, key, hot_keys)
    replicated = skew.replicate_for_salts(lookup_df, key, hot_keys)
    return salted.join(replicated, [*keys, skew.SALT], how).drop(skew.SALT)


def lookup_join_with_counts(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Perform a single-pass left join for narrow rows that will only be counted.

    Each output row represents ``count_col`` input rows. Unless ``lookup_df`` can be broadcast,
    identical rows are pre-aggregated and null keys are salted by row hash, so no sampling is needed.
    """
    if skew.can_broadcast(lookup_df):
        return df.withColumn(count_col, lit(1)).join(broadcast(lookup_df), key, "left")
    salt = when(isnull(key), F.hash(*df.columns)).otherwise(0)
    aggregated = df.groupBy(*df.columns).agg(count("*").alias(count_col))
    # The struct keeps the salt in the shuffle key even though it is constant on the lookup side.
    left = aggregated.withColumn(skew.SALT, struct(key, salt.alias("lane")))
    right = lookup_df.dropna(subset=key).withColumn(
        skew.SALT, struct(key, lit(0).alias("lane"))
    )
    return left.join(right.drop(key), skew.SALT, "left").drop(skew.SALT)


def join_all_matches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a left join that keeps every match and handles hot keys on either side.

    Keys that are hot in ``right`` always match, so they use an inner join with the sides swapped.
    """
    hot_keys = (
        {}
        if skew.can_broadcast(right)
        else skew.find_hot_keys(right.dropna(subset=key), key)
    )
    if not hot_keys:
        return lookup_join(left, right, [key])
    is_hot = skew.salt_bucket_count(key, hot_keys) > 1
    non_hot_joined = lookup_join(left.filter(~is_hot), right.filter(~is_hot), [key])
    return union_by_name(
        [
            non_hot_joined,
            lookup_join(right.filter(is_hot), left.filter(is_hot), [key], "inner"),
        ]
    )


def flag_members(
    df: DataFrame,
    members: DataFrame,
    key: str,
    flag_col: str,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in the single-column ``members``.

    Duplicate members never cause fan-out, and null keys never match. Unless ``df`` already has
    only a few rows per key, pass ``skewed_like`` so that ``lookup_join`` salts hot keys.
    """
    member_keys = members.toDF(key).distinct().withColumn(flag_col, lit(True))
    if skewed_like is None:
        joined = df.join(member_keys, key, "left")
    else:
        joined = lookup_join(df, member_keys, [key], skewed_like=skewed_like)
    return joined.withColumn(flag_col, isnotnull(flag_col))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left or anti join with null-safe equality. Key columns appear once."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{right_aliases[key]}`" for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group into one partition.

    The totals are broadcast, so the keys must be known to have low cardinality.
    """
    return null_safe_join(
        df, broadcast(df.groupBy(*keys).agg(*alias_columns(**totals))), keys
    )
