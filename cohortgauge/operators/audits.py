"""Join audits that measure unmatched rows and fan-out from row counts per key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, lit

from cohortgauge.functions.measures import total, sum_if
from cohortgauge.operators.frames import alias_columns, union_by_name


def _count_rows_per_key(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Count the left rows (``n``) and matching right rows (``matches``) for each ``key``."""
    combined = union_by_name(
        keys.toDF("key").withColumn("is_left", lit(is_left))
        for keys, is_left in ((left_keys, True), (right_keys.dropna(), False))
    )
    is_left = col("is_left")
    return combined.groupBy("key").agg(
        *alias_columns(n=count_if(is_left), matches=count_if(~is_left))
    )


def audit_left_join(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return a one-row summary of a left join of two single-column tables, without running it.

    Both sides are aggregated to counts per key, so many-to-many matches are counted by
    multiplication instead of being materialised.
    """
    key_counts = _count_rows_per_key(left_keys, right_keys)
    matches = col("matches")
    audit = key_counts.filter("n > 0").agg(
        *alias_columns(
            n_left=total("n"),
            n_null_key=sum_if(col("key").isNull(), "n"),
            n_unmatched=sum_if(matches == 0, "n"),
            n_multiplied=sum_if(matches > 1, "n"),
            n_joined=total(col("n") * greatest(matches, lit(1))),
            max_matches=coalesce(F.max(matches), lit(0)),
        )
    )
    return audit.withColumn("rows_kept", col("n_joined") == col("n_left"))


def audit_key_cleaning(
    left_keys: DataFrame, right_keys: DataFrame, clean_key: Callable[[str], Column]
) -> DataFrame:
    """Return a one-row summary of the extra left rows matched by cleaning both sides' string keys.

    A new match is ambiguous if several right keys share its cleaned value. Keys that become null
    or empty produce no new matches.
    """
    has_match = col("matches") > 0
    cleaned = _count_rows_per_key(left_keys, right_keys).groupBy(
        clean_key("key").alias("key")
    )
    cleaned = cleaned.agg(
        *alias_columns(
            n=F.sum("n"), matched=sum_if(has_match, "n"), spellings=count_if(has_match)
        )
    )
    potential_matches = expr("if(key != '', n - matched, 0)")
    return cleaned.agg(
        *alias_columns(
            n_left=total("n"),
            n_matched=total("matched"),
            n_gained=sum_if(col("spellings") > 0, potential_matches),
            n_ambiguous=sum_if(col("spellings") > 1, potential_matches),
        )
    )
