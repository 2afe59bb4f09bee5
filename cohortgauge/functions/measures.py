"""Sums, ratios and chart labels with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    try_divide,
    when,
)


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum the non-null values in rows matching a condition, returning 0 if there are none."""
    return total(when(condition, col(value) if isinstance(value, str) else value))


def strict_sum(value: Column | str) -> Column:
    """Sum the values in a group, returning null if any value is null."""
    return when(count(value) == count("*"), F.sum(value))


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is null or zero."""
    return try_divide(col(numerator) * 100.0, denominator)


def percent_label(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half-even to one decimal place.

    Decimal division preserves exact rounding ties such as 1/2000, which doubles cannot represent.
    """
    ratio = try_divide(
        col(numerator).cast("decimal(19,0)"), col(denominator).cast("decimal(19,0)")
    )
    return (bround(ratio, 3) * 100).cast("double")


def logit(probability: Column) -> Column:
    """Convert a probability to log odds."""
    return log(probability) - log1p(-probability)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
