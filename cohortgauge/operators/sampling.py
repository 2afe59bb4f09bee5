"""Deterministic sampling based on seeded hashes, unaffected by task retries and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from cohortgauge.operators.joins import null_safe_join
from cohortgauge.operators.ranking import top_n_per_group

_MANTISSA_BITS = 53


def hash_uniform(seed: int, *values: Column | str) -> Column:
    """Hash the seed and values to a uniformly distributed number in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *values), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def sample_without_replacement(
    size: int, population: Column, seed: int, key: Column
) -> Column:
    """Return an array of ``min(size, population)`` distinct integers from 1 to ``population``.

    Every ordered sample is equally likely, independently for each ``key``.
    """

    def draw_next(sampled: Column, step: Column) -> Column:
        rank_in_remaining = pmod(xxhash64(lit(seed), key, step), population - step) + 1
        next_value = aggregate(
            sort_array(sampled),
            rank_in_remaining,
            lambda acc, x: acc + (x <= acc).cast("long"),
        )
        return when(step < population, array_append(sampled, next_value)).otherwise(
            sampled
        )

    steps = sequence(lit(0), lit(size - 1))
    return aggregate(steps, array().cast("array<long>"), draw_next)


def sample_entities(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a ``fraction`` of non-null keys, sampled consistently across tables."""
    return df.filter(col(key).isNotNull() & (hash_uniform(seed, key) < fraction))


def sample_strata(
    df: DataFrame, key: str, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` distinct non-null keys uniformly from each stratum.

    Adds ``draw_no``, ``stratum_size`` and ``weight``, the inverse of the inclusion probability.
    """
    population = df.filter(col(key).isNotNull()).select(*strata, key).distinct()
    stratum_sizes = population.groupBy(*strata).agg(count("*").alias("stratum_size"))
    sampled = top_n_per_group(
        population, strata, [hash_uniform(seed, *strata, key), key], size, "draw_no"
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return null_safe_join(sampled, stratum_sizes, strata).select(
        *strata, "draw_no", key, "stratum_size", weight.alias("weight")
    )
