"""Probabilistic record linkage (Fellegi and Sunter, 1969) without generating candidate pairs.

The model assumes each field is copied from the record's true match with probability *reliability*
and is otherwise drawn from the overall value distribution. A candidate's likelihood ratio against
a random record is then a product with one factor per field: ``miss + bonus`` if the values agree
and ``miss`` if not, where ``miss = 1 - reliability`` and ``bonus = reliability / value frequency``.

Expanding the sum of these ratios over all candidates gives one term per subset of the fields,
multiplied by the *number* of candidates that agree on that subset. The exact posterior can
therefore be computed from a few counts, regardless of block size.
"""

from collections.abc import Mapping, Sequence
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    log,
    struct,
    when,
)

from cohortgauge.operators.coverage import all_grains
from cohortgauge.operators.frames import explode_rows, alias_columns
from cohortgauge.operators.joins import lookup_join

_PRIOR_GRID = np.linspace(0.0, 0.999, 1000)


def with_frequencies(
    records: DataFrame, n_records: int, cardinalities: Mapping[str, int]
) -> DataFrame:
    """Add ``FIELD_frequency``: the probability that another record has the same field value.

    ``cardinalities`` gives each field's approximate number of values, used to smooth rare ones.
    """
    result = records
    for field, n_values in cardinalities.items():
        frequency = (count("*") / (n_records + n_values)).alias(f"{field}_frequency")
        result = lookup_join(
            result, records.groupBy(field).agg(frequency), [field], skewed_like=records
        )
    return result


def estimate_reliability(
    pairs: DataFrame, fields: Sequence[str], match_col: str
) -> dict[str, float]:
    """Estimate each field's chance-corrected agreement with the known match in struct ``match_col``."""
    estimates = {}
    for field in fields:
        smoothed_count = count(field) + 2
        agreement = (
            count_if(col(field) == col(f"{match_col}.{field}")) + 1
        ) / smoothed_count
        chance = coalesce(F.sum(f"{field}_frequency"), lit(0)) / smoothed_count
        estimates[field] = greatest((agreement - chance) / (1 - chance), lit(0.0))
    return pairs.agg(*alias_columns(**estimates)).first().asDict()


def score_candidates(
    records: DataFrame,
    candidates: DataFrame,
    record_id: str,
    candidate_id: str,
    trait: str,
    block: str,
    reliability: Mapping[str, float],
) -> DataFrame:
    """Sum the likelihood ratios of the candidates that share a record's blocking key ``block``.

    Return one row per record that has candidates, with the total ``all_weight``, the subtotal
    ``trait_weight`` for candidates whose boolean ``trait`` is true, and the ``best_weight``, ID and
    trait of the best candidate. Ties resolve to the lowest ID.
    """
    fields = [field for field in reliability if field != block]
    miss = {
        f: when(isnull(f), 1.0).otherwise(1 - value) for f, value in reliability.items()
    }
    bonus = {f: value / col(f"{f}_frequency") for f, value in reliability.items()}
    keys = {subset: _agreement_key(subset, fields) for subset in all_grains(*fields)}

    candidate_counts = (
        candidates.withColumn("_key", explode(array(*keys.values())))
        .groupBy(block, "_key")
        .agg(
            *alias_columns(
                size=count("*"), with_trait=count_if(trait), first=F.min(candidate_id)
            )
        )
    )
    agreement_ratios = {field: miss[field] + bonus[field] for field in reliability}
    terms = []
    for subset, key in keys.items():
        base_weight = prod(
            (miss[field] for field in fields if field not in subset), start=bonus[block]
        )
        term = prod((bonus[field] for field in subset), start=base_weight)
        ratio = prod((agreement_ratios[field] for field in subset), start=base_weight)
        terms.append({"_key": key, "term": term, "ratio": ratio})
    best_match = F.max(struct("ratio", "first", expr("with_trait = size AS has_trait")))
    return (
        lookup_join(
            records.select(record_id, block, explode_rows(*terms)),
            candidate_counts,
            [block, "_key"],
            "inner",
        )
        .groupBy(record_id)
        .agg(
            expr("sum(term * size) AS all_weight"),
            expr("sum(term * with_trait) AS trait_weight"),
            best_match["ratio"].alias("best_weight"),
            best_match["first"].alias(candidate_id),
            best_match["has_trait"].alias(trait),
        )
    )


def _agreement_key(subset: Sequence[str], fields: Sequence[str]) -> Column:
    """Build a struct join key with fields outside ``subset`` nulled; null if any in it is null."""
    not_null_sql = " AND ".join(f"`{field}` IS NOT NULL" for field in subset) or "true"
    fields_sql = ", ".join(f"if({f in subset}, `{f}`, NULL) AS `{f}`" for f in fields)
    return expr(f"if({not_null_sql}, struct({fields_sql}), NULL)")


def estimate_priors(
    records: DataFrame, group_col: str, ratio_col: str, n_candidates: int
) -> dict[str, float]:
    """Estimate the share of each group's records with a true match, by maximum likelihood.

    ``ratio_col`` holds a record's mean likelihood ratio over all candidates. Spark aggregates it
    into a log-scale histogram; ``group_col`` must have low cardinality.
    """
    histogram = records.groupBy(
        group_col, F.round(log(ratio_col), 2).alias("log_ratio")
    ).count()
    priors = {}
    for group, bins in histogram.toArrow().to_pandas().groupby(group_col):
        counts = bins["count"].to_numpy()
        ratios = np.exp(bins["log_ratio"].to_numpy())
        feasible_priors = _PRIOR_GRID[_PRIOR_GRID * counts.sum() <= n_candidates]
        priors[group] = float(
            feasible_priors[
                np.argmax(np.log1p(np.outer(feasible_priors, ratios - 1)) @ counts)
            ]
        )
    return priors
