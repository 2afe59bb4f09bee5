"""Hierarchical shrinkage estimates of outcome probabilities for partially labelled data.

A row's probability is the rate in its finest group, shrunk towards the parent group's rate; groups
with fewer known outcomes are shrunk more. The row's own outcome is excluded at every level
(leave-one-out) to prevent target leakage in labelled rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    to_json,
)

from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.sources.scratch import staged

# Clips probabilities away from 0 and 1 when billions of outcomes are identical.
_EPSILON = 1e-12


def with_held_out_rate(
    df: DataFrame,
    outcome_col: str,
    levels: Sequence[tuple[str, float]],
    prior: float,
    output_col: str,
) -> DataFrame:
    """Add the leave-one-out probability that the boolean ``outcome_col`` (null if unknown) is true.

    Each entry in ``levels`` gives a further grouping column and the pseudo-count weight of the
    parent group's rate. Top-level groups are shrunk towards ``prior``. Rates are computed from
    counts per value combination, so the columns should be categorical. ``df`` is scanned twice.
    """
    group_cols = [name for name, _ in levels]
    keyed = df.withColumn("_cell", to_json(struct(*group_cols, outcome_col)))
    cells = keyed.groupBy("_cell", *group_cols, outcome_col).agg(
        *alias_columns(_known=count(outcome_col), _true=count_if(outcome_col))
    )
    is_labelled = isnotnull(outcome_col)
    is_positive = col(outcome_col).eqNullSafe(True)
    rate = lit(prior)
    for depth, (_, weight) in enumerate(levels, start=1):
        window = Window.partitionBy(*group_cols[:depth])
        n_labelled = F.sum("_known").over(window) - is_labelled.cast("int")
        n_positive = F.sum("_true").over(window) - is_positive.cast("int")
        rate = (n_positive + weight * rate) / (n_labelled + weight)
    clipped_rate = least(greatest(rate, lit(_EPSILON)), lit(1 - _EPSILON))
    rates = staged(cells.select("_cell", clipped_rate.alias(output_col)))
    return lookup_join(keyed, rates, ["_cell"]).drop("_cell")
