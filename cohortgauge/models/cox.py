"""Cox proportional hazards model with time-varying categorical factors.

The partial likelihood depends only on the daily at-risk and death counts for each combination of
levels. Spark aggregates all spells into these counts once and groups them into blocks of days. Each
Newton iteration is then a single pass over the blocks, whose size does not grow with the number of
people. Memory usage is quadratic in the number of levels.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    unix_date,
)

from cohortgauge.operators.frames import explode_rows, create_literal_df, alias_columns
from cohortgauge.sources.scratch import staged

_BLOCK_DAYS = 256
_TOLERANCE = 1e-5
_MAX_PASSES = 100
# Cap each coefficient update, since Newton steps can be unstable far from the optimum.
_MAX_STEP = 2.0

Terms = dict[tuple[int, str | None], int]


def fit_cox(spells: DataFrame, factors: Sequence[str], ridge: float = 1.0) -> DataFrame:
    """Fit a Cox model and return ``person_days``, ``deaths`` and ``coefficient`` per factor level.

    A spell is an at-risk interval with constant levels from ``first_day`` to ``last_day`` inclusive.
    ``died`` indicates a death on ``last_day``. Null is treated as its own level. The coefficients
    maximise the partial log likelihood, using Breslow's method for ties, minus an L2 penalty of
    ``ridge / 2`` times their sum of squares. The penalty centres each factor's coefficients on 0,
    so their differences are log hazard ratios.
    """
    if ridge <= 0:
        raise ValueError("the ridge penalty must be positive")
    changes = staged(_aggregate_daily_changes(spells, factors))
    level_stats = (
        changes.select(
            posexplode("levels").alias("factor", "level"), "day", "entering", "deaths"
        )
        .groupBy("factor", "level")
        .agg(expr("-sum(entering * day)"), F.sum("deaths"))
        .orderBy("factor", "level")
        .collect()
    )
    terms = {
        (factor, level): index for index, (factor, level, *_) in enumerate(level_stats)
    }
    coefficients = (
        _maximise_likelihood(staged(_build_day_blocks(changes)), terms, ridge).tolist()
        if terms
        else []
    )
    return create_literal_df(
        spells.sparkSession,
        [
            (factors[row[0]], *row[1:], value)
            for row, value in zip(level_stats, coefficients)
        ],
        "factor string, level string, person_days bigint, deaths bigint, coefficient double",
    )


def _aggregate_daily_changes(spells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Aggregate the net risk set change (``entering``) and ``deaths`` by ``levels`` and ``day``."""
    first_day = unix_date("first_day")
    last_day = unix_date("last_day")
    zero = lit(0)
    events = explode_rows(
        {"day": first_day, "entering": lit(1), "deaths": zero},
        {"day": last_day, "entering": zero, "deaths": col("died").cast("int")},
        {"day": last_day + 1, "entering": lit(-1), "deaths": zero},
    )
    levels = array(*(col(name).cast("string") for name in factors)).alias("levels")
    return (
        spells.select(*factors, events)
        .filter("entering != 0 OR deaths > 0")
        .groupBy(*factors, "day")
        .agg(*alias_columns(entering=F.sum("entering"), deaths=F.sum("deaths")))
        .select(levels, "day", "entering", "deaths")
    )


def _build_day_blocks(changes: DataFrame) -> DataFrame:
    """Group changes into one row per block of days, carrying the risk set forward to its day 0."""
    first_day, last_day = changes.agg(F.min("day"), F.max("day")).first()
    block_changes = changes.withColumns(
        {
            "block": expr(f"(day - {first_day}) DIV {_BLOCK_DAYS}"),
            "day": (col("day") - first_day) % _BLOCK_DAYS,
        }
    )
    last_block = (last_day - first_day) // _BLOCK_DAYS
    carried_forward = (
        block_changes.filter(col("block") < last_block)
        .groupBy("levels", "block")
        .agg(*alias_columns(day=lit(0), entering=F.sum("entering"), deaths=lit(0)))
        .withColumn("block", explode(sequence(col("block") + 1, lit(last_block))))
    )
    changes_agg = collect_list(struct(*changes.columns)).alias("changes")
    return block_changes.unionByName(carried_forward).groupBy("block").agg(changes_agg)


def _maximise_likelihood(blocks: DataFrame, terms: Terms, ridge: float) -> np.ndarray:
    n_terms = len(terms)
    best = np.zeros(n_terms)
    best_objective = -np.inf
    step = np.zeros(n_terms)
    for _ in range(_MAX_PASSES):
        candidate = best + step
        partial_sums = blocks.mapInArrow(
            partial(_sum_block_statistics, terms, candidate), "sums binary"
        ).collect()
        sums = sum(np.frombuffer(buffer) for (buffer,) in sorted(partial_sums))
        objective = sums[0] - ridge * candidate @ candidate / 2
        if objective >= best_objective:
            gradient = sums[1 : 1 + n_terms] - ridge * candidate
            neg_hessian = sums[1 + n_terms :].reshape(
                n_terms, n_terms
            ) + ridge * np.eye(n_terms)
            best = candidate
            best_objective = objective
            step = np.linalg.solve(neg_hessian, gradient)
            step /= max(np.abs(step).max() / _MAX_STEP, 1)
        else:
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return best + step
    raise ArithmeticError(f"the hazard model did not settle in {_MAX_PASSES} passes")


def _sum_block_statistics(
    terms: Terms, coefficients: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = sum(
            _compute_block_statistics(terms, coefficients, block.values)
            for block in batch["changes"]
        )
        yield pa.record_batch({"sums": [sums.tobytes()]})


def _compute_block_statistics(
    terms: Terms, coefficients: np.ndarray, changes: pa.StructArray
) -> np.ndarray:
    """Return a block's log likelihood, gradient and negative Hessian as one flat array."""
    strata: dict[tuple, int] = {}
    combinations = map(tuple, changes.field("levels").to_pylist())
    stratum_ids = [strata.setdefault(levels, len(strata)) for levels in combinations]
    design = np.zeros((len(strata), len(terms)))
    for row, levels in enumerate(strata):
        design[row, [terms[term] for term in enumerate(levels)]] = 1

    entering, deaths = np.zeros((2, _BLOCK_DAYS, len(strata)))
    for counts, name in (entering, "entering"), (deaths, "deaths"):
        np.add.at(
            counts,
            (changes.field("day").to_numpy(), stratum_ids),
            changes.field(name).to_numpy(),
        )
    has_deaths = deaths.any(axis=1)
    daily_deaths = deaths.sum(axis=1)[has_deaths]
    observed = deaths.sum(axis=0)

    log_hazards = design @ coefficients
    risks = entering.cumsum(axis=0)[has_deaths] * np.exp(log_hazards)
    risk_weights = risks / risks.sum(axis=1, keepdims=True)
    expected = daily_deaths @ risk_weights
    means = risk_weights @ design
    log_likelihood = observed @ log_hazards - daily_deaths @ np.log(risks.sum(axis=1))
    neg_hessian = design.T * expected @ design - means.T * daily_deaths @ means
    return np.concatenate(
        [[log_likelihood], (observed - expected) @ design, neg_hessian.ravel()]
    )
