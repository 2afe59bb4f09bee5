"""Ridge-penalised logistic and Poisson regression on categorical factors, using Newton's method.

The input is pre-aggregated into cells with event and trial counts, so the source rows are scanned
once regardless of the iteration count. Every level has a coefficient, including null. This design
is collinear and identifiable only through the penalty; Newton's method still converges in a few
iterations, whereas gradient methods stall as the counts grow.

The highest-cardinality factor, such as a raw region code, stays distributed. Its levels are
independent given the other coefficients, so each task solves its levels exactly and returns Newton
terms for the other factors only. Neither the cells nor those levels are collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exp,
    get,
    inline,
    lit,
    struct,
)

from cohortgauge.functions.measures import logistic
from cohortgauge.operators.frames import explode_rows, create_literal_df, alias_columns
from cohortgauge.sources.scratch import checkpoint_eagerly

_TERMS_SCHEMA = "factor string, level string, trials bigint, coefficient double"
_MAX_STEPS = 200
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Family:
    """A GLM family, which maps the linear predictor to the event rate per trial."""

    link: Callable[[float], float]
    cumulant: Callable[[np.ndarray], np.ndarray]
    rate: Callable[[np.ndarray], np.ndarray]
    variance: Callable[[np.ndarray], np.ndarray]
    rate_column: Callable[[Column], Column]


LOGISTIC = Family(
    link=lambda rate: np.log(rate) - np.log1p(-rate),
    cumulant=lambda predictor: np.logaddexp(0, predictor),
    rate=lambda predictor: np.exp(-np.logaddexp(0, -predictor)),
    variance=lambda rate: rate * (1 - rate),
    rate_column=logistic,
)
POISSON = Family(np.log, np.exp, np.exp, variance=lambda rate: rate, rate_column=exp)


@dataclass(frozen=True)
class Model:
    """A fitted model: its ``terms`` and the input ``cells`` with their ``fitted_rate``.

    Each term has a ``factor`` (or ``intercept``), ``level``, ``trials`` and ``coefficient``.
    """

    terms: DataFrame
    cells: DataFrame


def fit(
    cells: DataFrame,
    factors: Sequence[str],
    events: str,
    trials: str,
    family: Family,
    penalty: float = 1.0,
) -> Model:
    """Minimise the negative log likelihood plus ``penalty / 2`` times the squared coefficients.

    The intercept is not penalised. A constant outcome has no optimum, so the model then has no
    terms and every cell gets the overall rate.
    """
    spark = cells.sparkSession
    cells = checkpoint_eagerly(cells)
    cardinalities = map(approx_count_distinct, factors)
    n_events, n_trials, *cardinalities = cells.agg(
        F.sum(events), F.sum(trials), *cardinalities
    ).first()
    overall_rate = n_events / n_trials if n_trials else 0.0
    if family.variance(overall_rate) == 0:
        constant_fit = cells.withColumn("fitted_rate", lit(overall_rate))
        return Model(create_literal_df(spark, [], _TERMS_SCHEMA), constant_fit)

    largest_factor = factors[np.argmax(cardinalities)]
    other_factors = [factor for factor in factors if factor != largest_factor]
    levels = (
        _collect_level_totals(cells, other_factors, trials) if other_factors else []
    )
    indices = [
        lit(0).alias("_intercept"),
        *(_coefficient_index(f, levels).alias(f) for f in other_factors),
    ]
    # A level has at most one cell for each combination of the other factors' levels.
    groups = checkpoint_eagerly(
        cells.groupBy(largest_factor).agg(
            *alias_columns(
                _design=collect_list(struct(events, trials, *indices)),
                _cells=collect_list(struct(*cells.columns)),
                _trials=F.sum(trials),
            )
        )
    )
    initial_beta = np.array([family.link(overall_rate)] + [0.0] * len(levels))
    beta = _minimise(
        lambda candidate: _aggregate_terms(groups, candidate, family, penalty),
        initial_beta,
        penalty,
    )

    @arrow_udf("double")
    def solve_effects(designs: pa.Array) -> pa.Array:
        return pa.array(_SolvedLevels(designs, beta, family, penalty).effects)

    solved = groups.withColumn("_effect", solve_effects("_design"))
    labels = [("intercept", None, n_trials), *levels]
    terms = create_literal_df(
        spark, [(*label, value) for label, value in zip(labels, beta)], _TERMS_SCHEMA
    )
    largest_factor_terms = solved.select(
        lit(largest_factor), col(largest_factor).cast("string"), "_trials", "_effect"
    )
    coefficients = lit(beta.tolist())
    predictor = sum((get(coefficients, index) for index in indices), col("_effect"))
    fitted = solved.select("_effect", inline("_cells")).select(
        *cells.columns, family.rate_column(predictor).alias("fitted_rate")
    )
    return Model(terms.union(largest_factor_terms), fitted)


def _collect_level_totals(
    cells: DataFrame, factors: Sequence[str], trials: str
) -> list[Row]:
    """Collect total trials per level in coefficient order: by factor, then level, nulls first."""
    labels = [
        {"factor": lit(name), "level": col(name).cast("string")} for name in factors
    ]
    totals = (
        cells.select(explode_rows(*labels), trials)
        .groupBy("factor", "level")
        .sum(trials)
    )
    return sorted(
        totals.collect(), key=lambda row: (row.factor, row.level is not None, row.level)
    )


def _coefficient_index(factor: str, levels: Sequence[Row]) -> Column:
    """Return the coefficient index for a cell's level of ``factor``; index 0 is the intercept."""
    index_by_level = {
        row.level: i for i, row in enumerate(levels, start=1) if row.factor == factor
    }
    non_null_levels = [level for level in index_by_level if level is not None]
    offset = max(index_by_level.values()) - len(non_null_levels)
    rank = array_position(
        lit(non_null_levels).cast("array<string>"), col(factor).cast("string")
    )
    return (coalesce(rank, lit(0)) + offset).cast("int")


class _SolvedLevels:
    """Optimal ``effects`` for a batch of the highest-cardinality factor's levels, given ``beta``."""

    def __init__(
        self, designs: pa.Array, beta: np.ndarray, family: Family, penalty: float
    ):
        self._family = family
        self._penalty = penalty
        self._size = len(beta)
        self._level = np.repeat(np.arange(len(designs)), designs.value_lengths())
        self._events, self._trials, *self._positions = map(
            np.asarray, designs.flatten().flatten()
        )
        self._others = sum(beta[index] for index in self._positions)
        self.effects = np.zeros(len(designs))
        for _ in range(_MAX_STEPS):
            step = np.divide(*self._level_derivatives(*self._cell_derivatives()))
            # Logarithmic damping prevents the Newton step from overshooting in either family.
            self.effects -= np.sign(step) * np.log1p(np.abs(step))
            if not (np.abs(step) > _TOLERANCE).any():
                break

    def newton_terms(self) -> np.ndarray:
        """Return the loss, gradient and Hessian at ``beta`` as a vector additive across batches."""
        size = self._size
        level = self._level
        indices = self._positions
        predictor = self._others + self.effects[level]
        loss = np.sum(
            self._trials * self._family.cumulant(predictor) - self._events * predictor
        )
        loss += self._penalty * self.effects @ self.effects / 2
        residual, weight = self._cell_derivatives()
        gradient = sum(np.bincount(i, residual, size) for i in indices)
        pairs = (np.int64(size) * i + j for i in indices for j in indices)
        hessian = sum(np.bincount(pair, weight, size**2) for pair in pairs)

        # Use the Schur complement because the effects depend on the other coefficients.
        level_gradient, level_hessian = self._level_derivatives(residual, weight)
        cross_hessian = sum(
            np.bincount(level * size + i, weight, len(level_gradient) * size)
            for i in indices
        )
        cross_hessian = cross_hessian.reshape(-1, size)
        multipliers = cross_hessian.T / level_hessian
        return np.r_[
            loss,
            gradient - multipliers @ level_gradient,
            hessian - (multipliers @ cross_hessian).ravel(),
        ]

    def _cell_derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        rate = self._family.rate(self._others + self.effects[self._level])
        return self._trials * rate - self._events, self._trials * self._family.variance(
            rate
        )

    def _level_derivatives(
        self, residual: np.ndarray, weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        gradient = np.bincount(self._level, residual) + self._penalty * self.effects
        return gradient, np.bincount(self._level, weight) + self._penalty


def _aggregate_terms(
    groups: DataFrame, beta: np.ndarray, family: Family, penalty: float
) -> np.ndarray:
    length = 1 + len(beta) + len(beta) ** 2

    def sum_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(length)
        for batch in batches:
            with np.errstate(over="ignore", invalid="ignore"):
                sums += _SolvedLevels(
                    batch["_design"], beta, family, penalty
                ).newton_terms()
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"slot": indices, "value": sums[indices]})

    partial_sums = groups.select("_design").mapInArrow(
        sum_partition_terms, "slot bigint, value double"
    )
    indices, values = partial_sums.groupBy("slot").sum("value").toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), length)


def _minimise(
    evaluate: Callable[[np.ndarray], np.ndarray], beta: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Newton's method from ``beta``, halving any step that increases the objective."""
    size = len(beta)
    ridge = np.array([0.0] + [penalty] * (size - 1))
    best_objective, step = np.inf, np.zeros(size)
    for _ in range(_MAX_STEPS):
        candidate = beta - step
        (loss,), gradient, hessian = np.split(evaluate(candidate), [1, 1 + size])
        objective = loss + ridge @ candidate**2 / 2
        if not objective <= best_objective + 1e-12 * abs(best_objective):
            step /= 2
            continue
        beta, best_objective = candidate, objective
        gradient = gradient + ridge * beta
        step = np.linalg.solve(hessian.reshape(size, size) + np.diag(ridge), gradient)
        if gradient @ step < _TOLERANCE:
            return beta - step
    raise RuntimeError(f"the fit did not converge in {_MAX_STEPS} steps")
