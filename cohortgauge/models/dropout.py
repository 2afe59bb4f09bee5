"""Estimate unrecorded dropout from the periods in which each person was observed.

A long gap in activity may indicate either dropout or infrequent use. The model distinguishes the
two much like the discrete "buy till you die" model of Fader, Hardie and Shang (2010):

* each person has a latent usage level that determines their odds of being observed in a period;
* each period applies its own intercept and slope to the log odds, which accounts for ageing and
  changes in recording practice, even if they affect light and heavy users differently;
* after each period, a person drops out permanently with a constant probability, the hazard.

The mixture weights of the levels, the period effects and the hazard are fitted per stratum by
expectation-maximisation.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Sentinel history for people who could never have been observed. They get their stratum's average.
UNTRACEABLE = -1

_USE_LEVELS = np.linspace(-4.0, 4.0, 9)
_STEPS = 500
# Weak priors, so that a few inactive people in a small stratum do not inflate the dropout rate.
_PRIOR_LEAVERS, _PRIOR_EXPOSURE = 0.5, 100.0
_PRIOR_LINE = np.array([0.0, 1.0])


def estimate_absence_by_history(
    people: DataFrame, strata: Sequence[str], history_col: str, n_periods: int
) -> DataFrame:
    """Estimate ``p_absent``, the cumulative dropout probability by period, per stratum and history.

    Bit ``t`` of ``history_col`` is set if the person was observed in period ``t``; everyone is
    present in period 0. Spark first counts people per history, so the fit for each stratum has at
    most ``2 ** n_periods + 1`` input and output rows.
    """

    def fit_stratum(group: pd.DataFrame) -> pd.DataFrame:
        p_absent = fit_histories(
            group[history_col].to_numpy(), group["count"].to_numpy(float), n_periods
        )
        return group[[*strata, history_col]].assign(p_absent=list(p_absent))

    counts = people.groupBy(*strata, history_col).count()
    output_template = counts.select(
        *strata, history_col, lit(None).cast("array<double>").alias("p_absent")
    )
    # The counts are small but slow to fit, so repartition to stop Spark coalescing them into one task.
    repartitioned = counts.repartition(
        people.sparkSession.sparkContext.defaultParallelism, *strata
    )
    return repartitioned.groupBy(*strata).applyInPandas(
        fit_stratum, output_template.schema
    )


def fit_histories(
    histories: np.ndarray, counts: np.ndarray, n_periods: int
) -> np.ndarray:
    """Fit one stratum and return the cumulative dropout probability by history and period."""
    is_traceable = histories != UNTRACEABLE
    counts = counts * is_traceable
    period = np.arange(n_periods)
    seen = ((histories[:, None] >> period) & 1).astype(float)
    last_seen = (seen * period).max(axis=1)
    last_period_mask = (period >= last_seen[:, None]).astype(float)

    # The log odds of being observed are linear in the usage level, with coefficients per period.
    # Initialising from the observed odds attributes stratum-wide inactivity to the period effect.
    basis = np.column_stack([np.ones_like(_USE_LEVELS), _USE_LEVELS])
    observed_odds = (counts @ seen + 1) / (counts @ (1 - seen) + 1)
    coefficients = np.column_stack([np.log(observed_odds), np.ones(n_periods)])
    mixture_weights = np.ones_like(_USE_LEVELS)
    hazard = _PRIOR_LEAVERS / _PRIOR_EXPOSURE
    for _ in range(_STEPS):
        log_odds = basis @ coefficients.T
        p_seen = 1 / (1 + np.exp(-log_odds))
        p_last = (1 - hazard) ** period * np.where(period < n_periods - 1, hazard, 1)
        # A history's likelihood factorises into a term per level and last period present, which
        # assumes no observations, and a term per history and level, which corrects for them.
        unseen_likelihood = (
            mixture_weights[:, None] * np.cumprod(1 - p_seen, axis=1) * p_last
        )
        correction = np.exp(seen @ log_odds.T)
        correction /= (correction * (last_period_mask @ unseen_likelihood.T)).sum(
            axis=1, keepdims=True
        )
        weighted_counts = counts[:, None] * correction

        last_present = unseen_likelihood * (weighted_counts.T @ last_period_mask)
        present = np.cumsum(last_present[:, ::-1], axis=1)[:, ::-1]
        observations = (
            weighted_counts * (last_period_mask @ unseen_likelihood.T)
        ).T @ seen
        mixture_weights = present[:, 0] + 1 / len(_USE_LEVELS)
        dropouts = last_present[:, :-1].sum()
        exposure = present[:, :-1].sum()
        hazard = (dropouts + _PRIOR_LEAVERS) / (exposure + _PRIOR_EXPOSURE)
        # Take one ascent step per period under a unit normal prior; per-person curvature is <= 1/4.
        gradient = (observations - present * p_seen).T @ basis - (
            coefficients - _PRIOR_LINE
        )
        curvature = np.einsum("kt,ki,kj->tij", present / 4, basis, basis) + np.eye(2)
        coefficients += np.linalg.solve(curvature, gradient[..., None])[..., 0]

    posterior = np.where(
        is_traceable[:, None],
        last_period_mask * (correction @ unseen_likelihood),
        p_last,
    )
    return np.cumsum(posterior, axis=1) - posterior
