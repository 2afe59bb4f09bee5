"""Platt scaling: calibrate probabilities against known outcomes with a linear fit in log odds."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from cohortgauge.functions.measures import logistic, logit

_STEPS = 500
# Strength of the prior towards the identity calibration, which stabilises fits on small samples.
_PRIOR_WEIGHT = 1.0


class Calibration(NamedTuple):
    """Platt scaling parameters. Calibrated log odds are ``intercept + slope * log_odds``."""

    intercept: float = 0.0
    slope: float = 1.0

    def apply(self, probability: Column) -> Column:
        """Return the calibrated probability. Values of exactly 0 or 1 are unchanged."""
        return coalesce(
            logistic(self.intercept + self.slope * logit(probability)), probability
        )


def calibrate(
    df: DataFrame, probability_col: str, outcome_col: str, weight: float = 1.0
) -> Calibration:
    """Fit an order-preserving calibration to a boolean outcome by penalised maximum likelihood.

    Each row counts as ``weight`` observations. Spark aggregates rows into a histogram of log odds.
    """
    bins = df.groupBy(F.round(logit(col(probability_col)), 1).alias("log_odds"))
    bins = bins.agg(count_if(outcome_col) * weight, count("*") * weight)
    histogram = bins.filter("log_odds IS NOT NULL").collect()
    log_odds, events, trials = np.array(histogram, float).reshape(-1, 3).T
    design = np.column_stack([np.ones_like(log_odds), log_odds])
    prior_mean = np.array(Calibration())
    # Each trial's curvature is at most 1/4, so steps based on this bound never overshoot.
    curvature = design.T * trials / 4 @ design + _PRIOR_WEIGHT * np.eye(2)
    coefficients = prior_mean.copy()
    for _ in range(_STEPS):
        expected = trials * np.exp(-np.logaddexp(0, -design @ coefficients))
        gradient = (events - expected) @ design - _PRIOR_WEIGHT * (
            coefficients - prior_mean
        )
        coefficients += np.linalg.solve(curvature, gradient)
    return Calibration(*coefficients.tolist()) if coefficients[1] > 0 else Calibration()
