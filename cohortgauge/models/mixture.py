"""Gaussian mixture model for scores in [0, 1], fitted by expectation-maximisation (EM)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

# Bins are several hundred times narrower than the narrowest component.
_BINS = 2**16
MIN_STD_DEV = 0.01


class Component(NamedTuple):
    """A Gaussian component and its mixture weight."""

    component: str
    share: float
    mean: float
    std_dev: float


def fit(
    df: DataFrame, score_col: str, initial_components: Sequence[Component], n_iter: int
) -> list[Component]:
    """Run ``n_iter`` EM iterations. Return an empty list for fewer than two distinct scores.

    Scores outside [0, 1] are ignored. The rest are aggregated into a fixed-size histogram in one
    scan. All iterations run on that histogram, with each bin represented by its mean score.
    """
    score = col(score_col)
    histogram = (
        df.filter(score.between(0, 1))
        .groupBy(floor(score * _BINS))
        .agg(count("*"), avg(score), F.min(score), F.max(score))
        .toArrow()
    )
    _, counts, bin_means, bin_mins, bin_maxes = (
        column.to_numpy() for column in histogram.columns
    )
    if len(counts) == 0 or bin_mins.min() == bin_maxes.max():
        return []

    names, share, mean, std_dev = (
        np.array(values) for values in zip(*initial_components)
    )
    bin_means = bin_means[:, None]
    counts = counts[:, None]
    for _ in range(n_iter):
        log_density = np.log(share / std_dev) - ((bin_means - mean) / std_dev) ** 2 / 2
        responsibilities = np.exp(
            log_density - np.logaddexp.reduce(log_density, axis=1, keepdims=True)
        )
        weight = counts * responsibilities
        component_sizes = np.maximum(weight.sum(axis=0), np.finfo(float).tiny)
        share = component_sizes / component_sizes.sum()
        mean = (weight * bin_means).sum(axis=0) / component_sizes
        variance = (weight * (bin_means - mean) ** 2).sum(axis=0) / component_sizes
        std_dev = np.maximum(np.sqrt(variance), MIN_STD_DEV)
    columns = (values.tolist() for values in (names, share, mean, std_dev))
    return [Component(*values) for values in zip(*columns)]
