"""Test raking and the link score mixture model against naive reference implementations."""

import random
from collections import Counter
from statistics import NormalDist, fmean

import pytest

from cohortgauge.plans.linkage import jobs as linkage
from cohortgauge.plans.population import jobs as population
from cohortgauge.plans.population.sql import RAKING_CELLS
from tests.comparison import to_sorted_rows, run_sql


def test_raking_weights_match_50_iteration_reference(spark, tables):
    cells = to_sorted_rows(run_sql(RAKING_CELLS, tables))
    weights = [1.0] * len(cells)
    margins = [[(cell[0], cell[index]) for cell in cells] for index in (3, 2, 1)]
    for levels in margins * 50:
        target_totals, weighted_totals = Counter(), Counter()
        for level, (*_, n, target), weight in zip(levels, cells, weights):
            target_totals[level] += target
            weighted_totals[level] += n * weight
        weights = [
            w * target_totals[level] / weighted_totals[level]
            for level, w in zip(levels, weights)
        ]

    raked_rows = to_sorted_rows(population.raking_weights(spark, tables))
    assert [row[:5] for row in raked_rows] == [cell[:5] for cell in cells]
    assert [row[5] for row in raked_rows] == pytest.approx(weights, rel=1e-9)


def fit_reference_mixture(scores: list[float]) -> list[tuple[float, float, float]]:
    components = [(0.5, 0.5, 0.1), (0.5, 0.9, 0.1)]
    for _ in range(100):
        distributions = [
            (prior, NormalDist(mean, std_dev)) for prior, mean, std_dev in components
        ]
        densities = [
            [prior * dist.pdf(score) for prior, dist in distributions]
            for score in scores
        ]
        components = []
        for weights in zip(
            *([density / sum(row) for density in row] for row in densities)
        ):
            mean = fmean(scores, weights)
            variance = fmean([(score - mean) ** 2 for score in scores], weights)
            components.append((fmean(weights), mean, max(variance**0.5, 0.01)))
    return components


def test_mixture_matches_unbinned_reference_fit(spark, tables):
    sql = "SELECT prob_score FROM linkage_info WHERE prob_score BETWEEN 0 AND 1"
    expected = fit_reference_mixture(run_sql(sql, tables).column(0).to_pylist())
    low_component, high_component = to_sorted_rows(
        linkage.link_score_mixture(spark, tables)
    )
    assert low_component == pytest.approx(("doubtful", *expected[0]), abs=1e-6)
    assert high_component == pytest.approx(("sound", *expected[1]), abs=1e-6)


def test_binning_preserves_low_variance_component(spark, deliver):
    rng = random.Random(0)
    scores = [
        rng.gauss(0.95, 0.002) if n % 5 else rng.uniform(0.3, 0.8) for n in range(2000)
    ]
    source = deliver(linkage_info=[{"prob_score": score} for score in scores])
    _, high_component = to_sorted_rows(linkage.link_score_mixture(spark, source))
    assert high_component[1:] == pytest.approx(
        fit_reference_mixture(scores)[1], abs=1e-6
    )
    assert high_component[3] == 0.01


def test_mixture_is_empty_with_one_distinct_valid_score(spark, deliver):
    source = deliver(
        linkage_info=[{"prob_score": score} for score in (0.7, 0.7, 70.0, None)]
    )
    assert linkage.link_score_mixture(spark, source).isEmpty()
