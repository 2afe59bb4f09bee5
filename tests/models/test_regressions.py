"""Check row by row that the fitted regressions satisfy their optimality conditions."""

import numpy as np
import pandas as pd
import pytest

from cohortgauge.models import glm
from cohortgauge.operators.frames import create_literal_df
from cohortgauge.plans.deaths import jobs as deaths
from cohortgauge.plans.linkage import jobs as linkage
from cohortgauge.plans.linkage.sql import RESIDENTS_BY_TRAITS
from cohortgauge.plans.population import jobs as population
from cohortgauge.plans.population.sql import RISK_CELLS
from cohortgauge.plans.sql import ENGLISH_DEATHS_CTE, age_band
from tests.comparison import assert_same_rows, to_dicts, to_sorted_rows, run_sql
from tests.made_up import ENGLISH_POSTCODE, death, make_census_row

CELL_SCHEMA = "a string, b int, events bigint, trials bigint"
parametrize_with_many_regions = pytest.mark.parametrize(
    "tables", ["study_tables", "awkward_tables", "many_regions"], indirect=True
)


@pytest.fixture
def many_regions(deliver) -> str:
    """Write a skewed census table with one large region and 12,000 other distinct region codes."""
    census = [
        make_census_row(
            census_person_id=n,
            region_code_census=f"E {min(n, 12_000)}",
            cen_pr_flag=int(n % 7 > 0),
            sex_census=1 + n % 2,
            age_census=n % 95,
            dod_deaths=None if n % 3 else f"{2012 + n % 4}-01-01",
        )
        for n in range(15_000)
    ]
    return deliver(census_linked=census)


def test_death_coverage_coefficients_have_zero_gradient(spark, tables):
    factors = f"""year(death_date)::VARCHAR AS year, sex::VARCHAR AS sex,
        {age_band("ageinyrs")} AS age_grp, NULL AS intercept"""
    sql = f"WITH {ENGLISH_DEATHS_CTE} SELECT is_covered, {factors} FROM english_deaths"
    rows = to_dicts(run_sql(sql, tables))
    terms = to_sorted_rows(deaths.death_coverage_model(spark, tables))

    design = np.array(
        [[row[factor] == level for factor, level, *_ in terms] for row in rows]
    )
    names, _, counts, beta = map(np.array, zip(*terms))
    residual = 1 / (1 + np.exp(-(design @ beta))) - [row["is_covered"] for row in rows]
    assert (design.sum(axis=1) == 4).all()
    assert (design.sum(axis=0) == counts).all()
    assert residual @ design + beta * (names != "intercept") == pytest.approx(
        0, abs=1e-4
    )


@parametrize_with_many_regions
def test_link_probabilities_match_ridge_optimum(spark, tables):
    fitted_df = linkage.linkage_propensity_weights(spark, tables)
    assert_same_rows(
        fitted_df.drop("p_link", "weight"), run_sql(RESIDENTS_BY_TRAITS, tables)
    )
    cells = fitted_df.toPandas()
    # At the optimum, each coefficient equals observed minus expected linked rows for its level.
    residual = cells.n_linked - cells.n * cells.p_link
    factors = ("sex", "region", "age_grp")
    effects = sum(
        residual.groupby(cells[name], dropna=False).transform("sum") for name in factors
    )
    intercepts = np.log(cells.p_link / (1 - cells.p_link)) - effects
    assert residual.sum() == pytest.approx(0, abs=1e-4)
    assert np.ptp(intercepts) < 1e-4
    assert np.allclose(cells.weight * cells.p_link, 1)


def test_expected_deaths_are_multiplicative_and_match_marginal_totals(spark, tables):
    fitted_df = population.mortality_rate_model(spark, tables)
    assert_same_rows(fitted_df.drop("expected"), run_sql(RISK_CELLS, tables))
    cells = fitted_df.toPandas()
    design = pd.get_dummies(
        cells[["year", "age_grp", "sex", "region"]].astype(str)
    ).to_numpy(float)
    assert cells.expected @ design == pytest.approx(cells.deaths @ design, abs=0.05)
    log_rate = np.log(cells.expected / cells.at_risk)
    assert np.allclose(design @ np.linalg.lstsq(design, log_rate)[0], log_rate)


def test_expected_deaths_match_marginal_totals_with_high_cardinality_regions(
    spark, many_regions
):
    cells = population.mortality_rate_model(spark, many_regions).toPandas()
    assert cells.region.nunique() > 10_000
    for factor in ("year", "age_grp", "sex", "region"):
        assert (cells.expected - cells.deaths).groupby(
            cells[factor]
        ).sum().abs().max() < 0.05


@pytest.mark.parametrize(
    ("flag", "p_link", "weight"), [(1, 1.0, 1.0), (None, 0.0, None)]
)
def test_constant_label_is_predicted_exactly(spark, deliver, flag, p_link, weight):
    source = deliver(census_linked=[make_census_row(cen_pr_flag=flag)])
    fitted_df = linkage.linkage_propensity_weights(spark, source)
    assert to_sorted_rows(fitted_df.select("p_link", "weight")) == [(p_link, weight)]


def test_models_return_empty_or_zero_results_without_events(spark, deliver):
    source = deliver(
        death_records=[death(1)],
        postcode_lookup=[ENGLISH_POSTCODE],
        census_linked=[make_census_row()],
    )
    assert deaths.death_coverage_model(spark, source).isEmpty()
    assert set(
        to_sorted_rows(
            population.mortality_rate_model(spark, source).select("expected")
        )
    ) == {(0,)}


def test_fit_is_independent_of_partitioning_and_factor_order(spark, configure):
    rows = [("x", 1, 5, 9), ("x", None, 1, 7), (None, 1, 3, 3), ("", 2, 0, 4)]
    cells_df = create_literal_df(spark, rows, CELL_SCHEMA)
    terms_with_aqe = to_sorted_rows(
        glm.fit(cells_df, ["a", "b"], "events", "trials", glm.LOGISTIC).terms
    )
    configure("spark.sql.adaptive.enabled", False)
    terms_without_aqe = to_sorted_rows(
        glm.fit(cells_df, ["b", "a"], "events", "trials", glm.LOGISTIC).terms
    )
    assert terms_without_aqe == [pytest.approx(term) for term in terms_with_aqe]


@pytest.mark.parametrize(
    ("family", "penalty"), [(glm.LOGISTIC, 1.0), (glm.POISSON, 1e-3)]
)
def test_fit_converges_with_large_trial_counts_and_rare_levels(spark, family, penalty):
    n_trials = 10**12
    rows = [
        ("x", 1, n_trials // 10, n_trials),
        ("y", 1, n_trials // 1000, n_trials),
        ("w", 1, 0, n_trials),
    ]
    cells_df = create_literal_df(spark, [*rows, ("rare", 1, 5, 5)], CELL_SCHEMA)
    model = glm.fit(cells_df, ["a", "b"], "events", "trials", family, penalty)
    rates = dict(to_sorted_rows(model.cells.select("a", "fitted_rate")))
    assert (rates["x"], rates["y"], rates["w"]) == pytest.approx(
        (0.1, 0.001, 0), abs=1e-8
    )
    effects_df = model.terms.where("factor != 'intercept'").select("coefficient")
    assert sum(value for (value,) in effects_df.collect()) == pytest.approx(0, abs=0.01)
