"""Test the hazard model against reference daily risk sets."""

import numpy as np
import pandas as pd
import pytest

from cohortgauge.plans.hospital import sql
from cohortgauge.plans.hospital.hazard import FACTORS
from cohortgauge.plans.hospital.jobs import mortality_hazard_after_admission
from tests.comparison import to_sorted_rows, run_sql
from tests.made_up import make_census_row, make_hospital_record


def test_counts_match_reference_and_fit_maximises_penalised_likelihood(
    spark, tables, as_if_large
):
    risk_sets = run_sql(sql.DAILY_RISK_SETS, tables).to_pandas().fillna("unknown")
    fitted = (
        mortality_hazard_after_admission(spark, tables).toPandas().fillna("unknown")
    )
    fitted = fitted.set_index(["factor", "level"]).sort_index()

    log_hazards = sum(risk_sets[name].map(fitted.coefficient[name]) for name in FACTORS)
    risks = risk_sets.at_risk * np.exp(log_hazards)
    days = risk_sets.day
    risk_fractions = risks / risks.groupby(days).transform("sum")
    risk_sets["expected"] = risk_fractions * risk_sets.deaths.groupby(days).transform(
        "sum"
    )
    measures = ["at_risk", "deaths", "expected"]
    totals = pd.concat(
        {f: risk_sets.groupby(f)[measures].sum() for f in FACTORS}
    ).sort_index()

    assert fitted.person_days.to_dict() == totals.at_risk.to_dict()
    assert fitted.deaths.to_dict() == totals.deaths.to_dict()
    # With this penalty, the gradient norm bounds each coefficient's distance from the optimum.
    gradient = (
        totals.deaths - totals.expected
    ).to_numpy() - fitted.coefficient.to_numpy()
    assert np.linalg.norm(gradient) < 1e-4


def test_exposure_window_covers_days_1_to_365_after_admission(spark, deliver):
    deaths = {"same day": "2012-01-01", "365th": "2012-12-31", "366th": "2013-01-01"}
    deaths |= {"before the census": "2011-03-26"}
    census = [
        make_census_row(final_nhs_number=name, dod_deaths=day)
        for name, day in deaths.items()
    ]
    admissions = [
        make_hospital_record(n, name, admidate_hes="2012-01-01")
        for n, name in enumerate(deaths)
    ]
    source = deliver(census_linked=census * 2, hes_apc=admissions * 2)
    fitted_df = mortality_hazard_after_admission(spark, source).where(
        "factor = 'admitted'"
    )
    counts = to_sorted_rows(fitted_df.select("level", "person_days", "deaths"))
    assert counts == [("no", 3 * 281 + 1, 2), ("yes", 2 * 365, 1)]


@pytest.mark.parametrize("n_members", [0, 1])
def test_coefficients_are_zero_without_deaths(spark, deliver, n_members):
    source = deliver(census_linked=[make_census_row(final_nhs_number="P")] * n_members)
    fitted_df = mortality_hazard_after_admission(spark, source)
    assert (
        to_sorted_rows(fitted_df.select("person_days", "coefficient"))
        == [(3932, 0)] * 3 * n_members
    )
