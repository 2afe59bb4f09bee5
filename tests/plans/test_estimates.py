"""Tests comparing approximate results with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date
from itertools import combinations

import pytest

from cohortgauge.plans.deaths import jobs as deaths
from cohortgauge.plans.hospital import estimates, jobs, sql
from tests.comparison import to_dicts, to_sorted_rows, run_sql
from tests.made_up import make_census_row


def test_patient_coverage_is_within_five_percent_at_every_grain(spark, tables):
    estimated = to_sorted_rows(jobs.approx_patient_coverage(spark, tables))
    exact = to_sorted_rows(run_sql(sql.EXACT_PATIENT_COVERAGE, tables))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, n_covered, n_patients, coverage), exact_row in zip(estimated, exact):
        assert (n_covered, n_patients) == pytest.approx(exact_row[2:4], rel=0.05, abs=3)
        assert coverage == n_covered / n_patients <= 1


def test_retention_approximates_exact_overlap_for_each_year_pair(spark, tables):
    patients_by_year = {
        year: set(ids)
        for year, ids in to_sorted_rows(run_sql(sql.PATIENTS_OF_EACH_YEAR, tables))
    }
    estimated = to_sorted_rows(jobs.approx_patient_retention(spark, tables))
    assert [row[:2] for row in estimated] == list(
        combinations(sorted(patients_by_year), 2)
    )
    for year_from, year_to, n_from, n_both, retention in estimated:
        ids_from = patients_by_year[year_from]
        ids_to = patients_by_year[year_to]
        assert n_from == pytest.approx(len(ids_from), rel=0.05, abs=3)
        assert n_both == pytest.approx(
            len(ids_from & ids_to), abs=0.03 * len(ids_from | ids_to)
        )
        assert retention == n_both / n_from <= 1


def test_sketches_stay_accurate_at_high_cardinality(spark):
    records_df = spark.range(600_000).selectExpr(
        "int(2011 + id div 300000) AS file_year", "string(id % 400000) AS newnhsno_hes"
    )
    literal_exprs = [
        f"{value!r} AS {name}" for name, value in make_census_row().items()
    ]
    census_df = spark.range(50_000).selectExpr(
        "string(id) AS final_nhs_number", *literal_exprs
    )

    [(*_, n_from, n_both, _)] = to_sorted_rows(
        estimates.estimate_retention({"op": records_df})
    )
    assert (n_from, n_both) == pytest.approx((300_000, 200_000), rel=0.03)
    merged_df = estimates.merge_sketches(
        estimates.build_patient_sketches({"op": records_df}, census_df)
    )
    grand_total = merged_df.filter("type = 'All' AND year = 'All'").first()
    assert (grand_total.hosp_in_census, grand_total.hosp) == pytest.approx(
        (50_000, 400_000), rel=0.03
    )


def test_age_quantiles_are_observed_values_within_one_percent_rank_error(spark, tables):
    ages_by_group = {
        tuple(key): sorted(ages)
        for *key, ages in to_sorted_rows(run_sql(sql.RECORD_AGES, tables))
    }
    estimated = to_sorted_rows(jobs.approx_record_age_quantiles(spark, tables))
    assert {row[:4] for row in estimated} == {
        (*k, p) for k in ages_by_group for p in (5, 25, 50, 75, 95)
    }
    assert len(estimated) == 5 * len(ages_by_group)
    for *key, percentile, age in estimated:
        ages = ages_by_group[tuple(key)]
        n_below = bisect_left(ages, age)
        n_at_or_below = bisect_right(ages, age)
        assert n_below < n_at_or_below
        assert 100 * n_below / len(ages) <= percentile + 1
        assert 100 * n_at_or_below / len(ages) >= percentile - 1


def test_nowcast_predicts_most_late_registrations(spark, large_study_tables):
    def get_2015_nowcast(as_of: date) -> list[dict]:
        nowcast_df = deaths.death_registration_nowcast(
            spark, large_study_tables, as_of=as_of
        )
        return to_dicts(nowcast_df.filter("year(death_month) = 2015"))

    early_nowcast = get_2015_nowcast(as_of=date(2016, 1, 1))
    final_count = sum(
        month["registered"] for month in get_2015_nowcast(as_of=date(2023, 1, 1))
    )
    shortfall = final_count - sum(month["registered"] for month in early_nowcast)
    assert (
        abs(final_count - sum(month["expected_deaths"] for month in early_nowcast))
        < shortfall / 3
    )
