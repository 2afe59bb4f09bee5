"""Hand-computed examples that catch logic errors shared by the Spark code and the reference SQL."""

from datetime import date, timedelta

import pytest

from cohortgauge.plans.coding import jobs as coding
from cohortgauge.plans.deaths import jobs as deaths
from cohortgauge.plans.hospital import jobs as hospital
from cohortgauge.plans.linkage import jobs as linkage
from cohortgauge.plans.population import jobs as population
from tests.comparison import to_dicts, to_sorted_rows
from tests.made_up import (
    ENGLISH_POSTCODE,
    LOAD_TIMESTAMP,
    death,
    make_census_row,
    make_hospital_record,
)


def test_follow_up_runs_from_census_day_to_30_december_2021(spark, deliver):
    death_dates = ["20110326", "20110327", "20211230", "20211231", "20120230"]
    source = deliver(
        death_records=[
            death(death_id, dod=dod) for death_id, dod in enumerate(death_dates)
        ]
    )
    assert to_sorted_rows(
        deaths.deaths_with_geography(spark, source).select("death_id")
    ) == [(1,), (2,)]


def test_postcode_join_ignores_spaces_and_is_case_sensitive(spark, deliver):
    records = [
        death(1, pcdr="A B1  1CD"),
        death(2, pcdr="ab1 1cd"),
        death(3, pcdr=None),
    ]
    source = deliver(
        death_records=records, postcode_lookup=[ENGLISH_POSTCODE, {"ctry": "E"}]
    )
    assert to_sorted_rows(deaths.lookup_linkage_rate(spark, source)) == [
        (2015, 3, 1, 1 / 3)
    ]


def test_death_cells_distinguish_unmatched_from_non_resident_and_count_duplicates(
    spark, deliver
):
    source = deliver(
        death_records=[death(n, ageinyrs=n) for n in (1, 2, 3)],
        postcode_lookup=[ENGLISH_POSTCODE] * 2,
        census_linked=[
            make_census_row(nhsno_deaths="P2", uresindpuk11_census=None),
            make_census_row(nhsno_deaths="P3", cen_pr_flag=0),
            make_census_row(nhsno_deaths="P3", present_in_census=0),
        ],
    )
    cells_df = deaths.death_coverage_cells(spark, source)
    counts_df = cells_df.select("ageinyrs", "deaths_in_census", "deaths")
    assert to_sorted_rows(counts_df) == [(1, None, 2), (2, 0, 2), (3, 2, 4)]


def test_death_with_unknown_sex_counts_only_in_overall_and_yearly_totals(
    spark, deliver
):
    source = deliver(
        death_records=[death(1, sex=3)], postcode_lookup=[ENGLISH_POSTCODE]
    )
    assert to_sorted_rows(deaths.death_coverage_summary(spark, source)) == [
        ("All", "All", "2015", 0, 1, 0.0),
        ("All", "All", "All", 0, 1, 0.0),
    ]


def test_monthly_chart_excludes_every_march_before_2012(spark, deliver):
    months = [(2010, 3), (2011, 3), (2011, 4), (2012, 3), (2012, 13)]
    records = [
        death(n, dodyr=year, dodmt=month) for n, (year, month) in enumerate(months)
    ]
    source = deliver(death_records=records, postcode_lookup=[ENGLISH_POSTCODE])
    points_df = deaths.death_chart_series(spark, source).filter("chart = 'month'")
    assert to_sorted_rows(points_df.select("x")) == [("2011-04",), ("2012-03",)]


def test_born_after_census_requires_earliest_possible_birth_date_after_census(
    spark, deliver
):
    records = [
        death(death_id, ageinyrs=age)
        for death_id, age in enumerate([-1, 0, 2, 3, None])
    ]
    source = deliver(death_records=records, postcode_lookup=[ENGLISH_POSTCODE])
    assert to_sorted_rows(deaths.uncovered_death_reasons(spark, source)) == [
        (2015, "born_after_census", 2, 0.4),
        (2015, "not_found", 3, 0.6),
    ]


def test_revision_counts_only_if_month_of_death_changes(spark, deliver):
    amended_records = [
        death(1, dod="unknown"),
        death(2, dod="20150701"),
        death(3, dod="20150601"),
    ]
    update_metadata = {"change_kind": "amend", "sent_at": LOAD_TIMESTAMP}
    source = deliver(
        death_records=[death(1, dod=None), death(2), death(3)],
        death_updates=[
            row | update_metadata | {"update_id": row["death_id"]}
            for row in amended_records
        ],
    )
    assert to_sorted_rows(deaths.death_count_revisions(spark, source)) == [
        (date(2015, 6, 1), 2, 1, 0, 1),
        (date(2015, 7, 1), 0, 1, 1, 0),
        (None, 1, 1, 0, 0),
    ]


@pytest.mark.parametrize(("ignore", "placeholder_age"), [(False, 212), (True, None)])
def test_minimum_age_takes_precedence_over_placeholder_birth_date(
    spark, deliver, ignore, placeholder_age
):
    birth_dates = [
        ("A", "1799-12-31"),
        ("A", "1980-01-01"),
        ("B", "1799-12-31"),
        ("C", "2012-04-01"),
    ]
    rows = [
        make_hospital_record(n, patient_id, 2011, dob_hes=dob)
        for n, (patient_id, dob) in enumerate(birth_dates)
    ]
    ages_df = hospital.patient_year_ages(
        spark, deliver(hes_op=rows), ignore_placeholder=ignore
    )
    assert dict(to_sorted_rows(ages_df.drop("year", "type"))) == {
        "A": 32,
        "B": placeholder_age,
        "C": -1,
    }


def test_patient_seen_at_ages_10_and_11_counts_once_overall_and_in_both_strata(
    spark, deliver
):
    source = deliver(
        hes_apc=[
            make_hospital_record(year, "A", year, dob_hes="2005-01-01")
            for year in (2014, 2015)
        ],
        hes_ae=[
            make_hospital_record(1, "A", 2020),
            make_hospital_record(2, "W"),
            make_hospital_record(3, None),
        ],
        census_linked=[
            *[make_census_row(final_nhs_number="A")] * 2,
            make_census_row(final_nhs_number="W", region_code_census="W92000004"),
        ],
    )
    assert to_sorted_rows(hospital.hospital_coverage(spark, source)) == [
        ("ae", 0, 1, 0),
        ("apc", 1, 1, 1),
    ]
    by_age_df = hospital.hospital_coverage_by_age(spark, source).filter("type = 'apc'")
    assert to_sorted_rows(by_age_df) == [("apc", 0, 1, 1, 1.0), ("apc", 1, 1, 1, 1.0)]


def test_same_day_transfer_extends_spell_and_next_day_admission_starts_new_spell(
    spark, deliver
):
    stays = [(1, 9), (2, 3), (9, 12), (13, 1)]
    rows = [
        make_hospital_record(
            start_day,
            "A",
            admidate_hes=f"2015-06-{start_day:02}",
            disdate_hes=f"2015-06-{end_day:02}",
        )
        for start_day, end_day in stays * 2
    ]
    assert sorted(
        to_sorted_rows(hospital.inpatient_spells(spark, deliver(hes_apc=rows)))
    ) == [
        ("A", date(2015, 6, 1), date(2015, 6, 12), 3),
        ("A", date(2015, 6, 13), date(2015, 6, 13), 1),
    ]


def test_coding_missingness_reads_each_year_from_its_coding_era(spark, deliver):
    codes = [("R69X", 1), ("r69x", 8), (None, None)]
    extra_rows = [
        {
            "record_id": record_id,
            "file_year": year,
            "diag_4_01": diagnosis,
            "operstat": status,
        }
        for year in (2019, 2020)
        for record_id, (diagnosis, status) in enumerate(codes, start=10 * year)
    ]
    source = deliver(
        hes_op_extra=extra_rows,
        hes_op=[make_hospital_record(1, "A", 2019), make_hospital_record(2, "A", 2020)],
    )
    report_df = coding.coding_missingness(spark, source).filter(
        "type = 'op' AND year >= 2019"
    )
    assert to_sorted_rows(
        report_df.select("year", "n", "n_missing_diag", "n_missing_op")
    ) == [
        (2019, 3, 2, 1),
        (2020, 1, 1, None),
        (2021, 0, None, None),
    ]


def test_sample_flow_applies_inclusion_rules_cumulatively(spark, deliver):
    rules = [
        "present_in_census",
        "present_in_cenmortlink",
        "uresindpuk11_census",
        "cen_pr_flag",
    ]
    census_rows = [make_census_row(**{rule: 2}) for rule in rules] + [
        make_census_row(),
        make_census_row(region_code_census=None),
    ]
    flow_df = linkage.sample_flow(spark, deliver(census_linked=census_rows))
    assert to_sorted_rows(flow_df) == [("England", 4, 3, 2, 1), (None, 1, 1, 1, 1)]


def test_midyear_population_excludes_deaths_on_30_june(spark, deliver):
    death_dates = ["2011-06-30", "2011-07-01", "30/06/2011"]
    census_rows = [
        make_census_row(dob_census="1931-07-15", dod_deaths=dod) for dod in death_dates
    ]
    counts_df = population.midyear_population(spark, deliver(census_linked=census_rows))
    assert to_sorted_rows(counts_df.filter("year <= 2012")) == [
        (80, 1, "England", 2, 2011),
        (81, 1, "England", 1, 2012),
    ]


def test_population_coverage_variants_differ_on_unmatched_cells(spark, deliver):
    cell_keys = {"year": 2011, "country": "England", "sex": 1}
    source = deliver(
        census_linked=[
            make_census_row(dob_census="1900-01-01"),
            make_census_row(dob_census="2011-01-01"),
        ],
        pop_estimates=[
            cell_keys | {"age": 90, "population": 4},
            cell_keys | {"age": 50, "population": 6},
        ],
    )
    overall_filter = "year = 2011 AND age_grp = 'All' AND sex = 'All'"
    coverage_dfs = [
        population.population_coverage(spark, source).filter(overall_filter),
        population.population_coverage_matched_cells(spark, source).filter(
            overall_filter
        ),
        population.population_coverage_full_benchmark(spark, source).filter(
            "year = 2011"
        ),
    ]
    assert [df.first().coverage for df in coverage_dfs] == [None, 25.0, 10.0]


def test_person_years_match_day_by_day_count(spark, deliver):
    lifespans = [
        (date(2001, 12, 30), None),
        (date(1921, 6, 1), date(2021, 12, 31)),
        (date(1955, 3, 1), date(2015, 2, 14)),
        (date(2011, 3, 27), date(2011, 3, 27)),
        (date(1950, 1, 1), date(2011, 3, 26)),
    ]
    expected = {}
    for dob, dod in lifespans:
        day = date(2011, 3, 27)
        while day <= min(dod or date.max, date(2021, 12, 30)):
            age_band = min((day - dob).days // 3650 * 10, 90)
            counts = expected.setdefault((day.year, age_band), [0, 0])
            counts[:] = counts[0] + 1, counts[1] + (day == dod)
            day += timedelta(1)

    census_rows = [
        make_census_row(dob_census=str(dob), dod_deaths=str(dod))
        for dob, dod in lifespans * 2
    ]
    rows = to_dicts(
        population.person_years_mortality(spark, deliver(census_linked=census_rows))
    )
    assert expected == {
        (row["year"], int(row["age_grp"][0]) * 10): [row["person_days"], row["deaths"]]
        for row in rows
    }
