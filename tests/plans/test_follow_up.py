"""Tests for death coverage and mid-year counts with caller-specified periods and years."""

from datetime import date

import pytest

from cohortgauge import study
from cohortgauge.catalogue import JOBS
from cohortgauge.plans.sql import substitute_study_period
from cohortgauge.sources.csv import read_csv
from cohortgauge.study import DateRange
from tests.comparison import SQL_STATEMENTS, assert_same_rows, to_sorted_rows, run_sql
from tests.made_up import ENGLISH_POSTCODE, death, make_census_row

OUTPUTS = [
    "lookup_linkage_rate",
    "death_coverage_cells",
    "death_coverage_summary",
    "death_coverage_by_month",
    "midyear_population",
]
YEAR_END_RANGE = DateRange(date(2021, 12, 1), date(2021, 12, 31))


@pytest.fixture
def december_deaths(deliver) -> str:
    days = ["20211130", "20211201", "20211231", "20220101"]
    death_rows = [death(n, dod=day, dodyr=2021, dodmt=12) for n, day in enumerate(days)]
    census_rows = [
        make_census_row(nhsno_deaths="P2", dod_deaths="2022-07-01"),
        make_census_row(dod_deaths="2022-06-30"),
    ]
    return deliver(
        death_records=death_rows,
        postcode_lookup=[ENGLISH_POSTCODE],
        census_linked=census_rows,
    )


def test_rerun_overwrites_all_outputs_using_new_period_and_years(
    spark, awkward_tables, tmp_path
):
    for period, years in [
        (DateRange(date(2012, 2, 29), date(2023, 1, 1)), range(2019, 2025)),
        (study.FOLLOW_UP, study.COHORT_YEARS),
    ]:
        options = {"output": str(tmp_path), "period": period, "years": years}
        JOBS["extended_follow_up"](spark, awkward_tables, **options)
        for name in OUTPUTS:
            expected = run_sql(
                substitute_study_period(SQL_STATEMENTS[name], *period, years),
                awkward_tables,
            )
            schema = spark.createDataFrame(expected).schema
            assert_same_rows(
                read_csv(spark, str(tmp_path / "csv" / name), schema), expected
            )


def test_population_is_counted_only_for_requested_years(spark, december_deaths):
    years = [2023, 2022, 2022]
    overview_df = JOBS["extended_follow_up"](
        spark, december_deaths, period=YEAR_END_RANGE, years=years
    )
    assert to_sorted_rows(overview_df) == [
        (2021, None, 1.0, 2, 1, 0.5),
        (2022, 1, None, 0, 0, None),
        (2023, 0, None, 0, 0, None),
    ]
    totals_df = JOBS["midyear_control_totals"](spark, december_deaths, years=years)
    assert to_sorted_rows(totals_df.select("year", "n")) == [(2022, 1), (2023, 0)]


def test_population_coverage_supports_estimates_for_later_years(spark, deliver):
    estimate = {
        "year": 2022,
        "country": "England",
        "sex": 1,
        "age": 72,
        "population": 4,
    }
    source = deliver(census_linked=[make_census_row()], pop_estimates=[estimate])
    report_df = JOBS["population_coverage"](spark, source, years=[2022])
    assert set(to_sorted_rows(report_df.select("year", "coverage"))) == {(2022, 25.0)}


@pytest.mark.parametrize(
    "name", ["year", "year_sex", "age_year_sex", "age_sex", "month"]
)
def test_period_can_include_last_day_of_2021(spark, december_deaths, name):
    report_df = JOBS[f"death_coverage_by_{name}"](
        spark, december_deaths, period=YEAR_END_RANGE
    )
    assert to_sorted_rows(report_df.select("deaths_in_census", "deaths")) == [(1, 2)]


@pytest.mark.parametrize(("first_day", "months"), [(1, [("2021-12",)]), (2, [])])
def test_chart_excludes_only_partial_months(spark, december_deaths, first_day, months):
    period = YEAR_END_RANGE._replace(first=date(2021, 12, first_day))
    series_df = JOBS["death_chart_series"](spark, december_deaths, period=period)
    assert to_sorted_rows(series_df.filter("chart = 'month'").select("x")) == months


@pytest.mark.parametrize("name", ["death_coverage_by_area", "uncovered_death_reasons"])
def test_breakdowns_use_requested_period(spark, awkward_tables, name):
    period = DateRange(date(2015, 6, 15), date(2022, 12, 31))
    statement = substitute_study_period(
        SQL_STATEMENTS[name], *period, study.COHORT_YEARS
    )
    report_df = JOBS[name](spark, awkward_tables, period=period)
    assert_same_rows(report_df, run_sql(statement, awkward_tables))


def test_rolling_coverage_and_model_use_requested_period(spark, december_deaths):
    rolling_df = JOBS["death_coverage_rolling"](
        spark, december_deaths, period=YEAR_END_RANGE
    )
    assert to_sorted_rows(rolling_df) == [(date(2021, 12, 1), 2, 1, 0.5, 0.5, None)]
    terms_df = JOBS["death_coverage_model"](
        spark, december_deaths, period=YEAR_END_RANGE
    )
    assert set(to_sorted_rows(terms_df.select("deaths"))) == {(2,)}
    with pytest.raises(ValueError, match="no month starts"):
        partial_month = YEAR_END_RANGE._replace(first=date(2021, 12, 2))
        JOBS["death_coverage_rolling"](spark, december_deaths, period=partial_month)


def test_charts_and_checks_use_requested_years(spark, deliver):
    estimate = {
        "year": 2022,
        "country": "England",
        "sex": 1,
        "age": 72,
        "population": 4,
    }
    source = deliver(
        census_linked=[make_census_row()],
        pop_estimates=[estimate],
        death_records=[death(1), death(2, dod="20211231", dodyr=2021, dodmt=12)],
        postcode_lookup=[ENGLISH_POSTCODE],
    )
    series_df = JOBS["chart_series"](spark, source, period=YEAR_END_RANGE, years=[2022])
    yearly_df = series_df.filter("chart = 'year'").select("subject", "x")
    assert to_sorted_rows(yearly_df) == [("deaths", "2021"), ("population", "2022")]
    for name in "benchmark_join_checks", "population_coverage_matched_cells":
        assert set(
            to_sorted_rows(JOBS[name](spark, source, years=[2022]).select("year"))
        ) == {(2022,)}


@pytest.mark.parametrize("name", ["extended_follow_up", "full_study_run"])
def test_reversed_period_raises_before_writing_output(spark, deliver, tmp_path, name):
    reversed_period = DateRange(*reversed(YEAR_END_RANGE))
    with pytest.raises(ValueError, match="ends before it begins"):
        JOBS[name](spark, deliver(), output=str(tmp_path), period=reversed_period)
    assert not any(tmp_path.iterdir())
