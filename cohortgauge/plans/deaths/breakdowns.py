"""Breakdowns of cohort coverage of English deaths, based on deduplicated registrations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    expr,
    isnull,
    trunc,
    try_divide,
    when,
)

from cohortgauge import study
from cohortgauge.functions.categories import age_band, passes_all_rules
from cohortgauge.functions.measures import sum_if
from cohortgauge.models import glm
from cohortgauge.operators.coverage import Rate, share_within_group
from cohortgauge.operators.frames import fill_missing_keys, alias_columns
from cohortgauge.operators.joins import flag_members, lookup_join
from cohortgauge.plans.cohort import filter_residents
from cohortgauge.plans.deaths.geography import (
    deduplicate_english_postcodes,
    filter_follow_up_deaths,
)
from cohortgauge.study import FOLLOW_UP, DateRange

COVERAGE = Rate("covered", "deaths")


def select_registrations(
    deaths: DataFrame, *columns: str, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Select follow-up deaths with the columns needed for coverage. Supports streaming input."""
    follow_up_deaths = filter_follow_up_deaths(deaths, period)
    return follow_up_deaths.select("death_id", "nhsno", "pcd", "death_date", *columns)


def get_english_deaths(
    deaths: DataFrame,
    postcodes: DataFrame,
    *columns: str,
    areas: Sequence[str] = (),
    period: DateRange = FOLLOW_UP,
) -> DataFrame:
    """Return deduplicated English follow-up deaths with extra columns and postcode attributes."""
    registrations = select_registrations(deaths, *columns, period=period)
    lookup = deduplicate_english_postcodes(postcodes, *areas)
    return lookup_join(
        registrations.distinct(), lookup, ["pcd"], "inner", skewed_like=registrations
    )


def _count_by_identifier(deaths: DataFrame, **by: Column) -> DataFrame:
    """Pre-aggregate deaths by identifier and group to limit join skew from shared identifiers."""
    return deaths.groupBy("nhsno", *alias_columns(**by)).agg(count("*").alias("deaths"))


def get_covered_identifiers(census: DataFrame) -> DataFrame:
    """Return the distinct, non-null death register identifiers of residents."""
    return filter_residents(census).select("nhsno_deaths").dropna().distinct()


def compute_coverage(deaths: DataFrame, covered: DataFrame, **by: Column) -> DataFrame:
    """Compute total deaths, covered deaths and the coverage rate for each group.

    ``deaths`` comes from ``get_english_deaths`` and ``covered`` from ``get_covered_identifiers``.
    """
    flagged = flag_members(
        _count_by_identifier(deaths, **by), covered, "nhsno", "is_resident"
    )
    counts = flagged.withColumn("covered", expr("if(is_resident, deaths, 0)"))
    return COVERAGE.pool(counts, list(by)).select(*by, "deaths", "covered", "coverage")


def compute_monthly_coverage(deaths: DataFrame, covered: DataFrame) -> DataFrame:
    """Compute coverage for each ``death_month`` with at least one death."""
    return compute_coverage(deaths, covered, death_month=trunc("death_date", "month"))


def compute_coverage_by_area(
    deaths: DataFrame,
    postcodes: DataFrame,
    census: DataFrame,
    period: DateRange = FOLLOW_UP,
) -> DataFrame:
    """Compute coverage by region and urban-rural class, with subtotals and a grand total."""
    areas = {name: col(name) for name in ("rgn", "ru11ind")}
    english_deaths = get_english_deaths(
        deaths, postcodes, areas=list(areas), period=period
    )
    cells = compute_coverage(english_deaths, get_covered_identifiers(census), **areas)
    report = COVERAGE.margins(cells, [["rgn", "ru11ind"], ["rgn"], ["ru11ind"]])
    return report.select(*cells.columns)


def _list_month_starts(period: DateRange) -> list[date]:
    years = range(period.first.year, period.last.year + 1)
    starts = (date(year, month, 1) for year in years for month in range(1, 13))
    return [start for start in starts if period.first <= start <= period.last]


def compute_rolling_coverage(
    deaths: DataFrame,
    postcodes: DataFrame,
    census: DataFrame,
    period: DateRange = FOLLOW_UP,
) -> DataFrame:
    """Compute monthly, rolling 12-month and prior-year coverage for months starting in the period."""
    if not (months := _list_month_starts(period.checked())):
        raise ValueError(f"no month starts within {period.first}..{period.last}")
    english_deaths = get_english_deaths(deaths, postcodes, period=period)
    monthly_coverage = compute_monthly_coverage(
        english_deaths, get_covered_identifiers(census)
    )
    lag = col("lag")

    def coverage_if(condition: Column) -> Column:
        return try_divide(sum_if(condition, "covered"), sum_if(condition, "deaths"))

    # Explode over lags 0-12 so each month's counts contribute to that month and the next twelve.
    series = (
        monthly_coverage.filter(col("death_month") >= months[0])
        .withColumn("lag", expr("explode(sequence(0, 12))"))
        .groupBy(add_months("death_month", lag).alias("death_month"))
        .agg(
            *alias_columns(
                deaths=sum_if(lag == 0, "deaths"),
                covered=sum_if(lag == 0, "covered"),
                coverage=coverage_if(lag == 0),
                coverage_12m=coverage_if(lag < 12),
                coverage_year_before=coverage_if(lag == 12),
            )
        )
        .filter(col("death_month") <= months[-1])
    )
    expected_keys = [[month] for month in months]
    return fill_missing_keys(
        series, expected_keys, "death_month date", zero=["deaths", "covered"]
    )


def count_uncovered_by_reason(
    deaths: DataFrame,
    postcodes: DataFrame,
    census: DataFrame,
    period: DateRange = FOLLOW_UP,
) -> DataFrame:
    """Count uncovered deaths by year and first matching exclusion reason."""
    on_census, respondent, resident = (
        passes_all_rules(study.RESIDENT_RULES[:n]) for n in (1, 2, 3)
    )
    census_flags = census.groupBy(col("nhsno_deaths").alias("nhsno")).agg(
        *alias_columns(
            on_census=bool_or(on_census),
            respondent=bool_or(respondent),
            resident=bool_or(resident),
        )
    )
    year = F.year("death_date")
    age = col("ageinyrs")
    # Age at death gives two possible birth years; both must be after the census year.
    born_after_census = (age >= 0) & (age < year - (study.CENSUS_DAY.year + 1))
    reason = (
        when(isnull("nhsno"), "no_identifier")
        .when(col("respondent"), "not_usual_resident")
        .when(col("on_census"), "not_respondent")
        .when(col("born_later"), "born_after_census")
        .otherwise("not_found")
    )
    english_deaths = get_english_deaths(deaths, postcodes, "ageinyrs", period=period)
    return (
        _count_by_identifier(english_deaths, year=year, born_later=born_after_census)
        .join(census_flags, "nhsno", "left")
        .filter("resident IS NOT TRUE")
        .groupBy("year", reason.alias("reason"))
        .agg(F.sum("deaths").alias("deaths"))
        .withColumn("share", share_within_group("deaths", ["year"]))
    )


def fit_coverage_model(
    deaths: DataFrame,
    postcodes: DataFrame,
    census: DataFrame,
    period: DateRange = FOLLOW_UP,
) -> DataFrame:
    """Fit a ridge logistic regression of coverage on year, sex and age band.

    Returns the coefficients. The result is empty unless both covered and uncovered deaths occur.
    """
    factors = {
        "year": F.year("death_date"),
        "sex": col("sex"),
        "age_grp": age_band(col("ageinyrs")),
    }
    english_deaths = get_english_deaths(
        deaths, postcodes, "sex", "ageinyrs", period=period
    )
    cells = compute_coverage(english_deaths, get_covered_identifiers(census), **factors)
    model = glm.fit(
        cells, list(factors), events="covered", trials="deaths", family=glm.LOGISTIC
    )
    return model.terms.withColumnRenamed("trials", "deaths")
