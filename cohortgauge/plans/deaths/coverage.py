"""Published death coverage: fine-grained cells and the tables and charts aggregated from them.

These figures equal the row counts of a join of deaths, postcodes and census, so duplicates in any
input increase the counts. ``breakdowns`` counts each registration once instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    expr,
    isnotnull,
    lit,
    when,
)

from cohortgauge import study
from cohortgauge.functions.categories import age_band, passes_all_rules
from cohortgauge.functions.dates import month_start
from cohortgauge.operators.charts import Chart, explode_chart_points, label_points
from cohortgauge.operators.coverage import Rate
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.plans.cohort import sex_label
from cohortgauge.plans.deaths.geography import (
    filter_english_postcodes,
    filter_follow_up_deaths,
)
from cohortgauge.study import DateRange

COVERAGE = Rate("deaths_in_census", "deaths")
CELLS_SCHEMA = """ageinyrs int, sex int, dodyr int, dodmt int, deaths_in_census bigint,
    deaths bigint, coverage double, dodym date"""
CELLS_ORDER = ("dodyr", "sex", "ageinyrs", "dodmt")


def cells(
    deaths: DataFrame,
    postcodes: DataFrame,
    census: DataFrame,
    period: DateRange = study.FOLLOW_UP,
) -> DataFrame:
    """Compute coverage of English deaths by recorded age, sex, year and month.

    ``deaths_in_census`` is null in a cell where no death matches any census row, and 0 where
    only non-residents match. All three tables are pre-aggregated to row counts, so duplicates
    multiply the counts without join fan-out, and a shared identifier joins once per cell.
    """
    postcode_counts = (
        filter_english_postcodes(postcodes)
        .groupBy("pcd")
        .agg(count("*").alias("places"))
    )
    census_counts = census.groupBy(col("nhsno_deaths").alias("nhsno")).agg(
        *alias_columns(
            people=count("*"),
            residents=count_if(passes_all_rules(study.RESIDENT_RULES)),
        )
    )
    group_keys = ["ageinyrs", "sex", "dodyr", "dodmt"]
    follow_up_deaths = filter_follow_up_deaths(deaths, period).select(
        "pcd", "nhsno", *group_keys
    )
    counts = (
        lookup_join(follow_up_deaths, postcode_counts, ["pcd"], "inner")
        .groupBy("nhsno", *group_keys)
        .agg(F.sum("places").alias("rows"))
        .join(census_counts, "nhsno", "left")
        .groupBy(*group_keys)
        .agg(
            expr("sum(rows * residents) AS deaths_in_census"),
            expr("sum(rows * coalesce(people, 1)) AS deaths"),
        )
    )
    return COVERAGE.derive(counts).withColumn(
        "dodym", month_start(col("dodyr"), col("dodmt"))
    )


def _known_sex_label() -> Column:
    """Return the sex label, or null for codes above the female code (indeterminate or unknown)."""
    return when(col("sex") <= study.FEMALE_CODE, sex_label(col("sex")))


def _with_age_group(coverage_cells: DataFrame) -> DataFrame:
    return coverage_cells.withColumn("age_grp", age_band(col("ageinyrs")))


def pooled(coverage_cells: DataFrame, *by: str) -> DataFrame:
    """Aggregate coverage cells by any combination of their key columns, ``dodym`` and ``age_grp``."""
    return COVERAGE.pool(_with_age_group(coverage_cells), by)


def by_month(coverage_cells: DataFrame) -> DataFrame:
    """Aggregate coverage cells by recorded year and month, including invalid values."""
    return pooled(coverage_cells, "dodym", "dodyr", "dodmt")


def aggregate_by_age_and_sex(coverage_cells: DataFrame) -> DataFrame:
    """Aggregate coverage cells for male and female deaths by ``sex`` label and ``age_grp``."""
    labelled = coverage_cells.withColumn("sex", _known_sex_label()).filter(
        "sex IS NOT NULL"
    )
    return pooled(labelled, "sex", "age_grp")


def summarise_coverage(coverage_cells: DataFrame) -> DataFrame:
    """Summarise coverage overall, by year, by sex, and by sex and age band.

    Deaths of unknown sex are included in the overall and yearly totals but have no separate rows.
    """
    labelled = _with_age_group(coverage_cells).withColumns(
        {"sex": _known_sex_label(), "year": col("dodyr")}
    )
    report = COVERAGE.margins(labelled, [["sex", "age_grp"], ["sex"], ["year"]])
    return report.filter("sex IS NOT NULL")


def chart_series(
    coverage_cells: DataFrame, period: DateRange = study.FOLLOW_UP
) -> DataFrame:
    """Build the data points for the coverage charts by age and sex, by month and by year."""
    sex, year = _known_sex_label(), col("dodyr")
    # The first month is incomplete when follow-up starts mid-month, as it does on census day.
    start = period.first
    is_partial_month = (
        (year <= start.year) & (col("dodmt") == start.month) & lit(start.day > 1)
    )
    charts = [
        Chart("age_sex", sex.isNotNull(), x=age_band(col("ageinyrs")), series=sex),
        Chart(
            "month",
            isnotnull("dodym") & ~is_partial_month,
            x=date_format("dodym", "yyyy-MM"),
        ),
        Chart("year", year.isNotNull(), x=year),
    ]
    points = COVERAGE.pool(
        explode_chart_points(coverage_cells, charts), ["chart", "x", "series"]
    )
    return label_points(points, COVERAGE.part, COVERAGE.whole)
