"""Published population coverage: the cohort alive each 30 June compared with population estimates.

These figures use plain join row counts, so duplicate census rows, links and estimates inflate the
totals, and cells without members are excluded from the denominator. ``benchmark`` avoids both.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from cohortgauge import study
from cohortgauge.functions.categories import age_band, top_code
from cohortgauge.functions.dates import midyear
from cohortgauge.functions.measures import percent, strict_sum
from cohortgauge.operators.charts import Chart, explode_chart_points, label_points
from cohortgauge.operators.coverage import POOLED, all_grains, margins
from cohortgauge.operators.frames import fill_missing_keys, explode_rows, alias_columns
from cohortgauge.operators.joins import lookup_join_with_counts, null_safe_join
from cohortgauge.plans.cohort import (
    explode_midyear_survivors,
    select_demographics,
    filter_members,
    is_alive_after,
    sex_label,
)
from cohortgauge.plans.linkage.links import PERSON_ID

CELL_KEY = ("year", "country", "sex", "age")
COUNTS_SCHEMA = "age int, sex int, country string, n bigint, year int"

logger = logging.getLogger(__name__)


def _find_people_with_multiple_links(linkage: DataFrame) -> DataFrame:
    """Return link counts for the few people a left join to ``linkage`` would duplicate."""
    return linkage.groupBy(PERSON_ID).agg(count("*").alias("links")).filter("links > 1")


def counts(
    census: DataFrame,
    linkage: DataFrame | None,
    years: Sequence[int] = study.COHORT_YEARS,
) -> DataFrame:
    """Count members alive on 30 June by year, country, sex and age in a single census scan.

    If ``linkage`` is provided, a member with multiple links is counted once per link.
    """
    members = select_demographics(filter_members(census), PERSON_ID)
    count_expr = count("*")
    if linkage is not None:
        members = lookup_join_with_counts(
            members, _find_people_with_multiple_links(linkage), PERSON_ID, "rows"
        )
        count_expr = expr("sum(rows * coalesce(links, 1))")
    cells = (
        explode_midyear_survivors(members, years)
        .groupBy(*CELL_KEY)
        .agg(count_expr.alias("n"))
    )
    return cells.select("age", "sex", "country", "n", "year")


def compute_control_totals(
    census: DataFrame, linkage: DataFrame, years: Sequence[int] = study.COHORT_YEARS
) -> DataFrame:
    """Count living members per year as joined rows (``n``), census rows and distinct persons."""
    years = sorted(set(years))
    alive_counts = {
        f"alive_{year}": count_if(is_alive_after(midyear(lit(year)))) for year in years
    }
    year_rows = [{"year": lit(year), "rows": col(f"alive_{year}")} for year in years]
    totals = (
        select_demographics(filter_members(census), PERSON_ID)
        .groupBy(PERSON_ID)
        .agg(*alias_columns(**alive_counts))
        .join(_find_people_with_multiple_links(linkage), PERSON_ID, "left")
        .select(PERSON_ID, "links", explode_rows(*year_rows))
        .groupBy("year")
        .agg(
            expr("sum(rows * coalesce(links, 1)) AS n"),
            expr("sum(rows) AS n_rows"),
            expr(f"count_if(rows > 0 AND {PERSON_ID} IS NOT NULL) AS n_persons"),
        )
    )
    return fill_missing_keys(
        totals, [[year] for year in years], "year int", ["n", "n_rows", "n_persons"]
    )


def build_benchmark_cells(
    midyear_counts: DataFrame,
    estimates: DataFrame,
    years: Sequence[int] = study.BENCHMARK_YEARS,
) -> DataFrame:
    """Top-code ages to match the estimates, then join counts to estimates on ``CELL_KEY``."""
    cells = (
        midyear_counts.filter(col("year").isin(*years))
        .withColumn("age", top_code(col("age"), study.AGE_CAP))
        .groupBy(*CELL_KEY)
        .agg(F.sum("n").alias("census"))
    )
    joined = null_safe_join(cells, estimates.select(*CELL_KEY, "population"), CELL_KEY)
    return joined.select("sex", "year", "country", "age", "census", "population")


def check_benchmark_join(cells: DataFrame) -> DataFrame:
    """Check benchmark cells for duplicates and null populations, per year and country."""
    n_cells = count_distinct(struct("sex", "age"))
    n_joined = count("*")
    n_no_population = count_if(isnull("population"))
    return cells.groupBy("year", "country").agg(
        *alias_columns(
            n_cells=n_cells,
            n_joined=n_joined,
            n_no_population=n_no_population,
            rows_kept=n_joined == n_cells,
            complete=n_no_population == 0,
        )
    )


def coverage(cells: DataFrame) -> DataFrame:
    """Compute England's yearly coverage percentage overall and by age band, sex and both.

    A null population in any cell makes every population total that includes it null.
    """
    england_cells = cells.filter("country = 'England'").withColumn(
        "age_grp", age_band(col("age"))
    )
    grains = [("year", *grain) for grain in all_grains("age_grp", "sex")]
    totals = margins(
        england_cells,
        grains,
        census=F.sum("census"),
        population=strict_sum("population"),
    )
    sex_code = col("sex").try_cast("int")
    label = when(col("sex") == POOLED, POOLED).otherwise(sex_label(sex_code))
    return totals.select(
        "year",
        "age_grp",
        *alias_columns(sex=label, sex_code=sex_code),
        "census",
        "population",
        percent("census", "population").alias("coverage"),
    )


def chart_series(coverage_df: DataFrame) -> DataFrame:
    """Build chart points by year, by year and age, and by age and sex for the census year."""
    year = col("year")
    band = col("age_grp")
    sex = col("sex")
    is_sex_pooled = sex.eqNullSafe(POOLED)
    census_year = study.CENSUS_DAY.year
    charts = [
        Chart("year", is_sex_pooled & (band == POOLED), x=year),
        # Exclude the youngest band, which soon empties because the cohort is closed to births.
        Chart("year_age", is_sex_pooled & (band != "0-9"), x=year, series=band),
        Chart(f"age_{census_year}", is_sex_pooled & (year == census_year), x=band),
        Chart(
            f"age_sex_{census_year}",
            ~is_sex_pooled & (year == census_year),
            x=band,
            series=sex,
        ),
    ]
    return label_points(
        explode_chart_points(coverage_df, charts), "census", "population"
    )


def log_headcounts(midyear_counts: DataFrame) -> None:
    """Log the size of the living cohort in each year."""
    for year, headcount in sorted(midyear_counts.groupBy("year").sum("n").collect()):
        logger.info("cohort alive on 30 June %d: %d", year, headcount)


def log_join_checks(cells: DataFrame) -> None:
    """Log whether joining the estimates added rows or left cells without a population."""
    checks = check_benchmark_join(cells).collect()
    n_added = sum(check.n_joined - check.n_cells for check in checks)
    n_unmatched = sum(check.n_no_population for check in checks)
    logger.log(
        logging.WARNING if n_added or n_unmatched else logging.INFO,
        "joining the population estimates added %d rows and left %d without a population",
        n_added,
        n_unmatched,
    )
