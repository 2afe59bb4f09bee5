"""Benchmark and weight the cohort against the population, deduplicating members and estimates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    try_divide,
    year,
)

from cohortgauge import study
from cohortgauge.functions.categories import top_code
from cohortgauge.functions.dates import iso_date
from cohortgauge.functions.measures import percent, total, sum_if
from cohortgauge.models.raking import rake
from cohortgauge.operators.frames import alias_columns
from cohortgauge.plans.cohort import (
    explode_midyear_survivors,
    get_distinct_member_demographics,
    filter_residents,
)
from cohortgauge.plans.hospital.records import PATIENT_ID, select_patient_records
from cohortgauge.plans.population.midyear import CELL_KEY
from cohortgauge.sources.inputs import TablesByType

EARLIEST_PLAUSIBLE_BIRTH = date(1900, 1, 1)


def deduplicate_estimates(estimates: DataFrame) -> DataFrame:
    """Keep the largest ``population`` per benchmark-year cell, dropping null keys and values."""
    valid_estimates = estimates.filter(col("year").isin(*study.BENCHMARK_YEARS))
    valid_estimates = valid_estimates.dropna(subset=[*CELL_KEY, "population"])
    return valid_estimates.groupBy(*CELL_KEY).agg(
        F.max("population").alias("population")
    )


def aggregate_member_cells(people: DataFrame, **measures: Column) -> DataFrame:
    """Compute the mid-year count ``n`` of living members and any extra ``measures`` per cell."""
    return (
        explode_midyear_survivors(people, study.BENCHMARK_YEARS)
        .withColumn("age", top_code(col("age"), study.AGE_CAP))
        .groupBy(*CELL_KEY)
        .agg(*alias_columns(n=count("*"), **measures))
    )


def compute_full_benchmark_coverage(
    cells: DataFrame, estimates: DataFrame, *measures: str
) -> DataFrame:
    """Compute coverage per year and country, with all estimated cells in the denominator.

    Members in cells with no matching estimate are counted as ``unplaced``. Any extra ``measures``
    are summed over matched cells only.
    """
    has_estimate = isnotnull("population")
    return (
        cells.join(deduplicate_estimates(estimates), list(CELL_KEY), "full")
        .groupBy("year", "country")
        .agg(
            *alias_columns(
                census=sum_if(has_estimate, "n"),
                unplaced=sum_if(~has_estimate, "n"),
                population=total("population"),
                **{name: sum_if(has_estimate, name) for name in measures},
            )
        )
        .withColumn("coverage", percent("census", "population"))
    )


def rake_cell_weights(
    census: DataFrame, estimates: DataFrame, n_iterations: int
) -> DataFrame:
    """Rake each year's cell weights to the population margins for age, sex and country."""
    targets = deduplicate_estimates(estimates).filter("population > 0")
    cells = aggregate_member_cells(get_distinct_member_demographics(census)).join(
        targets, list(CELL_KEY)
    )
    weighted = rake(
        cells, ["year"], ["age", "sex", "country"], "n", "population", n_iterations
    )
    return weighted.drop("population")


def compute_dual_system_estimate(census: DataFrame, tables: TablesByType) -> DataFrame:
    """Compute Chapman's capture-recapture estimate of the census-day population by birth decade.

    The two capture lists are the residents' NHS numbers and the census year's hospital patients.
    """
    residents = filter_residents(census).filter("final_nhs_number IS NOT NULL")
    residents = residents.groupBy(col("final_nhs_number").alias(PATIENT_ID)).agg(
        *alias_columns(census_birth=F.max(iso_date("dob_census")), on_census=lit(True))
    )
    patients = select_patient_records(tables, "birth_date").filter(
        col("year") == study.CENSUS_DAY.year
    )
    patients = patients.groupBy(PATIENT_ID).agg(
        *alias_columns(hospital_birth=F.max("birth_date"), in_hospital=lit(True))
    )
    birth_date = coalesce("census_birth", "hospital_birth")
    return (
        residents.join(patients, PATIENT_ID, "full")
        .filter(birth_date.between(EARLIEST_PLAUSIBLE_BIRTH, study.CENSUS_DAY))
        .groupBy((year(birth_date) - year(birth_date) % 10).alias("birth_decade"))
        .agg(
            expr("count(on_census) AS n_census"),
            expr("count(in_hospital) AS n_hospital"),
            expr("count_if(on_census AND in_hospital) AS n_both"),
        )
        .withColumn(
            "estimate", expr("(n_census + 1d) * (n_hospital + 1) / (n_both + 1) - 1")
        )
        .withColumn("coverage", try_divide("n_census", "estimate"))
    )
