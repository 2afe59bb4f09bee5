"""Cohort inclusion criteria and demographics.

The study defines two populations. *Residents* answered the census as usual residents and are used
to measure death and hospital coverage. *Members* are residents who are also linked to the patient
register and are followed over time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, explode, isnull, lit

from cohortgauge import study
from cohortgauge.functions.categories import if_else, passes_all_rules
from cohortgauge.functions.dates import iso_date, midyear, days_to_whole_years
from cohortgauge.operators.frames import alias_columns


def filter_residents(census: DataFrame) -> DataFrame:
    """Filter the census to actual respondents who are usual residents."""
    return census.filter(passes_all_rules(study.RESIDENT_RULES))


def filter_members(census: DataFrame) -> DataFrame:
    """Filter the census to residents who are linked to the patient register."""
    return census.filter(passes_all_rules(study.COHORT_RULES))


def is_in_england() -> Column:
    """Return true if the census region is not Wales, or null if the region is unknown."""
    return col("region_code_census") != study.WALES_CODE


def filter_english_residents(census: DataFrame) -> DataFrame:
    """Filter the census to residents of England, whom English hospital records should cover."""
    return filter_residents(census).filter(is_in_england())


def country() -> Column:
    """Map the census region to ``England``, ``Wales`` or null."""
    return if_else(is_in_england(), "England", "Wales")


def sex_label(code: Column) -> Column:
    """Map the male code to ``Male`` and any other code to ``Female``, preserving nulls."""
    return if_else(code == study.MALE_CODE, "Male", "Female")


def select_demographics(census: DataFrame, *columns: str) -> DataFrame:
    """Derive ``sex``, ``country``, ``birth_date`` and ``death_date``, and keep ``columns``."""
    return census.select(
        *alias_columns(
            sex=col("sex_census").try_cast("int"),
            country=country(),
            birth_date=iso_date("dob_census"),
            death_date=iso_date("dod_deaths"),
        ),
        *columns,
    )


def get_distinct_member_demographics(census: DataFrame, *columns: str) -> DataFrame:
    """Return member demographics after dropping exact duplicate census rows."""
    return select_demographics(filter_members(census).distinct(), *columns)


def is_alive_after(day: Column) -> Column:
    """Return whether a person is alive after ``day``. A null ``death_date`` counts as alive."""
    return isnull("death_date") | (col("death_date") > day)


def explode_midyear_survivors(
    demographics: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Explode each input row to one row per ``year`` in which the person is alive after 30 June.

    Adds the mid-year ``age``, which is null without a birth date and negative before birth.
    """
    return (
        demographics.withColumn(
            "year", explode(lit(sorted(set(years))).cast("array<int>"))
        )
        .withColumn("day", midyear(col("year")))
        .filter(is_alive_after(col("day")))
        .withColumn("age", days_to_whole_years(datediff("day", "birth_date")))
    )
