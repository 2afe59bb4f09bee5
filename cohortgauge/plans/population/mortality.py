"""Cohort mortality rates. Unexpectedly low rates suggest unlinked deaths."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
    year,
)

from cohortgauge import study
from cohortgauge.functions.categories import age_band, age_band_labels
from cohortgauge.functions.dates import DAYS_PER_YEAR, midyear, days_to_whole_years
from cohortgauge.models import glm
from cohortgauge.operators.frames import alias_columns
from cohortgauge.plans.cohort import (
    explode_midyear_survivors,
    get_distinct_member_demographics,
)
from cohortgauge.study import DateRange

RATE_MULTIPLIER = 100_000
_BAND_YEARS = 10
_BAND_DAYS = _BAND_YEARS * DAYS_PER_YEAR
# Minimal regularisation to keep the coefficient finite for a factor level with no deaths.
_RATE_MODEL_PENALTY = 1e-3


def build_member_follow_up(
    census: DataFrame, period: DateRange = study.FOLLOW_UP
) -> DataFrame:
    """Return distinct members alive at the start of the period, with their ``exit`` date."""
    return (
        get_distinct_member_demographics(census)
        .withColumn("exit", least("death_date", lit(period.last)))
        .filter((col("birth_date") <= period.first) & (col("exit") >= period.first))
    )


def compute_person_years(
    census: DataFrame, period: DateRange = study.FOLLOW_UP
) -> DataFrame:
    """Compute person-days, deaths and mortality rate by calendar year, sex and attained age band.

    Follow-up is split at year and age band boundaries rather than exploded to one row per day.
    """
    by_year = (
        build_member_follow_up(census, period)
        .withColumn("year", explode(sequence(lit(period.first.year), year("exit"))))
        .withColumns(
            {
                "first": greatest(expr("make_date(year, 1, 1)"), lit(period.first)),
                "last": least(expr("make_date(year, 12, 31)"), "exit"),
            }
        )
    )
    # From here on, dates are expressed as days since birth.
    age_intervals = by_year.select(
        "year",
        "sex",
        *(
            datediff(date_col, "birth_date").alias(date_col)
            for date_col in ("first", "last", "death_date")
        ),
    )
    first = col("first")
    last = col("last")
    band_start = col("band_start")
    segments = age_intervals.withColumn(
        "band_start",
        explode(sequence(first - first % _BAND_DAYS, last, lit(_BAND_DAYS))),
    )
    segment_start = greatest(first, band_start)
    segment_end = least(last, band_start + (_BAND_DAYS - 1))
    band_totals = segments.groupBy("year", "sex", "band_start").agg(
        *alias_columns(
            person_days=F.sum(segment_end - segment_start + 1),
            deaths=count_if(col("death_date") == segment_end),
        )
    )
    return (
        band_totals.groupBy(
            "year", "sex", age_band(days_to_whole_years(band_start)).alias("age_grp")
        )
        .agg(*alias_columns(person_days=F.sum("person_days"), deaths=F.sum("deaths")))
        .withColumn(
            "rate",
            col("deaths") * float(RATE_MULTIPLIER * DAYS_PER_YEAR) / col("person_days"),
        )
    )


def build_life_table(person_years_df: DataFrame) -> DataFrame:
    """Build an abridged life table per sex from the output of ``compute_person_years``.

    The hazard is assumed constant within each band. ``life_expectancy`` is measured at the start of
    the band, and is null unless every older band has follow-up and the open-ended band has a death.
    """
    labels = age_band_labels()
    bands = (
        person_years_df.groupBy("sex", "age_grp")
        .agg(
            *alias_columns(
                person_years=F.sum("person_days") / DAYS_PER_YEAR,
                deaths=F.sum("deaths"),
            )
        )
        .withColumn("hazard", col("deaths") / col("person_years"))
        .withColumn("bands_left", array_position(lit(labels[::-1]), col("age_grp")))
    )
    # Accumulate backwards from the open-ended band, where life expectancy is 1 / hazard.
    hazards = collect_list("hazard").over(
        Window.partitionBy("sex").orderBy("bands_left")
    )

    def accumulate_expectancy(next_band_expectancy: Column, hazard: Column) -> Column:
        survival = exp(-_BAND_YEARS * hazard)
        years_in_band = when(hazard > 0, (1 - survival) / hazard).otherwise(_BAND_YEARS)
        return years_in_band + survival * next_band_expectancy

    expectancy = aggregate(
        F.slice("hazards", 2, len(labels)),
        expr("try_divide(1, hazards[0])"),
        accumulate_expectancy,
    )
    has_all_older_bands = array_size("hazards") == col("bands_left")
    return (
        bands.withColumn("hazards", hazards)
        .withColumn("life_expectancy", when(has_all_older_bands, expectancy))
        .drop("hazards", "bands_left")
    )


def build_risk_cells(census: DataFrame, *group_cols: str) -> DataFrame:
    """Count members at risk each 30 June and their deaths within a year, by year and age band.

    ``group_cols`` may add ``sex`` and ``region`` to the grouping.
    """
    members = get_distinct_member_demographics(census, "region_code_census")
    dies_within_year = col("death_date") <= midyear(col("year") + 1)
    return (
        explode_midyear_survivors(members, study.BENCHMARK_YEARS)
        .filter("age >= 0")
        .withColumnRenamed("region_code_census", "region")
        .groupBy("year", age_band(col("age")).alias("age_grp"), *group_cols)
        .agg(*alias_columns(at_risk=count("*"), deaths=count_if(dies_within_year)))
    )


def compute_standardised_rates(census: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute yearly mortality rates by region, age-standardised to the census-year estimates."""
    standard_population = (
        estimates.filter(
            (col("year") == study.CENSUS_DAY.year) & (col("population") > 0)
        )
        .groupBy(age_band(col("age")).alias("age_grp"))
        .agg(F.sum(col("population").cast("double")).alias("weight"))
    )
    # Broadcast the standard population, which has only one row per age band.
    return (
        build_risk_cells(census, "region")
        .join(broadcast(standard_population), "age_grp", "left")
        .groupBy("year", col("region").alias("region_code_census"))
        .agg(
            expr("sum(at_risk) AS at_risk"),
            expr("sum(deaths) AS deaths"),
            expr(
                f"{RATE_MULTIPLIER} * sum(weight * deaths / at_risk) / sum(weight) AS std_rate"
            ),
        )
    )


def expected_deaths(census: DataFrame) -> DataFrame:
    """Return risk cells with ``expected`` deaths from a Poisson GLM on year, age, sex and region."""
    model = glm.fit(
        build_risk_cells(census, "sex", "region"),
        ["year", "age_grp", "sex", "region"],
        events="deaths",
        trials="at_risk",
        family=glm.POISSON,
        penalty=_RATE_MODEL_PENALTY,
    )
    return model.cells.withColumn("expected", expr("at_risk * fitted_rate")).drop(
        "fitted_rate"
    )
