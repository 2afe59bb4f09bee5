"""Cumulative incidence of first hospital admission, with death as a competing risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    product,
    when,
)

from cohortgauge import study
from cohortgauge.functions.categories import age_band
from cohortgauge.functions.dates import iso_date
from cohortgauge.operators.frames import alias_columns
from cohortgauge.plans.cohort import filter_members
from cohortgauge.plans.hospital.records import ACTIVITY_DATE_COLUMNS, PATIENT_ID
from cohortgauge.study import DateRange

MEMBER_ID = "final_nhs_number"


def build_follow_up(
    census: DataFrame, admissions: DataFrame, period: DateRange = study.FOLLOW_UP
) -> DataFrame:
    """Return ``age_grp``, ``last_day`` and ``outcome`` per member ID alive at the period start.

    The outcome is ``admitted``, ``died`` or ``censored``. Same-day ties are broken in that order.
    """
    members = (
        filter_members(census)
        .filter(isnotnull(MEMBER_ID))
        .groupBy(MEMBER_ID)
        .agg(
            *alias_columns(
                age_grp=age_band(F.min("age_census")),
                died=F.min(iso_date("dod_deaths")),
            )
        )
        .filter(isnull("died") | (col("died") >= period.first))
    )
    first_admissions = (
        admissions.select(
            col(PATIENT_ID).alias(MEMBER_ID),
            iso_date(ACTIVITY_DATE_COLUMNS["apc"]).alias("day"),
        )
        .filter(col("day").between(*period))
        .groupBy(MEMBER_ID)
        .agg(F.min("day").alias("admitted"))
    )
    last_day = least("admitted", "died", lit(period.last))
    outcome = (
        when(col("admitted") == last_day, "admitted")
        .when(col("died") == last_day, "died")
        .otherwise("censored")
    )
    return members.join(first_admissions, MEMBER_ID, "left").select(
        MEMBER_ID, "age_grp", *alias_columns(last_day=last_day, outcome=outcome)
    )


def estimate_cumulative_incidence(follow_up: DataFrame) -> DataFrame:
    """Compute the Aalen-Johansen estimate per age band for each day with an admission or death.

    Members are aggregated by day first, so each window partition has at most one row per day.
    """
    outcomes = ("admitted", "died")
    daily_counts = follow_up.groupBy(
        "age_grp", col("last_day").alias("event_date")
    ).agg(
        count("*").alias("leaving"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes),
    )
    age_band_window = Window.partitionBy("age_grp")
    cumulative_window = age_band_window.orderBy("event_date")
    at_risk = F.sum("leaving").over(age_band_window.orderBy(desc("event_date")))
    cumulative_risks = {
        f"cum_{outcome}": F.sum(expr(f"free_before * {outcome} / at_risk")).over(
            cumulative_window
        )
        for outcome in outcomes
    }
    return (
        daily_counts.withColumn("at_risk", at_risk)
        .filter("admitted + died > 0")
        .withColumn(
            "event_free",
            product(expr("1 - (admitted + died) / at_risk")).over(cumulative_window),
        )
        .withColumn(
            "free_before", lag("event_free", default=1.0).over(cumulative_window)
        )
        .select(
            "age_grp",
            "event_date",
            "at_risk",
            *outcomes,
            "event_free",
            *alias_columns(**cumulative_risks),
        )
    )
