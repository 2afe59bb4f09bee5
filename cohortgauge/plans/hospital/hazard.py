"""Split each member's follow-up into risk intervals by recent hospital admission status."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    when,
)

from cohortgauge import study
from cohortgauge.functions.categories import age_band
from cohortgauge.functions.dates import iso_date
from cohortgauge.operators.frames import explode_rows, alias_columns
from cohortgauge.operators.timelines import merge_intervals
from cohortgauge.plans.cohort import filter_members
from cohortgauge.plans.hospital.incidence import MEMBER_ID
from cohortgauge.plans.hospital.records import ACTIVITY_DATE_COLUMNS, PATIENT_ID
from cohortgauge.study import DateRange

FACTORS = ("age_grp", "sex", "admitted")


def build_risk_intervals(
    census: DataFrame,
    admissions: DataFrame,
    period: DateRange = study.FOLLOW_UP,
    recent_days: int = 365,
) -> DataFrame:
    """Split the days each member is alive in the period into intervals of constant ``FACTORS``.

    ``admitted`` is ``yes`` from the day after any admission through ``recent_days`` after it, and
    ``no`` otherwise. ``died`` is true if ``last_day`` is the member's earliest death date.
    """
    if recent_days < 1:
        raise ValueError("an admission must count as recent for at least one day")
    members = filter_members(census).filter(isnotnull(MEMBER_ID)).groupBy(MEMBER_ID)
    members = members.agg(
        *alias_columns(
            age_grp=age_band(F.min("age_census")),
            sex=F.min("sex_census"),
            death_date=F.min(iso_date("dod_deaths")),
        )
    )
    # Overlapping intervals are merged, so the period length bounds the rows per member.
    intervals = members.join(
        _build_post_admission_intervals(admissions, period, recent_days),
        MEMBER_ID,
        "left",
    )
    member_window = Window.partitionBy(MEMBER_ID).orderBy("start")
    intervals = intervals.withColumns(
        {
            "previous": lag("end").over(member_window),
            "following": lead("start").over(member_window),
        }
    )

    def clip_interval(
        admitted: Column, first_day: Column, last_day: Column
    ) -> dict[str, Column]:
        """Clip an interval to the member's time at risk, treating null bounds as open-ended."""
        return {
            "admitted": admitted,
            "first_day": greatest(first_day, lit(period.first)),
            "last_day": least(last_day, "death_date", lit(period.last)),
        }

    before = clip_interval(
        when(isnotnull("start"), "no"), col("previous") + 1, col("start") - 1
    )
    during = clip_interval(when(isnotnull("start"), "yes"), col("start"), col("end"))
    after = clip_interval(
        when(isnull("following"), "no"), col("end") + 1, lit(period.last)
    )
    return (
        intervals.select(*members.columns, explode_rows(before, during, after))
        .filter("admitted IS NOT NULL AND first_day <= last_day")
        .withColumn("died", expr("last_day <=> death_date"))
        .select(MEMBER_ID, *FACTORS, "first_day", "last_day", "died")
    )


def _build_post_admission_intervals(
    admissions: DataFrame, period: DateRange, recent_days: int
) -> DataFrame:
    admission_date = iso_date(ACTIVITY_DATE_COLUMNS["apc"])
    intervals = admissions.filter(
        admission_date.between(period.first - timedelta(recent_days), period.last)
    )
    intervals = intervals.select(
        col(PATIENT_ID).alias(MEMBER_ID),
        *alias_columns(start=admission_date + 1, end=admission_date + recent_days)
    )
    return merge_intervals(intervals.dropna(), MEMBER_ID, "start", "end", "admissions")
