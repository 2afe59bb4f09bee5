"""Build patients' hospital contact histories and link them to death records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
)

from cohortgauge.functions.dates import parse_compact_date, iso_date
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.operators.timelines import (
    as_of_join,
    merge_intervals,
    summarise_timelines,
)
from cohortgauge.plans.cohort import filter_members
from cohortgauge.plans.deaths.geography import filter_follow_up_deaths
from cohortgauge.plans.hospital.records import PATIENT_ID, select_patient_records
from cohortgauge.sources.inputs import TablesByType

# Tie-breaker for same-day contacts: later types are more informative and take precedence.
TYPES_BY_INTENSITY = ("op", "ae", "apc")


def _select_contacts(tables: TablesByType, id_column: str) -> DataFrame:
    records = select_patient_records(tables, "record_id", "activity_date")
    return records.drop("year").withColumnRenamed(PATIENT_ID, id_column)


def summarise_member_contacts(tables: TablesByType, census: DataFrame) -> DataFrame:
    """Return record counts by type, first and last contact, and longest gap per member ID."""
    join_key = "final_nhs_number"
    counts = {
        f"n_{activity_type}": count_if(col("type") == activity_type)
        for activity_type in tables
    }
    contact_summary = summarise_timelines(
        _select_contacts(tables, join_key).distinct(),
        join_key,
        "activity_date",
        **counts,
    )
    return (
        filter_members(census)
        .select(join_key)
        .dropna()
        .distinct()
        .join(contact_summary, join_key, "left")
        .fillna(0, list(counts))
        .withColumnsRenamed({"first_day": "first_contact", "last_day": "last_contact"})
    )


def merge_episodes_into_spells(admissions: DataFrame) -> DataFrame:
    """Merge each patient's overlapping episodes into continuous spells across providers and years.

    Date bounds are inclusive. An episode without a valid discharge date ends on its admission date.
    """
    records = select_patient_records(
        {"apc": admissions}, "record_id", "activity_date", "disdate_hes"
    )
    episodes = records.filter("activity_date IS NOT NULL").select(
        "record_id",
        PATIENT_ID,
        *alias_columns(
            spell_start=col("activity_date"),
            spell_end=greatest("activity_date", iso_date("disdate_hes")),
        ),
    )
    return merge_intervals(
        episodes.distinct(), PATIENT_ID, "spell_start", "spell_end", "n_episodes"
    )


def find_last_contacts(deaths: DataFrame, tables: TablesByType) -> DataFrame:
    """Join each death during follow-up to the latest contact on or before it, or nulls if none."""
    follow_up_deaths = filter_follow_up_deaths(deaths).select(
        "death_id", "nhsno", "death_date"
    )
    contacts = _select_contacts(tables, "nhsno").withColumnRenamed(
        "activity_date", "contact_date"
    )
    matched_contacts = lookup_join(
        contacts, follow_up_deaths.select("nhsno").distinct(), ["nhsno"], "left_semi"
    )
    intensity_rank = array_position(lit(list(TYPES_BY_INTENSITY)), col("type"))
    return (
        as_of_join(
            follow_up_deaths,
            matched_contacts,
            "nhsno",
            "death_date",
            "contact_date",
            [intensity_rank, "record_id"],
        )
        .drop("nhsno")
        .distinct()
        .withColumn("days_before", datediff("death_date", "contact_date"))
    )


def count_contacts_after_death(deaths: DataFrame, tables: TablesByType) -> DataFrame:
    """Count records dated after each identifier's earliest death date, by identifier and type."""
    death_dates = deaths.groupBy("nhsno").agg(
        F.min(parse_compact_date("dod")).alias("death_date")
    )
    return (
        lookup_join(_select_contacts(tables, "nhsno"), death_dates, ["nhsno"], "inner")
        .filter("activity_date > death_date")
        .distinct()
        .groupBy("nhsno", "type", "death_date")
        .agg(
            *alias_columns(
                n_records=count("*"),
                first_after=F.min("activity_date"),
                last_after=F.max("activity_date"),
            )
        )
    )
