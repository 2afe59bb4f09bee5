"""Data quality checks for hospital deliveries and patient identities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    max_by,
    struct,
)

from cohortgauge import study
from cohortgauge.functions.dates import file_year_end
from cohortgauge.functions.text import is_blank
from cohortgauge.operators.frames import fill_missing_keys, alias_columns
from cohortgauge.operators.profiling import find_heavy_hitters
from cohortgauge.plans.hospital.records import (
    PATIENT_ID,
    select_patient_records,
    select_study_records,
)
from cohortgauge.sources.inputs import TablesByType


def build_delivery_report(tables: TablesByType) -> DataFrame:
    """Count the rows failing each quality check per yearly table, including empty tables."""
    records = select_study_records(
        tables, "record_id", PATIENT_ID, "birth_date", "activity_date"
    )
    failure_conditions = dict(
        n_no_identifier=is_blank(PATIENT_ID),
        n_no_birth=isnull("birth_date"),
        n_sentinel_birth=col("birth_date") == study.UNKNOWN_BIRTH_DATE,
        n_no_activity_date=isnull("activity_date"),
        n_before_year=col("activity_date") < file_year_end(col("year") - 1),
    )
    counts = dict(
        n=count("*"),
        n_repeats=count("*") - count_distinct("record_id"),
        **{name: count_if(condition) for name, condition in failure_conditions.items()},
    )
    return fill_missing_keys(
        records.groupBy("type", "year").agg(*alias_columns(**counts)),
        expected=[
            (activity_type, year)
            for activity_type in tables
            for year in study.ACTIVITY_YEARS[activity_type]
        ],
        keys="type string, year int",
        zero=list(counts),
    )


def find_birth_date_conflicts(tables: TablesByType) -> DataFrame:
    """Find patients with more than one known birth date.

    ``usual`` is the most frequent date, with ties broken by the latest date.
    """
    records = select_patient_records(tables, "record_id", "birth_date").drop("year")
    birth_date_counts = (
        records.filter(col("birth_date") != study.UNKNOWN_BIRTH_DATE)
        .distinct()
        .groupBy(PATIENT_ID, "birth_date")
        .agg(count("*").alias("n"))
    )
    patients = birth_date_counts.groupBy(PATIENT_ID).agg(
        *alias_columns(
            n_dates=count("*"),
            n_records=F.sum("n"),
            earliest=F.min("birth_date"),
            latest=F.max("birth_date"),
            usual=max_by("birth_date", struct("n", "birth_date")),
            usual_share=F.max("n") / F.sum("n"),
        )
    )
    return patients.filter("n_dates > 1")


def find_placeholder_identifiers(tables: TablesByType, min_share: float) -> DataFrame:
    """Return exact counts for IDs on at least ``min_share`` of a type's rows with a non-null ID."""
    heavy_hitters = find_heavy_hitters(
        select_patient_records(tables), PATIENT_ID, ["type"], min_share
    )
    return heavy_hitters.withColumnsRenamed(
        {"n": "n_records", "group_total": "n_identified"}
    )
