"""Jobs that analyse hospital activity and the cohort's coverage of hospital patients."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cohortgauge import study
from cohortgauge.models.cox import fit_cox
from cohortgauge.plans.hospital import (
    coverage,
    estimates,
    hazard,
    histories,
    incidence,
    quality,
    records,
)
from cohortgauge.plans.hospital.records import PARTITION_COLUMNS, PATIENT_ID
from cohortgauge.plans.linkage import identifiers
from cohortgauge.sources.inputs import Inputs, Source, TablesByType
from cohortgauge.sources.schemas import require_columns
from cohortgauge.sources.tables import PartitionedTable
from cohortgauge.sources.workspace import Workspace, read_saved_table
from cohortgauge.study import DateRange, YearsByType

FIRST_EXTRACT_CUTOFF = datetime(2021, 1, 1, tzinfo=UTC)


def _load_hospital_and_census(
    spark: SparkSession, source: Source
) -> tuple[TablesByType, DataFrame]:
    inputs = Inputs(spark, source)
    return inputs.hospital(), inputs["census_linked"]


def _load_extract_rows(
    spark: SparkSession, source: Source, extract_table: str | None, folder: str | None
) -> DataFrame:
    """Read a saved extract, or derive its columns from the source records without deduplicating."""
    if extract_table:
        saved_extract = read_saved_table(spark, folder, extract_table)
        return require_columns(saved_extract, records.EXTRACT_COLUMNS, extract_table)
    tables = Inputs(spark, source).hospital()
    return records.select_extract_columns(
        records.select_study_records(tables, PATIENT_ID, "dob_hes")
    )


def activity_extract(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    years: YearsByType = study.ACTIVITY_YEARS,
    suffix: str = study.SNAPSHOT_SUFFIX,
    keep_other_years: bool = False,
) -> DataFrame:
    """Save the distinct patients and birth dates of each yearly table, with the age in days.

    Jobs that accept ``extract_table`` can read this smaller table instead of the source records,
    from the catalog or, in a later process, from the same ``output`` folder.

    Use ``keep_other_years`` to load new or redelivered yearly tables: only ``years`` are read,
    their partitions are overwritten in a single operation, and other partitions are unchanged.
    """
    extract = records.build_partitioned_extract(
        Inputs(spark, source).hospital(years), years
    )
    workspace = Workspace(spark, output)
    table_name = records.extract_name(suffix)
    if not keep_other_years:
        return workspace.save_table(extract, table_name, PARTITION_COLUMNS)
    partitions = [
        (year, activity_type)
        for activity_type, file_years in years.items()
        for year in file_years
    ]
    return workspace.replace_partitions(
        extract, table_name, PARTITION_COLUMNS, partitions
    )


def activity_extract_refresh(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    since: datetime = FIRST_EXTRACT_CUTOFF,
) -> DataFrame:
    """Incrementally update the saved extract with records loaded at or after ``since``.

    The first run in an ``output`` folder initialises the extract from the earlier records. Rows
    appended by a refresh are flagged ``added``. Only missing rows are appended, so the refresh is
    idempotent and safe to restart, and partitions without new rows are not written to.
    """
    tables = Inputs(spark, source).hospital()
    study_records = records.select_study_records(
        tables, PATIENT_ID, "dob_hes", "loaded_at"
    )
    is_new = col("loaded_at") >= since
    initial_extract = records.build_extract(study_records.filter(~is_new)).withColumn(
        "added", lit(False)
    )
    table = PartitionedTable(
        Workspace(spark, output), "hospital_extract", PARTITION_COLUMNS, initial_extract
    )
    new_rows = records.find_new_extract_rows(table.read(), study_records.filter(is_new))
    table.append(new_rows.withColumn("added", lit(True)))
    return table.read()


def patient_year_ages(
    spark: SparkSession,
    source: Source,
    *,
    extract_table: str | None = None,
    saved_in: str | None = None,
    ignore_placeholder: bool = False,
) -> DataFrame:
    """Resolve conflicting birth dates by keeping each patient's youngest age per year and type.

    Patients with only the placeholder birth date get an age over 200, or null if
    ``ignore_placeholder`` is set.
    """
    extract = _load_extract_rows(spark, source, extract_table, saved_in)
    return records.get_youngest_ages(
        records.nullify_placeholder_ages(extract) if ignore_placeholder else extract
    )


def patient_ages_preview(
    spark: SparkSession, source: Source, *, rows: int = 100
) -> DataFrame:
    """Preview the resolved patient ages for manual inspection."""
    return records.preview_youngest_ages(Inputs(spark, source).hospital(), rows)


def patients_by_type(
    spark: SparkSession,
    source: Source,
    *,
    extract_table: str | None = None,
    saved_in: str | None = None,
) -> DataFrame:
    """Count the distinct patients of each activity type over all study years."""
    patients = coverage.get_distinct_patients_by_type(
        _load_extract_rows(spark, source, extract_table, saved_in)
    )
    return patients.groupBy("type").agg(count("*").alias("n"))


def hospital_coverage(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    extract_table: str | None = None,
) -> DataFrame:
    """Write a CSV of the share of patients who are English cohort members, by activity type."""
    census = Inputs(spark, source)["census_linked"]
    report = coverage.compute_coverage_by_type(
        _load_extract_rows(spark, source, extract_table, output), census
    )
    return Workspace(spark, output).save_csv(report, "hospital_coverage")


def hospital_coverage_by_age(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    extract_table: str | None = None,
) -> DataFrame:
    """Write a CSV of patient coverage split at age 11 to separate children born after the census."""
    census = Inputs(spark, source)["census_linked"]
    report = coverage.compute_coverage_by_age(
        _load_extract_rows(spark, source, extract_table, output), census
    )
    return Workspace(spark, output).save_csv(report, "hospital_coverage_by_age")


def hospital_coverage_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Compute patient coverage by type, year and age band, including all subtotals."""
    return coverage.compute_coverage_cube(*_load_hospital_and_census(spark, source))


def hospital_coverage_by_key_choice(spark: SparkSession, source: Source) -> DataFrame:
    """Compare patient coverage using different census identifiers as the join key."""
    return coverage.compute_coverage_by_join_key(
        *_load_hospital_and_census(spark, source)
    )


def hospital_coverage_resolved_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Compute patient coverage after merging identifiers linked by shared census rows."""
    tables, census = _load_hospital_and_census(spark, source)
    return coverage.compute_coverage_by_resolved_identity(
        tables, identifiers.cluster_identifiers(census)
    )


def record_coverage_by_provider(spark: SparkSession, source: Source) -> DataFrame:
    """Compute record-level and patient-level cohort coverage for each provider."""
    return coverage.compute_coverage_by_provider(
        *_load_hospital_and_census(spark, source)
    )


def patient_type_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute patient coverage for each combination of hospital services used."""
    return coverage.compute_coverage_by_services_used(
        *_load_hospital_and_census(spark, source)
    )


def approx_patient_coverage(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Save patient sketches per type and year, and merge them to estimate coverage at every grain."""
    sketches = estimates.build_patient_sketches(
        *_load_hospital_and_census(spark, source)
    )
    saved_sketches = Workspace(spark, output).save_table(
        sketches, "hospital_patient_sketches"
    )
    return estimates.merge_sketches(saved_sketches)


def approx_patient_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many of each year's patients return in each later year."""
    return estimates.estimate_retention(Inputs(spark, source).hospital())


def approx_record_age_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compare approximate age percentiles for covered and uncovered hospital records."""
    return estimates.compute_age_quantiles(*_load_hospital_and_census(spark, source))


def cohort_hospital_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Save each member ID's hospital use and longest contact gap, to study loss to follow-up."""
    history = histories.summarise_member_contacts(
        *_load_hospital_and_census(spark, source)
    )
    return Workspace(spark, output).save_table(history, "cohort_hospital_history")


def first_admission_incidence(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Estimate the cumulative incidence of first admission, and of death before it, by census age.

    Each member's last day of follow-up and outcome are saved as ``first_admission_follow_up``.
    """
    inputs = Inputs(spark, source)
    follow_up = incidence.build_follow_up(inputs["census_linked"], inputs["hes_apc"])
    saved_follow_up = Workspace(spark, output).save_table(
        follow_up, "first_admission_follow_up"
    )
    return incidence.estimate_cumulative_incidence(saved_follow_up)


def mortality_hazard_after_admission(
    spark: SparkSession,
    source: Source,
    *,
    period: DateRange = study.FOLLOW_UP,
    recent_days: int = 365,
) -> DataFrame:
    """Fit a Cox model of mortality on census age, sex and recent hospital admission.

    Returns the days at risk, death count and coefficient for each level of each factor.
    The difference between two coefficients of the same factor is their log hazard ratio.
    """
    inputs = Inputs(spark, source)
    risk_intervals = hazard.build_risk_intervals(
        inputs["census_linked"], inputs["hes_apc"], period, recent_days
    )
    return fit_cox(risk_intervals, hazard.FACTORS)


def inpatient_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Merge overlapping inpatient episodes into spells, so transfers don't count as admissions."""
    return histories.merge_episodes_into_spells(Inputs(spark, source)["hes_apc"])


def last_contact_before_death(spark: SparkSession, source: Source) -> DataFrame:
    """Join each death to the person's latest hospital contact on or before the date of death."""
    inputs = Inputs(spark, source)
    return histories.find_last_contacts(inputs["death_records"], inputs.hospital())


def activity_after_death(spark: SparkSession, source: Source) -> DataFrame:
    """Find hospital activity after a registered death, a sign of false links or stale records."""
    inputs = Inputs(spark, source)
    return histories.count_contacts_after_death(
        inputs["death_records"], inputs.hospital()
    )


def hospital_delivery_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Check each yearly table for duplicates, missing identifiers and missing or early dates."""
    return quality.build_delivery_report(Inputs(spark, source).hospital())


def birth_date_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List patients with conflicting birth dates, along with their most frequent date."""
    return quality.find_birth_date_conflicts(Inputs(spark, source).hospital())


def overused_identifiers(
    spark: SparkSession, source: Source, *, min_share: float = 0.003
) -> DataFrame:
    """Find placeholder identifiers that are too frequent to be one person and would skew joins."""
    return quality.find_placeholder_identifiers(
        Inputs(spark, source).hospital(), min_share
    )
