"""Exact coverage of hospital patients.

A patient is covered if their identifier matches an English resident's. Records are aggregated by
patient before the census join to avoid skew: an identifier with billions of records contributes
only a few rows to the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from cohortgauge import study
from cohortgauge.functions.categories import age_band, age_band_labels
from cohortgauge.functions.dates import days_to_whole_years
from cohortgauge.functions.measures import sum_if
from cohortgauge.operators.coverage import (
    Rate,
    count_distinct_cube,
    distinct_entity_values,
)
from cohortgauge.operators.frames import explode_rows, alias_columns
from cohortgauge.operators.joins import flag_members
from cohortgauge.plans.cohort import filter_english_residents
from cohortgauge.plans.hospital.records import (
    PATIENT_ID,
    age_in_days,
    nullify_placeholder_birth,
    select_patient_records,
    select_study_records,
    get_youngest_ages,
)
from cohortgauge.sources.inputs import TablesByType

COVERAGE = Rate("hosp_in_census", "hosp")


def covered_identifiers(census: DataFrame) -> DataFrame:
    """Return the distinct identifiers that link English residents to hospital records."""
    return (
        filter_english_residents(census).select("final_nhs_number").dropna().distinct()
    )


def flag_covered(patients: DataFrame, census: DataFrame) -> DataFrame:
    """Add a ``covered`` flag. Assumes the input has only a few rows per identifier."""
    return flag_members(patients, covered_identifiers(census), PATIENT_ID, "covered")


def get_distinct_patients_by_type(records: DataFrame) -> DataFrame:
    """Deduplicate records to one row per patient and activity type."""
    return distinct_entity_values(
        records, PATIENT_ID, "type", list(study.ACTIVITY_YEARS)
    )


def is_eleven_or_over(age: Column) -> Column:
    """Return 1 if old enough to have been in the census, 0 if younger, or null if age is null."""
    return (age > study.MAX_AGE_BORN_AFTER_CENSUS).cast("int")


def compute_coverage_by_type(records: DataFrame, census: DataFrame) -> DataFrame:
    """Compute coverage of distinct patients by activity type, from records or the extract."""
    return COVERAGE.count(
        flag_covered(get_distinct_patients_by_type(records), census),
        "covered",
        ["type"],
    )


def compute_coverage_by_age(patient_ages: DataFrame, census: DataFrame) -> DataFrame:
    """Compute coverage by type and ``age_11`` from rows with the extract's schema.

    A patient counts once in each stratum that contains their minimum age for some year. Strata are
    derived from three nested sets of years, encoded as bitmasks, so one shuffle by patient suffices.
    """

    def build_year_bitmask(activity_type: str, condition: str) -> Column:
        return expr(
            f"bit_or(if(type = '{activity_type}' AND {condition}, shiftleft(1L, year % 64), 0))"
        )

    strata = []
    for activity_type in study.ACTIVITY_YEARS:
        record_mask = build_year_bitmask(activity_type, "true")
        known_age_mask = build_year_bitmask(activity_type, "age_11 IS NOT NULL")
        under_11_mask = build_year_bitmask(activity_type, "age_11 = 0")
        stratum_conditions = {
            None: record_mask != known_age_mask,
            1: known_age_mask != under_11_mask,
            0: under_11_mask != 0,
        }
        strata += [
            struct(
                *alias_columns(
                    type=lit(activity_type), age_11=lit(age_11), applies=condition
                )
            )
            for age_11, condition in stratum_conditions.items()
        ]
    patients = (
        patient_ages.filter(isnotnull(PATIENT_ID))
        .withColumn("age_11", is_eleven_or_over(days_to_whole_years(col("age"))))
        .groupBy(PATIENT_ID)
        .agg(array(*strata).alias("strata"))
    )
    patient_strata = (
        flag_covered(patients, census)
        .select("covered", inline("strata"))
        .filter("applies")
    )
    return COVERAGE.count(patient_strata, "covered", ["type", "age_11"])


def compute_coverage_cube(tables: TablesByType, census: DataFrame) -> DataFrame:
    """Compute a coverage cube over type, year and age band, counting distinct patients per cell."""
    dimensions = {
        "type": list(tables),
        "year": study.COHORT_YEARS,
        "age_grp": age_band_labels(),
    }
    records = select_patient_records(tables, "birth_date")
    ages = get_youngest_ages(
        records.withColumn("age", age_in_days(nullify_placeholder_birth()))
    )
    cells = ages.select(
        PATIENT_ID, "type", "year", age_band(col("age")).alias("age_grp")
    )
    flagged = flag_covered(cells.repartition(PATIENT_ID), census)
    counts = count_distinct_cube(flagged, PATIENT_ID, dimensions, "covered")
    return COVERAGE.derive(counts.toDF(*dimensions, COVERAGE.part, COVERAGE.whole))


def compute_coverage_by_join_key(tables: TablesByType, census: DataFrame) -> DataFrame:
    """Compute coverage by type using the final, fallback or any identifier as the join key."""
    true_lit, false_lit = lit(True), lit(False)
    candidate_keys = filter_english_residents(census).select(
        explode_rows(
            {
                PATIENT_ID: col("final_nhs_number"),
                "final": true_lit,
                "fallback": false_lit,
            },
            {PATIENT_ID: col("newnhsno_hes"), "final": false_lit, "fallback": true_lit},
            {
                PATIENT_ID: col("hes_nhsno"),
                "final": false_lit,
                "fallback": isnull("newnhsno_hes"),
            },
        )
    )
    key_choices = {
        "final": bool_or("final"),
        "fallback": bool_or("fallback"),
        "any": true_lit,
    }
    key_lookup = candidate_keys.groupBy(PATIENT_ID).agg(*alias_columns(**key_choices))
    counts = (
        get_distinct_patients_by_type(select_patient_records(tables))
        .join(key_lookup, PATIENT_ID, "left")
        .groupBy("type")
        .agg(
            count("*").alias("hosp"),
            *(count_if(name).alias(name) for name in key_choices),
        )
        .unpivot(["type", "hosp"], list(key_choices), "key_choice", "hosp_in_census")
    )
    return COVERAGE.derive(
        counts.select("key_choice", "type", "hosp_in_census", "hosp")
    )


def compute_coverage_by_services_used(
    tables: TablesByType, census: DataFrame
) -> DataFrame:
    """Compute coverage by the combination of activity types each patient has used."""
    usage_flags = {
        f"in_{activity_type}": bool_or(col("type") == activity_type)
        for activity_type in tables
    }
    patients = (
        select_patient_records(tables)
        .groupBy(PATIENT_ID)
        .agg(*alias_columns(**usage_flags))
    )
    return COVERAGE.count(flag_covered(patients, census), "covered", list(usage_flags))


def compute_coverage_by_provider(tables: TablesByType, census: DataFrame) -> DataFrame:
    """Count covered records and patients by type and provider, after deduplicating records."""
    records = (
        select_study_records(tables, "record_id", PATIENT_ID, "procode_hes")
        .drop("year")
        .distinct()
    )
    record_counts = records.groupBy("type", "procode_hes", PATIENT_ID).agg(
        count("*").alias("n")
    )
    covered_records = sum_if(col("covered"), "n")
    return (
        flag_covered(record_counts, census)
        .groupBy("type", "procode_hes")
        .agg(
            *alias_columns(
                records=F.sum("n"),
                covered_records=covered_records,
                record_coverage=covered_records / F.sum("n"),
                patients=count(PATIENT_ID),
                covered_patients=count_if("covered"),
            )
        )
    )


def compute_coverage_by_resolved_identity(
    tables: TablesByType, clusters: DataFrame
) -> DataFrame:
    """Compute coverage by type, counting each cluster of identifiers as one patient.

    ``clusters`` has one row per ``identifier``, with its ``cluster_id`` and whether the cluster
    is ``covered``. Identifiers missing from it are treated as uncovered singleton clusters.
    """
    identifiers = get_distinct_patients_by_type(select_patient_records(tables)).join(
        clusters, col(PATIENT_ID) == col("identifier"), "left"
    )
    patients = identifiers.groupBy(
        "type", coalesce("cluster_id", PATIENT_ID), "covered"
    ).count()
    counts = patients.groupBy("type").agg(
        *alias_columns(
            identifiers=F.sum("count"),
            hosp_in_census=count_if("covered"),
            hosp=count("*"),
        )
    )
    return COVERAGE.derive(counts)
