"""Data quality jobs for clinical coding in hospital records.

Jobs that accept ``years`` and ``eras`` support any years, regardless of how their codes are stored.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortgauge import study
from cohortgauge.plans.coding import diagnoses, expectation, missingness
from cohortgauge.plans.coding.eras import (
    read_secondary_diagnoses,
    harmonise_records,
    count_missing_diagnoses_by,
    read_codes,
)
from cohortgauge.plans.hospital.records import PARTITION_COLUMNS, PATIENT_ID
from cohortgauge.sources.inputs import Inputs, Source
from cohortgauge.sources.scratch import staged
from cohortgauge.sources.workspace import Workspace
from cohortgauge.study import CodingEras, Years, YearsByType


def hospital_records_harmonised(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    only: YearsByType | None = None,
) -> DataFrame:
    """Save the records of all types and eras as one typed table, partitioned by year and type.

    To reload redelivered years, pass them in ``only`` to overwrite just those partitions.
    A requested partition that no longer has any records is cleared.
    """
    inputs = Inputs(spark, source)
    workspace = Workspace(spark, output)
    coded_tables, extras = inputs.coding()
    records = harmonise_records({**coded_tables, "ae": inputs["hes_ae"]}, extras, only)
    records = records.hint("rebalance", *PARTITION_COLUMNS)
    if only is None:
        return workspace.save_table(records, "hospital_records", PARTITION_COLUMNS)
    partitions = [
        (year, activity_type) for activity_type in only for year in only[activity_type]
    ]
    return workspace.replace_partitions(
        records, "hospital_records", PARTITION_COLUMNS, partitions
    )


def coding_missingness(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    years: Years = study.COHORT_YEARS,
    eras: CodingEras = study.CODING_ERAS,
) -> DataFrame:
    """Write missing diagnosis and procedure counts and rates per year and activity type to CSV."""
    yearly = missingness.compute_yearly_rates(
        read_codes(Inputs(spark, source), years, eras), years
    )
    return Workspace(spark, output).save_csv(yearly, "coding_missingness")


def coding_validity(
    spark: SparkSession,
    source: Source,
    *,
    years: Years = study.COHORT_YEARS,
    eras: CodingEras = study.CODING_ERAS,
) -> DataFrame:
    """Return each type's rate of valid diagnosis and procedure codes, pooled over all years."""
    yearly = missingness.compute_yearly_rates(
        read_codes(Inputs(spark, source), years, eras), years
    )
    return missingness.compute_validity_rates(yearly)


def coding_quality_report(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    years: Years = study.DELIVERED_YEARS,
    eras: CodingEras = study.CODING_ERAS,
) -> DataFrame:
    """Write missing code counts and validity rates to CSV, per delivered year and overall."""
    yearly = missingness.compute_yearly_rates(
        read_codes(Inputs(spark, source), years, eras), years
    )
    report = missingness.build_quality_report(yearly)
    return Workspace(spark, output).save_csv(
        report, "coding_quality_report", ["type", "year"]
    )


def coding_missingness_by_membership(
    spark: SparkSession,
    source: Source,
    *,
    years: Years = study.COHORT_YEARS,
    eras: CodingEras = study.CODING_ERAS,
) -> DataFrame:
    """Compare missing diagnosis rates for patients inside and outside the cohort."""
    inputs = Inputs(spark, source)
    counts = count_missing_diagnoses_by(inputs, PATIENT_ID, years, eras)
    return missingness.compute_missingness_by_membership(
        counts, inputs["census_linked"]
    )


def provider_coding_scores(
    spark: SparkSession,
    source: Source,
    *,
    years: Years = study.COHORT_YEARS,
    eras: CodingEras = study.CODING_ERAS,
) -> DataFrame:
    """Compute z-scores of provider missing diagnosis rates per year and type to find outliers."""
    counts = count_missing_diagnoses_by(
        Inputs(spark, source), "procode_hes", years, eras
    )
    return missingness.compute_provider_z_scores(counts)


def top_diagnoses(
    spark: SparkSession,
    source: Source,
    *,
    size: int = 10,
    years: Years = study.COHORT_YEARS,
    eras: CodingEras = study.CODING_ERAS,
) -> DataFrame:
    """List the most frequent primary diagnoses per year and type to detect other default codes."""
    return diagnoses.get_top_diagnoses(
        read_codes(Inputs(spark, source), years, eras), size
    )


def diagnosis_code_drift(
    spark: SparkSession,
    source: Source,
    *,
    years: Years = study.COHORT_YEARS,
    eras: CodingEras = study.CODING_ERAS,
) -> DataFrame:
    """Measure yearly drift in the diagnosis distribution, including across the schema change."""
    return diagnoses.compute_diagnosis_drift(
        read_codes(Inputs(spark, source), years, eras)
    )


def coding_depth(
    spark: SparkSession, source: Source, *, years: Years = study.COHORT_YEARS
) -> DataFrame:
    """Return the yearly distribution of secondary diagnosis counts for admitted episodes."""
    return diagnoses.compute_coding_depth(
        read_secondary_diagnoses(Inputs(spark, source), years)
    )


def missing_diagnosis_model(spark: SparkSession, source: Source) -> DataFrame:
    """Train the missing diagnosis model on the earlier era and score the later era's records."""
    records, extras = Inputs(spark, source).coding()
    return expectation.score(
        records, staged(expectation.count_by_provider_year(records, extras))
    )
