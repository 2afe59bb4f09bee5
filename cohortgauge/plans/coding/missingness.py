"""Missing diagnosis and procedure rates by type, year, cohort membership and provider."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, try_divide, when

from cohortgauge import study
from cohortgauge.functions.measures import strict_sum
from cohortgauge.operators.coverage import Rate, margins
from cohortgauge.operators.frames import fill_missing_keys, alias_columns
from cohortgauge.operators.joins import with_group_totals
from cohortgauge.plans.coding import eras
from cohortgauge.plans.hospital.coverage import flag_covered
from cohortgauge.plans.hospital.records import PATIENT_ID
from cohortgauge.sources.scratch import checkpoint_eagerly
from cohortgauge.study import Years

MISSING_DIAGNOSIS_RATE = Rate("n_missing_diag", "n", "missing_rate_diag")
MISSING_PROCEDURE_RATE = Rate("n_missing_op", "n", "missing_rate_op")
_DIAGNOSIS_MEASURES = ("n", "n_missing_diag", "missing_rate_diag")


def compute_observed_rates(coding_rows: DataFrame) -> DataFrame:
    """Compute missing code rates for each type and year present in the data. Supports streaming.

    A null procedure status does not count as missing. If every status is null, the count is null.
    """
    procedure_is_missing = col("operstat") == study.MISSING_PROCEDURE_STATUS
    counts = coding_rows.groupBy("type", "year").agg(
        *alias_columns(
            n=count("*"),
            n_missing_diag=count_if(eras.diagnosis_is_missing()),
            n_missing_op=F.sum(procedure_is_missing.cast("int")),
        )
    )
    return MISSING_PROCEDURE_RATE.derive(MISSING_DIAGNOSIS_RATE.derive(counts))


def compute_yearly_rates(
    coding_rows: DataFrame, years: Years = study.COHORT_YEARS
) -> DataFrame:
    """Compute missing code rates for every type and requested year; empty groups have ``n`` = 0."""
    report = fill_missing_keys(
        compute_observed_rates(coding_rows),
        expected=product(study.CODED_TYPES, sorted(set(years))),
        keys="type string, year int",
        zero=["n"],
    )
    count_cols = [MISSING_DIAGNOSIS_RATE.part, MISSING_PROCEDURE_RATE.part, "n"]
    return report.select(
        *count_cols,
        MISSING_DIAGNOSIS_RATE.name,
        MISSING_PROCEDURE_RATE.name,
        "year",
        "type"
    )


def _valid_rate_exprs() -> dict[str, Column]:
    return {
        "valid_rate_diag": 1
        - try_divide(strict_sum(MISSING_DIAGNOSIS_RATE.part), F.sum("n")),
        "valid_rate_proc": 1
        - try_divide(strict_sum(MISSING_PROCEDURE_RATE.part), F.sum("n")),
    }


def compute_validity_rates(yearly_rates: DataFrame) -> DataFrame:
    """Compute each type's valid code rates over all years, or null if any year's count is null."""
    return yearly_rates.groupBy("type").agg(*alias_columns(**_valid_rate_exprs()))


def build_quality_report(yearly_rates: DataFrame) -> DataFrame:
    """Return counts and validity rates per type and year, with a subtotal for each type."""
    counts = {
        name: strict_sum(name)
        for name in ("n", MISSING_DIAGNOSIS_RATE.part, MISSING_PROCEDURE_RATE.part)
    }
    return margins(
        yearly_rates, [["type", "year"], ["type"]], **counts, **_valid_rate_exprs()
    )


def compute_missingness_by_membership(
    counts: DataFrame, census: DataFrame
) -> DataFrame:
    """Compute missing diagnosis rates by type and year for covered, uncovered and unknown patients.

    ``counts`` is the output of ``count_missing_diagnoses_by`` for the patient ID.
    """
    patients = flag_covered(
        MISSING_DIAGNOSIS_RATE.pool(counts, ["type", "year", PATIENT_ID]), census
    )
    membership = (
        when(isnull(PATIENT_ID), "unknown")
        .when(col("covered"), "covered")
        .otherwise("uncovered")
    )
    keys = ["type", "year", "membership"]
    pooled = MISSING_DIAGNOSIS_RATE.pool(
        patients.withColumn("membership", membership), keys
    )
    return pooled.select(*keys, *_DIAGNOSIS_MEASURES)


def compute_provider_z_scores(counts: DataFrame) -> DataFrame:
    """Compute the z-score of each provider's missing diagnosis rate within its type and year.

    ``counts`` is the output of ``count_missing_diagnoses_by`` for the provider code.
    """
    keys = ["type", "year", "procode_hes"]
    # Checkpoint so that the group totals do not recompute the join of all records to their codes.
    providers = checkpoint_eagerly(MISSING_DIAGNOSIS_RATE.pool(counts, keys))
    with_baseline = with_group_totals(
        providers, keys[:2], p=F.sum(MISSING_DIAGNOSIS_RATE.part) / F.sum("n")
    )
    z_score = expr("try_divide(missing_rate_diag - p, sqrt(p * (1 - p) / n))")
    return with_baseline.select(*keys, *_DIAGNOSIS_MEASURES, z_score.alias("z_score"))
