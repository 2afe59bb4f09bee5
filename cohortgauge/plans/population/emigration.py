"""Estimate emigration from cohort members' hospital contact histories.

No source records emigration, so emigrants remain in the living cohort and inflate its coverage.
The signal is that hospital contacts stop permanently with no recorded death. ``models.dropout``
is fitted per age band to distinguish this from the inactivity of healthy members. Countries are
fitted separately because hospital data coverage may differ between them.

Contacts also stop for other reasons, such as unlinked deaths, so inactivity alone overestimates
emigration. If a traced sample is available, its outcomes are used to calibrate the probabilities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from cohortgauge import study
from cohortgauge.functions.categories import age_band
from cohortgauge.functions.dates import iso_date, midyear, days_to_whole_years
from cohortgauge.functions.measures import percent
from cohortgauge.functions.text import is_blank
from cohortgauge.models import dropout
from cohortgauge.models.calibration import Calibration, calibrate
from cohortgauge.operators.joins import lookup_join, null_safe_join
from cohortgauge.plans.cohort import get_distinct_member_demographics
from cohortgauge.plans.hospital.records import PATIENT_ID, select_patient_records
from cohortgauge.plans.population.benchmark import (
    compute_full_benchmark_coverage,
    aggregate_member_cells,
)
from cohortgauge.sources.inputs import TablesByType
from cohortgauge.sources.scratch import checkpoint_eagerly

YEARS = study.COHORT_YEARS
STRATA = ("country", "census_age_grp")


def build_contact_histories(census: DataFrame, tables: TablesByType) -> DataFrame:
    """Return distinct members with their census age band and a ``contact_years`` bitmask."""
    join_key = "final_nhs_number"
    contacts = select_patient_records(tables).groupBy(col(PATIENT_ID).alias(join_key))
    contacts = contacts.agg(
        expr(f"bit_or(shiftleft(1, year - {YEARS[0]})) AS contact_years")
    )
    contact_bitmask = coalesce("contact_years", lit(0))
    age = days_to_whole_years(datediff(lit(study.CENSUS_DAY), "birth_date"))
    members = get_distinct_member_demographics(census, "census_person_id", join_key)
    return lookup_join(members, contacts, [join_key], skewed_like=census).withColumns(
        {
            "contact_years": when(is_blank(join_key), dropout.UNTRACEABLE).otherwise(
                contact_bitmask
            ),
            "census_age_grp": age_band(age),
        }
    )


def score_members(
    census: DataFrame, tables: TablesByType, tracing: DataFrame | None
) -> DataFrame:
    """Extend ``build_contact_histories`` with ``p_absent``, the yearly probability of living abroad.

    ``probably_left_in`` is the first year in which the probability exceeds 0.5. A linked death
    implies that the member did not emigrate, so both columns are null for deceased members.
    """
    members = checkpoint_eagerly(build_contact_histories(census, tables))
    members = members.withColumn("may_have_left", isnull("death_date"))
    absence_probs = dropout.estimate_absence_by_history(
        members.filter("may_have_left"), STRATA, "contact_years", len(YEARS)
    )
    # Small enough to broadcast: at most one row per country, age band and contact history.
    absence_lookup = broadcast(
        checkpoint_eagerly(absence_probs).withColumn("may_have_left", lit(True))
    )
    join_keys = ["may_have_left", *STRATA, "contact_years"]
    scored = null_safe_join(members, absence_lookup, join_keys).drop("may_have_left")
    if tracing is not None:
        calibration = _compute_calibration(scored, tracing)
        scored = scored.withColumn("p_absent", transform("p_absent", calibration.apply))
    years_present = array_size(F.filter("p_absent", lambda prob: prob <= 0.5))
    emigration_year = when(years_present < len(YEARS), years_present + YEARS[0])
    return scored.withColumn("probably_left_in", emigration_year)


def _compute_calibration(scored: DataFrame, tracing: DataFrame) -> Calibration:
    """Calibrate ``p_absent`` against whether traced members had emigrated by each 30 June."""
    tracing_outcomes = tracing.groupBy("census_person_id").agg(
        F.min(iso_date("left_on")).alias("left")
    )
    predictions = scored.select("census_person_id", "p_absent")
    traced = lookup_join(predictions, tracing_outcomes, ["census_person_id"], "inner")
    member_years = traced.select(
        "left", posexplode("p_absent").alias("period", "chance")
    )
    has_emigrated = col("left") <= midyear(col("period") + YEARS[0])
    # Weight the yearly rows so that each person counts as one observation.
    return calibrate(
        member_years.withColumn("is_gone", has_emigrated),
        "chance",
        "is_gone",
        1 / len(YEARS),
    )


def compute_adjusted_coverage(scored: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute mid-year coverage per year and country, with and without expected emigrants."""
    absence_prob = get("p_absent", col("year") - YEARS[0])
    measures = dict(
        expected_emigrants=F.sum(absence_prob),
        probable_emigrants=count_if(absence_prob > 0.5),
    )
    return (
        compute_full_benchmark_coverage(
            aggregate_member_cells(scored, **measures), estimates, *measures
        )
        .withColumn("adjusted_census", col("census") - col("expected_emigrants"))
        .withColumn("adjusted_coverage", percent("adjusted_census", "population"))
    )
