"""Estimate emigration probabilities for English cohort members from a traced sample.

Emigrants stop appearing in hospital records, but so do many healthy members. Tracing outcomes are
used to estimate the emigration rate for each length of inactivity, and how it varies with age.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, signum, when

from cohortgauge import study
from cohortgauge.functions.categories import Bands
from cohortgauge.functions.dates import iso_date, midyear
from cohortgauge.functions.measures import percent
from cohortgauge.models.shrinkage import with_held_out_rate
from cohortgauge.operators.frames import alias_columns, union_by_name
from cohortgauge.operators.joins import lookup_join
from cohortgauge.plans.cohort import is_in_england, filter_members, is_alive_after
from cohortgauge.plans.hospital.records import PATIENT_ID
from cohortgauge.plans.linkage.links import PERSON_ID
from cohortgauge.plans.population.benchmark import deduplicate_estimates
from cohortgauge.sources.inputs import TablesByType
from cohortgauge.sources.scratch import staged

# (grouping column, prior weight) pairs, from coarsest to finest. The weight is the pseudo-count,
# in traced member-years, given to the parent group's rate.
SMOOTHING_LEVELS = (
    ("year", 10),
    ("seen_since", 5),
    ("last_seen", 30),
    ("life_stage", 300),
)
_PRIOR_SHARE_ABROAD = 0.03
_LIFE_STAGES = Bands((0, 18, 40, 65), ("child", "young", "middle", "old"))


def build_member_years(
    census: DataFrame, tables: TablesByType, tracing: DataFrame
) -> DataFrame:
    """Return one row per English member and benchmark year in which they are alive after 30 June.

    ``last_seen`` is the latest file year across the member's identifiers. ``seen_since`` is -1, 0
    or 1 when that is before, equal to or after the row's year. ``known_left`` indicates whether
    tracing found that the member had emigrated by 30 June, and is null for untraced members.
    """
    member_rows = filter_members(census).filter(is_in_england() & isnotnull(PERSON_ID))
    member_rows = member_rows.select(
        PERSON_ID, col("final_nhs_number").alias(PATIENT_ID), "age_census", "dod_deaths"
    )
    contacts = union_by_name(
        table.select(PATIENT_ID, "file_year") for table in tables.values()
    ).dropna()
    latest_contacts = contacts.groupBy(PATIENT_ID).agg(
        F.max("file_year").alias("last_seen")
    )
    members = lookup_join(member_rows, latest_contacts, [PATIENT_ID]).groupBy(PERSON_ID)
    members = members.agg(
        *alias_columns(
            last_seen=F.max("last_seen"),
            life_stage=_LIFE_STAGES.label(F.min("age_census")),
            death_date=F.min(iso_date("dod_deaths")),
        )
    )
    tracing_outcomes = tracing.groupBy(PERSON_ID).agg(
        *alias_columns(is_traced=lit(True), left=F.min(iso_date("left_on")))
    )
    midyear_date = midyear(col("year"))
    yearly_columns = alias_columns(
        known_left=when(
            col("is_traced"), (col("left") <= midyear_date).eqNullSafe(True)
        ),
        seen_since=signum(col("last_seen").cast("long") - col("year")),
    )
    return (
        members.join(tracing_outcomes, PERSON_ID, "left")
        .withColumn("year", explode(lit(list(study.BENCHMARK_YEARS))))
        .filter(is_alive_after(midyear_date))
        .select(PERSON_ID, "year", "last_seen", *yearly_columns, "life_stage")
    )


def with_emigration_probability(member_years: DataFrame) -> DataFrame:
    """Add ``p_left`` to ``build_member_years`` rows, holding out each member's own tracing outcome."""
    scored = with_held_out_rate(
        staged(member_years),
        "known_left",
        SMOOTHING_LEVELS,
        _PRIOR_SHARE_ABROAD,
        "p_left",
    )
    return scored.drop("seen_since", "life_stage")


def compute_yearly_coverage(scored: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute yearly percent coverage of England's population, with and without expected emigrants."""
    england_estimates = deduplicate_estimates(estimates).filter("country = 'England'")
    population = england_estimates.groupBy("year").agg(
        F.sum("population").alias("population")
    )
    totals = alias_columns(
        living=count("*"),
        expected_leavers=F.sum("p_left"),
        staying=F.sum(1 - col("p_left")),
    )
    coverage_columns = {
        "unadjusted_coverage": percent("living", "population"),
        "coverage": percent("staying", "population"),
    }
    return (
        scored.groupBy("year")
        .agg(*totals)
        .join(population, "year", "left")
        .withColumns(coverage_columns)
    )
