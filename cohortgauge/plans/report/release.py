"""De-identify the cohort and its hospital records for release to researchers.

Identifiers are pseudonymised, dates are generalised to years, and record numbers are dropped. Rows
are repartitioned and sorted by pseudonym so that they do not leak the original identifier order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, year

from cohortgauge.functions.dates import iso_date
from cohortgauge.operators.disclosure import make_pseudonymiser, suppress_rare
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.plans.coding.eras import CODE_COLUMNS, harmonise_records
from cohortgauge.plans.cohort import filter_members
from cohortgauge.plans.hospital.records import PATIENT_ID, select_patient_records
from cohortgauge.sources.inputs import Inputs
from cohortgauge.sources.scratch import staged
from cohortgauge.sources.workspace import Workspace

RELEASE = "cohort_release"
MEMBERS = "released_members"
RECORDS = "released_records"
# Attributes that a third party might know and could use to re-identify a person.
QUASI_IDENTIFIERS = ("birth_year", "sex", "region")


def generalise_members(census: DataFrame, k: int) -> DataFrame:
    """Return the minimum of each quasi-identifier and of ``death_year`` per member identifier.

    Region is suppressed where fewer than ``k`` members share the same ``QUASI_IDENTIFIERS``. If the
    resulting group is still smaller than ``k``, all three are suppressed.
    """
    members = filter_members(census).groupBy(col("final_nhs_number").alias(PATIENT_ID))
    members = members.agg(
        *alias_columns(
            birth_year=year(F.min(iso_date("dob_census"))),
            sex=F.min("sex_census"),
            region=F.min("region_code_census"),
            death_year=year(F.min(iso_date("dod_deaths"))),
        )
    ).filter(isnotnull(PATIENT_ID))
    return suppress_rare(
        suppress_rare(members, QUASI_IDENTIFIERS, k, ["region"]),
        QUASI_IDENTIFIERS,
        k,
        QUASI_IDENTIFIERS,
    )


def save_release(
    inputs: Inputs, workspace: Workspace, secret: bytes, k: int
) -> DataFrame:
    """Atomically replace both release tables and return the members table."""
    pseudonymiser = make_pseudonymiser(inputs.spark, secret)
    coded_tables, extras = inputs.coding()
    tables = {**coded_tables, "ae": inputs["hes_ae"]}
    members = staged(generalise_members(inputs["census_linked"], k))
    records = harmonise_records(tables, extras).select(
        PATIENT_ID, "type", "year", *CODE_COLUMNS
    )
    records = lookup_join(
        records,
        members.select(PATIENT_ID),
        [PATIENT_ID],
        "semi",
        skewed_like=select_patient_records(tables),
    )
    with workspace.saving_together(RELEASE) as save:
        released_records = save(
            _rebalance_and_sort(_pseudonymise(records, pseudonymiser)), RECORDS
        )
        record_counts = released_records.groupBy("pseudonym").agg(
            count("*").alias("n_records")
        )
        members_with_counts = _pseudonymise(members, pseudonymiser).join(
            record_counts, "pseudonym", "left"
        )
        return save(
            _rebalance_and_sort(members_with_counts.fillna(0, ["n_records"])), MEMBERS
        )


def _pseudonymise(
    df: DataFrame, pseudonymiser: Callable[[Column], Column]
) -> DataFrame:
    return df.select(pseudonymiser(col(PATIENT_ID)).alias("pseudonym"), "*").drop(
        PATIENT_ID
    )


def _rebalance_and_sort(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "pseudonym").sortWithinPartitions(*df.columns)
