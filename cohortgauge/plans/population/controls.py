"""Nested case-control sampling without materialising each case's risk set.

Members are ranked within each stratum, living first and then by descending death date. A case's
risk set is then ranks 1 to ``n_eligible``, so ranks are sampled and equi-joined back to members.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    lit,
    posexplode_outer,
    year,
)

from cohortgauge import study
from cohortgauge.functions.dates import iso_date
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.operators.ranking import with_running_totals
from cohortgauge.operators.sampling import sample_without_replacement
from cohortgauge.plans.cohort import filter_members
from cohortgauge.sources.scratch import staged

STRATUM_COLUMNS = ["birth_year", "sex", "region"]


def sample_matched_controls(census: DataFrame, n_controls: int, seed: int) -> DataFrame:
    """Sample up to ``n_controls`` surviving members of the same stratum per death in follow-up.

    A case with no eligible controls (e.g. a stratum column is null) gets one row with a null
    ``control_id``.
    """
    if n_controls < 1:
        raise ValueError("each case needs at least one control")
    members = staged(_deduplicate_members(census))
    has_stratum = expr(" AND ".join(f"{name} IS NOT NULL" for name in STRATUM_COLUMNS))
    matchable = members.filter(has_stratum).withColumns(
        {"lost": _survival_sort_key(), "one": lit(1)}
    )
    ranked = staged(
        with_running_totals(
            matchable, STRATUM_COLUMNS, ["lost", "person"], "one"
        ).select(*members.columns, col("running").alias("number"))
    )

    is_case = col("died").between(*study.FOLLOW_UP)
    risk_set_keys = ["died", *STRATUM_COLUMNS]
    risk_set_sizes = (
        ranked.filter(is_case)
        .groupBy(*risk_set_keys)
        .agg(expr("min(number) - 1 AS n_eligible"))
    )
    cases = lookup_join(members.filter(is_case), risk_set_sizes, risk_set_keys).fillna(
        0, ["n_eligible"]
    )
    sampled_ranks = sample_without_replacement(
        n_controls, col("n_eligible"), seed, col("person")
    )
    draws = staged(
        cases.select("*", posexplode_outer(sampled_ranks).alias("place", "number"))
    )

    controls = ranked.select(
        "number", *STRATUM_COLUMNS, col("person").alias("control_id")
    )
    return lookup_join(draws, controls, ["number", *STRATUM_COLUMNS]).select(
        *alias_columns(
            case_id=col("person"),
            draw_no=coalesce("place", lit(0)) + 1,
            index_date=col("died"),
        ),
        "n_eligible",
        "control_id",
    )


def _deduplicate_members(census: DataFrame) -> DataFrame:
    """Return one row per member, taking the minimum non-null value of each attribute."""
    members_with_id = filter_members(census).filter("census_person_id IS NOT NULL")
    return members_with_id.groupBy(col("census_person_id").alias("person")).agg(
        *alias_columns(
            birth_year=year(F.min(iso_date("dob_census"))),
            sex=F.min("sex_census"),
            region=F.min("region_code_census"),
            died=F.min(iso_date("dod_deaths")),
        )
    )


def _survival_sort_key() -> Column:
    """Return a sort key that orders living members first, then the rest by descending death date."""
    return coalesce(datediff(lit(date.max), "died"), lit(-1))
