"""Death register validation and reconciliation against the linked census."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from cohortgauge import study
from cohortgauge.functions.dates import parse_compact_date, iso_date
from cohortgauge.functions.text import is_blank, remove_spaces
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import flag_members
from cohortgauge.plans.deaths.geography import with_postcode_key

VALID_STATUS = "ok"
MAX_PLAUSIBLE_AGE = 120


def validate_deaths(deaths: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Deduplicate and validate death records, preserving their raw values.

    Adds ``status`` (the first failed rule, or ``ok``) and ``copies`` (the count of identical rows).
    """
    deduplicated = deaths.groupBy(*deaths.columns).agg(count("*").alias("copies"))
    parsed = {
        "died": parse_compact_date("dod"),
        "registered": parse_compact_date("dor"),
        "pcd": remove_spaces("pcdr"),
    }
    lookup = with_postcode_key(postcodes).select("pcd")
    flagged = flag_members(
        deduplicated.withColumns(parsed),
        lookup,
        "pcd",
        "is_placed",
        skewed_like=deaths.withColumns(parsed),
    )
    rules = {
        "no_identifier": ~is_blank("nhsno"),
        "bad_death_date": isnotnull("died"),
        "bad_registration_date": expr("registered >= died"),
        "period_mismatch": expr("dodyr = year(died) AND dodmt = month(died)"),
        "bad_age": col("ageinyrs").between(0, MAX_PLAUSIBLE_AGE),
        "bad_sex": col("sex").isin(study.MALE_CODE, study.FEMALE_CODE),
        "unknown_postcode": col("is_placed"),
    }
    failures = [
        when(is_valid, None).otherwise(status) for status, is_valid in rules.items()
    ]
    status = coalesce(*failures, lit(VALID_STATUS))
    return flagged.select(*deaths.columns, status.alias("status"), "copies")


def reconcile_dates(census: DataFrame, deaths: DataFrame) -> DataFrame:
    """Return identifiers whose earliest census and register death dates differ or are missing."""
    census_dates = census.groupBy(col("nhsno_deaths").alias("nhsno")).agg(
        *alias_columns(census_date=F.min(iso_date("dod_deaths")), in_census=lit(True))
    )
    register_dates = deaths.groupBy("nhsno").agg(
        *alias_columns(
            register_date=F.min(parse_compact_date("dod")), in_register=lit(True)
        )
    )
    gap_days = datediff("census_date", "register_date")
    status = (
        when(isnull("in_register"), "census_only")
        .when(isnull("in_census"), "register_only")
        .when(gap_days.isNull(), "date_missing")
        .when(gap_days != 0, "differ")
    )
    return (
        census_dates.filter("nhsno IS NOT NULL")
        .join(register_dates.filter("nhsno IS NOT NULL"), "nhsno", "full")
        .select(
            "nhsno",
            status.alias("status"),
            "census_date",
            "register_date",
            gap_days.alias("gap_days"),
        )
        .filter("status IS NOT NULL")
    )
