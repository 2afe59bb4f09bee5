"""Filter deaths by date and enrich them with geography from the postcode lookup."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cohortgauge import study
from cohortgauge.functions.dates import parse_compact_date
from cohortgauge.functions.text import remove_spaces
from cohortgauge.operators.coverage import Rate
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import join_all_matches, lookup_join
from cohortgauge.study import DateRange

POSTCODE_LINKAGE = Rate("linked", "n", "linkage_rate")

logger = logging.getLogger(__name__)


def filter_by_period(
    deaths: DataFrame, period: DateRange, column: str = "dod"
) -> DataFrame:
    """Filter to rows where ``column`` is a valid ``yyyyMMdd`` date within the period."""
    # yyyyMMdd strings sort chronologically, and comparing strings allows predicate pushdown.
    first, last = (day.isoformat().replace("-", "") for day in period.checked())
    return deaths.filter(
        col(column).between(first, last) & parse_compact_date(column).isNotNull()
    )


def snapshot_name(suffix: str, period: DateRange = study.MORTALITY_YEARS) -> str:
    """Return the snapshot table name for a period, such as ``deaths_2011_2022_20230116``."""
    return f"deaths_{period.first.year}_{period.last.year}_{suffix}"


def filter_follow_up_deaths(
    deaths: DataFrame, period: DateRange = study.FOLLOW_UP
) -> DataFrame:
    """Filter deaths to the follow-up period and add ``death_date`` and the join key ``pcd``."""
    derived_columns = {
        "death_date": parse_compact_date("dod"),
        "pcd": remove_spaces("pcdr"),
    }
    return filter_by_period(deaths, period).withColumns(derived_columns)


def with_postcode_key(postcodes: DataFrame) -> DataFrame:
    """Normalise the lookup's ``pcd`` to match the join key from ``filter_follow_up_deaths``."""
    return postcodes.withColumn("pcd", remove_spaces("pcd"))


def filter_english_postcodes(postcodes: DataFrame) -> DataFrame:
    """Normalise the join key and filter the lookup to England. A postcode can have multiple rows."""
    return with_postcode_key(postcodes).filter(col("ctry") == study.ENGLAND_CODE)


def deduplicate_english_postcodes(postcodes: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per English postcode, with the minimum non-null value of each attribute."""
    english_postcodes = filter_english_postcodes(postcodes).select("pcd", *attributes)
    if not attributes:
        return english_postcodes.distinct()
    return english_postcodes.groupBy("pcd").agg(
        *(F.min(name).alias(name) for name in attributes)
    )


def with_geography(
    deaths: DataFrame, postcodes: DataFrame, period: DateRange = study.FOLLOW_UP
) -> DataFrame:
    """Left join follow-up deaths to the postcode lookup, keeping every matching lookup row."""
    lookup = with_postcode_key(postcodes).select(
        "pcd", "ctry", "ru11ind", "rgn", "pcds", "pcd2"
    )
    death_columns = ["death_id", "nhsno", "dod", "dodyr", "dodmt", "ageinyrs", "sex"]
    follow_up_deaths = filter_follow_up_deaths(deaths, period).withColumn(
        "dod", col("death_date")
    )
    return join_all_matches(
        follow_up_deaths.select(*death_columns, "pcd"), lookup, "pcd"
    ).select(
        *death_columns,
        *lookup.columns,
        col("ctry").isNotNull().cast("int").alias("linked_pcd"),
    )


def compute_linkage_rate(
    deaths: DataFrame, postcodes: DataFrame, period: DateRange = study.FOLLOW_UP
) -> DataFrame:
    """Compute the share of ``with_geography`` rows with a non-null country, by recorded year."""
    postcode_counts = with_postcode_key(postcodes).groupBy("pcd")
    postcode_counts = postcode_counts.agg(
        *alias_columns(n=count("*"), linked=count("ctry"))
    )
    follow_up_deaths = filter_follow_up_deaths(deaths, period).select(
        "pcd", "dodyr", "dod"
    )
    joined = lookup_join(follow_up_deaths, postcode_counts, ["pcd"]).fillna(1, ["n"])
    return POSTCODE_LINKAGE.pool(joined, ["dodyr"]).select(
        "dodyr", "n", "linked", "linkage_rate"
    )


def log_linkage_rates(
    deaths: DataFrame, postcodes: DataFrame, period: DateRange = study.FOLLOW_UP
) -> None:
    """Log linked and total deaths per study year, grouping all other recorded years together."""
    raw_year = col("dodyr")
    study_year = when(
        raw_year.between(period.first.year, period.last.year), raw_year.cast("string")
    )
    labelled = deaths.withColumn("dodyr", study_year.otherwise("other years"))
    for year, n, linked, _ in sorted(
        compute_linkage_rate(labelled, postcodes, period).collect()
    ):
        logger.info("deaths of %s placed by their postcode: %d of %d", year, linked, n)
