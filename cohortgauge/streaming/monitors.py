"""Stateful transformations and incremental aggregations for the streaming analyses."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from cohortgauge.functions.dates import (
    parse_compact_date,
    iso_date,
    utc_date,
    week_start,
    days_to_whole_years,
)
from cohortgauge.functions.measures import sum_if
from cohortgauge.operators.frames import explode_rows, alias_columns
from cohortgauge.operators.joins import flag_members, lookup_join
from cohortgauge.plans.deaths.breakdowns import select_registrations
from cohortgauge.plans.deaths.geography import deduplicate_english_postcodes
from cohortgauge.plans.hospital.coverage import is_eleven_or_over
from cohortgauge.plans.hospital.records import (
    PATIENT_ID,
    age_in_days,
    select_patient_records,
    select_study_records,
    select_extract_columns,
)
from cohortgauge.sources.inputs import TablesByType
from cohortgauge.streaming.state import (
    deduplicate_by_key,
    deduplicate_rows,
    flag_first_occurrences,
)

# Lookback windows per join period, chosen so most deaths are stored in only one period.
_WINDOWS_PER_PERIOD = 4
# Per-task lists of frequent identifiers are merged in a single task, so cap their size.
_MOST_SHARED = 1000
# Use several buckets per task so even a single week is distributed across all tasks.
_BUNDLES_PER_TASK = 8


def deduplicate_english_deaths(
    deaths: DataFrame, earlier: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Deduplicate English deaths during follow-up, using ``earlier`` to detect postcode skew."""
    lookup = deduplicate_english_postcodes(postcodes)
    skew_sample = select_registrations(earlier)
    english_deaths = lookup_join(
        select_registrations(deaths), lookup, ["pcd"], "inner", skewed_like=skew_sample
    )
    return deduplicate_rows(english_deaths.drop("pcd"))


def deduplicate_extract_rows(tables: TablesByType) -> DataFrame:
    """Return the deduplicated patient extract."""
    return select_extract_columns(
        deduplicate_rows(select_study_records(tables, PATIENT_ID, "dob_hes"))
    )


def detect_age_transitions(tables: TablesByType) -> DataFrame:
    """Flag age group transitions per patient, type and year.

    The flags mark the first record (``seen``), first known age (``aged``) and first age under 11
    (``young``). The minimum age can only decrease, so these cover every change to ``age_11``.
    """
    age_11 = is_eleven_or_over(days_to_whole_years(age_in_days("birth_date")))
    return flag_first_occurrences(
        select_patient_records(tables, "birth_date").withColumn("age_11", age_11),
        ["type", "year", PATIENT_ID],
        seen=lit(True),
        aged=isnotnull("age_11"),
        young=col("age_11") == 0,
    )


def compute_patient_count_deltas(
    transitions: DataFrame, covered_ids: DataFrame
) -> DataFrame:
    """Compute patient count deltas: +1 for a transition's new age group, -1 for its previous one."""
    seen, age_known, under_11 = (
        col(name).cast("int") for name in ("seen", "aged", "young")
    )
    deltas = explode_rows(
        {"age_11": lit(None), "change": seen - age_known},
        {"age_11": lit(1), "change": age_known - under_11},
        {"age_11": lit(0), "change": under_11},
    )
    return (
        flag_members(transitions, covered_ids, PATIENT_ID, "covered")
        .select("type", "year", "covered", deltas)
        .groupBy("type", "year", "age_11")
        .agg(
            *alias_columns(
                hosp_in_census=sum_if(col("covered"), "change"), hosp=F.sum("change")
            )
        )
    )


def bundles_per_week(spark: SparkSession) -> int:
    """Return the number of state buckets per week, based on the shuffle partition count."""
    return _BUNDLES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_activity(
    tables: TablesByType, late_after_days: int, n_buckets: int | None = None
) -> DataFrame:
    """Deduplicate activity records, adding the week and flags for missing IDs and late loads.

    With ``n_buckets``, each week's on-time records are hashed into that many state rows. Late and
    undated records can arrive indefinitely, so each gets its own state row.
    """
    activity_date = col("activity_date")
    records = select_study_records(
        tables, "record_id", PATIENT_ID, "activity_date", "loaded_at"
    ).select(
        "type",
        "record_id",
        *alias_columns(
            week_start=week_start(activity_date),
            is_unidentified=isnull(PATIENT_ID),
            is_late=datediff(utc_date(col("loaded_at")), activity_date)
            > late_after_days,
        ),
    )
    if n_buckets is None:
        return deduplicate_rows(records)
    return _deduplicate_in_buckets(records, list(tables), n_buckets)


def _deduplicate_in_buckets(
    records: DataFrame, types: list[str], n_buckets: int
) -> DataFrame:
    # Bucketing sorts rows within each task, so dictionary-encode the few categories to save memory.
    categories = array(
        *(
            struct(
                *alias_columns(
                    type=lit(name),
                    is_unidentified=lit(is_unidentified),
                    is_late=lit(is_late),
                )
            )
            for is_late, is_unidentified, name in product(
                (False, True, None), (False, True), types
            )
        )
    )
    category_id = array_position(
        categories, struct("type", "is_unidentified", "is_late")
    ).cast("int")
    hash_bucket = pmod(xxhash64("record_id"), n_buckets)
    bucket = when(~col("is_late"), hash_bucket).otherwise(col("record_id"))
    encoded = records.select(
        "week_start", *alias_columns(bundle=bucket, kind=category_id), "record_id"
    )
    deduplicated = deduplicate_rows(encoded, "record_id").withColumn(
        "kind", element_at(categories, col("kind"))
    )
    return deduplicated.select("kind.*", "record_id", "week_start").select(
        *records.columns
    )


def weekly_counts(new_records: DataFrame) -> DataFrame:
    """Count the records from ``deduplicate_activity`` by type and week."""
    return new_records.groupBy("type", "week_start").agg(
        *alias_columns(
            records=count("*"),
            unidentified=count_if("is_unidentified"),
            late_records=count_if("is_late"),
        )
    )


def shared_identifiers(admitted: DataFrame) -> list[str] | None:
    """Return hot keys: identifiers with enough episodes to fill half a shuffle partition.

    Returns None for empty input. The single-pass estimate may include false positives, whose only
    cost is extra replication of their death records.
    """
    if admitted.isEmpty():
        return None
    n_partitions = int(admitted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_support = 1 / min(2 * n_partitions, _MOST_SHARED)
    return (
        admitted.dropna(subset=PATIENT_ID)
        .freqItems([PATIENT_ID], min_support)
        .first()[0]
    )


def join_deaths_to_admissions(
    deaths: DataFrame,
    admitted: DataFrame,
    days: int,
    lanes: int,
    hot_keys: list[str] | None = None,
) -> DataFrame:
    """Join each death to the patient's episodes that started up to ``days`` days before it.

    The join key is the identifier, a calendar period and a salt (``lane``). Each salt bucket covers
    a date range within the period, so a death is replicated only to buckets that overlap its
    lookback window. For ``hot_keys`` (None means all identifiers), episodes are salted by record ID
    hash instead and deaths are replicated to every bucket, so even a single day's episodes are
    distributed across ``lanes`` tasks.
    """
    period_days = _WINDOWS_PER_PERIOD * (days + 1)

    def get_period(date: Column) -> Column:
        return floor(unix_date(date) / period_days)

    def get_date_salt(date: Column) -> Column:
        """Return the bucket index within the row's period; out of range for dates outside it."""
        return floor(
            (unix_date(date) - col("period") * period_days) * lanes / period_days
        )

    death_date = col("death_date")
    admission_date = col("admission_date")
    registrations = deaths.select(
        "death_id", "nhsno", parse_compact_date("dod").alias("death_date")
    )
    registrations = deduplicate_by_key(
        registrations.filter("nhsno != ''").dropna(), "death_id"
    ).withColumn(
        "period",
        explode(sequence(get_period(death_date - days), get_period(death_date))),
    )
    episodes = admitted.select(
        "record_id",
        *alias_columns(nhsno=col(PATIENT_ID), admission_date=iso_date("admidate_hes")),
    )
    episodes = deduplicate_by_key(
        episodes.filter("nhsno != ''").dropna(), "record_id"
    ).withColumn("period", get_period(admission_date))
    is_hot_key = lit(True) if hot_keys is None else col("nhsno").isin(hot_keys)
    is_in_lookback = col("lane").between(
        get_date_salt(death_date - days), get_date_salt(death_date)
    )
    registrations = registrations.withColumn(
        "lane", explode(sequence(lit(0), lit(lanes - 1)))
    )
    registrations = registrations.filter(is_hot_key | is_in_lookback)
    salt = when(is_hot_key, xxhash64("record_id")).otherwise(
        get_date_salt(admission_date)
    )
    episodes = episodes.withColumn("lane", pmod(salt, lanes).cast("int"))
    gap_days = datediff(death_date, admission_date)
    joined = registrations.join(episodes, ["nhsno", "period", "lane"]).filter(
        gap_days.between(0, days)
    )
    return joined.select(
        "death_id",
        "record_id",
        "nhsno",
        "admission_date",
        "death_date",
        gap_days.alias("days_to_death"),
    )
