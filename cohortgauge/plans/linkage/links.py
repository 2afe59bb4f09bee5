"""Census-to-patient-register linkage metrics: match types, match scores and error rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnan, isnotnull, lit, when

from cohortgauge import study
from cohortgauge.functions.dates import iso_date
from cohortgauge.models import mixture
from cohortgauge.operators.coverage import Rate
from cohortgauge.operators.frames import create_literal_df, alias_columns, union_by_name
from cohortgauge.operators.joins import join_all_matches, lookup_join
from cohortgauge.operators.ranking import (
    top_row_per_group,
    nulls_last,
    with_running_totals,
)
from cohortgauge.plans.cohort import country, is_in_england, filter_members
from cohortgauge.plans.hospital.records import (
    PATIENT_ID,
    nullify_placeholder_birth,
    select_patient_records,
)
from cohortgauge.sources.inputs import TablesByType

PERSON_ID = "census_person_id"
LINK_COLUMNS = ("key_seq", "priority", "matching_method", "prob_score")
DISAGREEMENT_RATE = Rate("disagreeing", "comparable", "disagreement_rate")
INITIAL_MIXTURE_COMPONENTS = (
    mixture.Component("doubtful", share=0.5, mean=0.5, std_dev=0.1),
    mixture.Component("sound", share=0.5, mean=0.9, std_dev=0.1),
)


def join_members_to_links(census: DataFrame, linkage: DataFrame) -> DataFrame:
    """Left join cohort members to all their links, parsing dates and deriving the country."""
    members = filter_members(census).select(
        PERSON_ID,
        *alias_columns(
            age=col("age_census"),
            sex=col("sex_census"),
            dob=iso_date("dob_census"),
            dod=iso_date("dod_deaths"),
            dodyr=col("dodyr_deaths"),
            country=country(),
        ),
        "region_code_census",
        "final_nhs_number",
    )
    return join_all_matches(
        members, linkage.select(PERSON_ID, *LINK_COLUMNS), PERSON_ID
    )


def count_english_members_by(
    census: DataFrame, linkage: DataFrame, column: str
) -> DataFrame:
    """Count the England rows of ``join_members_to_links``, grouped by a linkage column.

    Both sides are pre-aggregated to avoid the row-level join.
    """
    member_counts = (
        filter_members(census)
        .filter(is_in_england())
        .groupBy(PERSON_ID)
        .agg(count("*").alias("rows"))
    )
    link_counts = linkage.groupBy(PERSON_ID, column).agg(count("*").alias("links"))
    joined = member_counts.join(link_counts, PERSON_ID, "left")
    return joined.groupBy(column).agg(expr("sum(rows * coalesce(links, 1)) AS n"))


def select_best_links(linkage: DataFrame) -> DataFrame:
    """Return each person's top-ranked link and their distinct link count, ``n_links``.

    Links are ranked by priority, descending score, match key and matching method.
    """
    score = col("prob_score")
    candidate_links = (
        linkage.filter(isnotnull(PERSON_ID))
        .withColumn("prob_score", when(~isnan(score), score))
        .select(PERSON_ID, *LINK_COLUMNS)
        .distinct()
    )
    sort_keys = (col("priority"), -score, col("key_seq"), col("matching_method"))
    return top_row_per_group(
        candidate_links, [PERSON_ID], [*map(nulls_last, sort_keys)], n_links=count("*")
    )


def count_by_score_threshold(census: DataFrame, linkage: DataFrame) -> DataFrame:
    """For each distinct best match score, count the members scoring at or above it."""
    score_counts = (
        linkage.filter(col("prob_score").between(0, 1))
        .groupBy(PERSON_ID)
        .agg(F.max("prob_score").alias("threshold"))
        .join(filter_members(census).select(PERSON_ID).distinct(), PERSON_ID)
        .groupBy("threshold")
        .agg(count("*").alias("persons"))
        .withColumn("descending", -col("threshold"))
    )
    return with_running_totals(score_counts, [], ["descending"], "persons").selectExpr(
        "threshold",
        "persons",
        "running AS persons_kept",
        "running / group_total AS share_kept",
    )


def fit_score_mixture(linkage: DataFrame, n_iterations: int = 100) -> DataFrame:
    """Fit a two-component mixture model to the match scores.

    Returns the share, mean and standard deviation of the ``doubtful`` and ``sound`` components.
    """
    components = mixture.fit(
        linkage, "prob_score", INITIAL_MIXTURE_COMPONENTS, n_iterations
    )
    schema = "component string, share double, mean double, std_dev double"
    return create_literal_df(linkage.sparkSession, components, schema)


def compute_birth_date_agreement(
    census: DataFrame, linkage: DataFrame, tables: TablesByType
) -> DataFrame:
    """Compute the birth date disagreement rate per match key.

    A link disagrees if its census birth date matches none of the patient's hospital birth dates.
    """
    birth_keys = [PATIENT_ID, "birth_date"]
    members = filter_members(census).select(
        PERSON_ID,
        col("final_nhs_number").alias(PATIENT_ID),
        nullify_placeholder_birth(iso_date("dob_census")).alias("birth_date"),
    )
    hospital_births = select_patient_records(tables, "birth_date")
    hospital_births = hospital_births.filter(
        col("birth_date") != study.UNKNOWN_BIRTH_DATE
    )
    # Union and aggregate to one row per patient and birth date, avoiding a many-to-many join.
    all_births = union_by_name(
        [
            hospital_births.select(*birth_keys, lit(True).alias("agrees")),
            members.select(*birth_keys, lit(True).alias("claimed")).dropna(),
        ]
    )
    agreement_flags = (
        all_births.groupBy(*birth_keys)
        .agg(*alias_columns(agrees=bool_or("agrees"), claimed=bool_or("claimed")))
        .withColumn(
            "has_records", bool_or("agrees").over(Window.partitionBy(PATIENT_ID))
        )
        .filter("claimed")
    )
    match_keys = linkage.select(PERSON_ID, "key_seq").distinct()
    links = lookup_join(
        members.distinct(), match_keys, [PERSON_ID], skewed_like=members
    )
    counts = (
        lookup_join(links, agreement_flags, birth_keys, skewed_like=members)
        .groupBy("key_seq")
        .agg(
            expr("count(*) AS links"),
            expr("count_if(has_records) AS comparable"),
            expr("count_if(has_records AND agrees IS NULL) AS disagreeing"),
        )
    )
    return DISAGREEMENT_RATE.derive(counts)
