"""Probabilistic census linkage for deaths unmatched by identifier, and its effect on coverage.

Candidates are census people who are known to have died but whose identifier matches no
registration. They are compared with unmatched deaths on age, sex and region, blocking on date of
death. Each field's reliability is estimated from the deaths that do match by identifier.

Census death dates come from an earlier linkage, which may also have failed. A death without a
strong candidate may therefore still be a resident's: a regression on the deaths with well-formed
identifiers estimates that probability from age, sex, region and year alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    struct,
    to_json,
    trim,
    try_divide,
    upper,
    when,
    year,
)

from cohortgauge import study
from cohortgauge.functions.categories import age_band, passes_all_rules
from cohortgauge.functions.dates import calendar_age
from cohortgauge.functions.measures import total
from cohortgauge.functions.text import is_blank
from cohortgauge.models import glm, matching
from cohortgauge.operators.frames import create_literal_df, alias_columns, union_by_name
from cohortgauge.operators.joins import lookup_join, with_group_totals
from cohortgauge.operators.ranking import top_row_per_group
from cohortgauge.plans.cohort import select_demographics
from cohortgauge.plans.deaths.breakdowns import get_english_deaths
from cohortgauge.sources.scratch import checkpoint_eagerly, staged

# Comparison fields and their approximate cardinalities.
FIELD_CARDINALITIES = {
    "death_date": (study.FOLLOW_UP.last - study.FOLLOW_UP.first).days + 1,
    "age": 110,
    "sex": 2,
    "region": 9,
}


def _prepare_census_records(census: DataFrame) -> DataFrame:
    flagged = census.withColumn("is_resident", passes_all_rules(study.RESIDENT_RULES))
    demographics = select_demographics(
        flagged, "census_person_id", "nhsno_deaths", "region_code_census", "is_resident"
    )
    return (
        demographics.withColumnsRenamed(
            {"nhsno_deaths": "nhsno", "region_code_census": "region"}
        )
        .withColumn("age", calendar_age(col("birth_date"), col("death_date")))
        .select("nhsno", "is_resident", "census_person_id", *FIELD_CARDINALITIES)
    )


def _unmatched_reason() -> Column:
    """Return the reason an identifier has no census match, or null if it has one."""
    return (
        when(isnotnull("partner"), None)
        .when(is_blank("nhsno"), "missing")
        .when(col("nhsno") != upper(trim("nhsno")), "malformed")
        .otherwise("unknown")
    )


def build_linkage_features(
    deaths: DataFrame, postcodes: DataFrame, census: DataFrame
) -> DataFrame:
    """Return the comparison fields for each English death.

    ``partner`` holds the matching census record; if there is none, ``fault`` gives the reason.
    """
    census_with_id = _prepare_census_records(census).filter(~is_blank("nhsno"))
    census_lookup = top_row_per_group(
        census_with_id, ["nhsno"], census_with_id.columns[1:], highest=True
    )
    census_lookup = census_lookup.select(
        "nhsno", struct("is_resident", *FIELD_CARDINALITIES).alias("partner")
    )
    english_deaths = get_english_deaths(
        deaths, postcodes, "sex", "ageinyrs", areas=["rgn"]
    )
    return staged(
        lookup_join(english_deaths, census_lookup, ["nhsno"], skewed_like=deaths)
        .withColumnsRenamed({"ageinyrs": "age", "rgn": "region"})
        .select(
            "death_id",
            *FIELD_CARDINALITIES,
            "partner",
            _unmatched_reason().alias("fault"),
        )
    )


def find_unmatched_census_deaths(census: DataFrame, deaths: DataFrame) -> DataFrame:
    """Return census people who died during follow-up but match no registration by identifier."""
    census_deaths = _prepare_census_records(census).filter(
        col("death_date").between(*study.FOLLOW_UP)
    )
    registered_ids = deaths.filter(~is_blank("nhsno")).select("nhsno").distinct()
    return staged(
        lookup_join(census_deaths, registered_ids, ["nhsno"], "left_anti").distinct()
    )


def estimate_resident_rates(features: DataFrame) -> DataFrame:
    """Estimate ``usual_rate``, the proportion of residents in each unmatched death's stratum.

    The model is fitted on deaths with a well-formed identifier. Those with no census match are
    treated as non-residents in the fit, so their own rate is 0.
    """
    covariates = {
        "year": year("death_date"),
        "age_grp": age_band(col("age")),
        "sex": col("sex"),
        "region": col("region"),
    }
    is_well_formed = expr("fault IS NULL OR fault = 'unknown'")
    cells = features.groupBy(*alias_columns(**covariates)).agg(
        *alias_columns(
            residents=count_if("partner.is_resident"), deaths=count_if(is_well_formed)
        )
    )
    fitted = glm.fit(cells, list(covariates), "residents", "deaths", glm.LOGISTIC).cells
    # Serialise the covariates to JSON to get a null-safe join key.
    cell_key = to_json(struct(*covariates)).alias("cell")
    unmatched = features.filter("fault IS NOT NULL").withColumns(covariates)
    with_rates = lookup_join(
        unmatched.select("death_id", "fault", cell_key),
        fitted.select(cell_key, "fitted_rate"),
        ["cell"],
    )
    resident_rate = when(is_well_formed, 0.0).otherwise(col("fitted_rate"))
    return with_rates.select("death_id", resident_rate.alias("usual_rate"))


def link(features: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """Return one row per unmatched death, with the probability ``p_resident`` of residency.

    ``p_link`` is the match probability of the best candidate. At or above ``threshold`` the link is
    ``accepted``, and that candidate's ``census_person_id`` and ``is_resident`` are populated.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError(
            "a threshold must lie above one half to single out a candidate"
        )
    features_with_freqs = staged(
        matching.with_frequencies(features, features.count(), FIELD_CARDINALITIES)
    )
    reliability = matching.estimate_reliability(
        features_with_freqs.filter("fault IS NULL"), FIELD_CARDINALITIES, "partner"
    )
    n_candidates, n_residents = candidates.agg(
        count("*"), count_if("is_resident")
    ).first()
    weights = matching.score_candidates(
        features_with_freqs.filter("fault IS NOT NULL"),
        candidates,
        record_id="death_id",
        candidate_id="census_person_id",
        trait="is_resident",
        block="death_date",
        reliability=reliability,
    )

    def mean_likelihood_ratio(same_day_weight: str, n_people: int) -> Column:
        # If the date of death is wrong, any candidate could be the true match.
        wrong_date_weight = (1 - reliability["death_date"]) * n_people
        return (coalesce(same_day_weight, lit(0.0)) + wrong_date_weight) / max(
            n_candidates, 1
        )

    scored = checkpoint_eagerly(
        features.filter("fault IS NOT NULL")
        .select("death_id", "death_date", "fault")
        .join(weights, "death_id", "left")
        .join(estimate_resident_rates(features), "death_id")
        .withColumn("ratio", mean_likelihood_ratio("all_weight", n_candidates))
    )
    priors_by_fault = matching.estimate_priors(scored, "fault", "ratio", n_candidates)
    priors = create_literal_df(
        features.sparkSession, priors_by_fault.items(), "fault string, prior double"
    )
    posterior_factor = expr("prior / (prior * ratio + 1 - prior)")
    p_link = posterior_factor * mean_likelihood_ratio("best_weight", 1)
    accepted = isnotnull("best_weight") & (p_link >= threshold)
    p_dated_resident = posterior_factor * mean_likelihood_ratio(
        "trait_weight", n_residents
    )

    # Share of the expected residents per fault type that the candidates account for. The rest
    # have no death date in the census, so they are among the deaths with no matching candidate.
    explained_share = least(
        try_divide(F.sum(p_dated_resident), F.sum("usual_rate")), lit(1.0)
    )
    enriched = with_group_totals(
        scored.join(broadcast(priors), "fault"), ["fault"], explained=explained_share
    )
    p_undated_resident = (1 - posterior_factor * col("ratio")) * expr(
        "coalesce(try_divide(usual_rate * (1 - explained), 1 - usual_rate * explained), 0)"
    )
    return enriched.select(
        "death_id",
        "death_date",
        "fault",
        *alias_columns(
            p_resident=p_dated_resident + p_undated_resident,
            p_link=p_link,
            accepted=accepted,
            census_person_id=when(accepted, col("census_person_id")),
            is_resident=when(accepted, col("is_resident")),
        ),
    )


def compute_coverage_by_year(features: DataFrame, links: DataFrame) -> DataFrame:
    """Compute yearly coverage by identifier only, with accepted links, and as an expected value."""
    matched = features.filter("fault IS NULL").select("death_date", "partner")
    deaths = count("*")
    covered = count_if("partner.is_resident")
    relinked_residents = count_if("is_resident")
    expected_residents = total("p_resident")
    return (
        union_by_name([matched, links])
        .groupBy(year("death_date").alias("year"))
        .agg(
            *alias_columns(
                deaths=deaths,
                covered=covered,
                unidentified=count("fault"),
                relinked=count_if("accepted"),
                relinked_residents=relinked_residents,
                expected_residents=expected_residents,
                coverage=covered / deaths,
                coverage_relinked=(covered + relinked_residents) / deaths,
                coverage_expected=(covered + expected_residents) / deaths,
            )
        )
    )
