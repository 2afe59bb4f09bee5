"""Jobs that analyse cohort selection and linkage quality."""

from pyspark.sql import DataFrame, SparkSession

from cohortgauge.operators.frames import union_by_name
from cohortgauge.operators.profiling import profile_columns
from cohortgauge.operators.sampling import sample_entities, sample_strata
from cohortgauge.plans.linkage import identifiers, links, selection
from cohortgauge.sources.inputs import Inputs, Source
from cohortgauge.sources.workspace import Workspace

DEFAULT_SEED = 2011


def _load_census_and_links(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, source)
    return inputs["census_linked"], inputs["linkage_info"]


def _load_string_join_keys(spark: SparkSession, source: Source) -> identifiers.JoinKeys:
    inputs = Inputs(spark, source)
    deaths = inputs["death_records"]
    postcodes = inputs["postcode_lookup"]
    return identifiers.get_string_join_keys(
        deaths, postcodes, inputs["census_linked"], inputs.hospital()
    )


def sample_flow(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write a CSV of census record counts after each successive inclusion rule, by country."""
    flow = selection.compute_cohort_flow(Inputs(spark, source)["census_linked"])
    return Workspace(spark, output).save_csv(flow, "sample_flow")


def inclusion_rule_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Count combinations of failed inclusion rules, which the sequential sample flow hides."""
    return selection.count_rule_patterns(Inputs(spark, source)["census_linked"])


def census_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each linked census column for missing values, duplicates and its mode."""
    return profile_columns(Inputs(spark, source)["census_linked"])


def linkage_bias_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare linked and unlinked residents by sex, age band and region to detect linkage bias."""
    return selection.build_bias_profile(Inputs(spark, source)["census_linked"])


def linkage_propensity_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each resident's linkage propensity and inverse probability weight."""
    return selection.compute_propensity_weights(Inputs(spark, source)["census_linked"])


def cohort_with_linkage(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Save the person-level cohort table with parsed dates, country and linkage details."""
    cohort = links.join_members_to_links(*_load_census_and_links(spark, source))
    return Workspace(spark, output).save_table(cohort, "cohort_with_linkage")


def linkage_by_priority(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write a CSV of English member counts by the priority of their patient register link."""
    counts = links.count_english_members_by(
        *_load_census_and_links(spark, source), "priority"
    )
    return Workspace(spark, output).save_csv(
        counts, "linkage_by_priority", order_by=["priority"]
    )


def linkage_by_matchkey(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write a CSV of English member counts by the match key that linked them."""
    counts = links.count_english_members_by(
        *_load_census_and_links(spark, source), "key_seq"
    )
    return Workspace(spark, output).save_csv(counts, "linkage_by_matchkey")


def best_link_per_person(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate candidate links to one per census person, so joins do not inflate counts."""
    return links.select_best_links(Inputs(spark, source)["linkage_info"])


def link_score_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Count the scored cohort links retained at each possible score threshold."""
    return links.count_by_score_threshold(*_load_census_and_links(spark, source))


def link_score_mixture(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a two-component mixture model to match scores to estimate false links without labels."""
    return links.fit_score_mixture(Inputs(spark, source)["linkage_info"])


def birth_date_agreement_by_matchkey(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate false links per match key by comparing census and hospital birth dates."""
    hospital_tables = Inputs(spark, source).hospital()
    return links.compute_birth_date_agreement(
        *_load_census_and_links(spark, source), hospital_tables
    )


def linkage_review_sample(
    spark: SparkSession, source: Source, *, size: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible sample of linked people, stratified by match key, for clerical review."""
    linkage = Inputs(spark, source)["linkage_info"]
    return sample_strata(linkage, links.PERSON_ID, ["key_seq"], size, seed)


def identifier_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster identifiers linked by shared census rows to find changed or misassigned IDs."""
    return identifiers.cluster_identifiers(Inputs(spark, source)["census_linked"]).drop(
        "covered"
    )


def duplicate_census_people(spark: SparkSession, source: Source) -> DataFrame:
    """List people who have multiple census IDs and are therefore counted more than once."""
    return identifiers.find_duplicate_people(Inputs(spark, source)["census_linked"])


def join_cardinality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure unmatched rows and fan-out for each of the study's large joins."""
    person_join_keys = identifiers.get_person_join_keys(
        *_load_census_and_links(spark, source)
    )
    return identifiers.audit_cardinality(
        _load_string_join_keys(spark, source) | person_join_keys
    )


def key_cleaning_gain(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how many matches are lost by joining on raw identifiers and postcodes.

    For each join, counts the left rows, the matches on raw keys, the matches gained by ignoring
    case and whitespace, and the gained matches that are ambiguous between several keys.
    """
    return identifiers.audit_cleaning(_load_string_join_keys(spark, source))


def linked_patient_sample(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample patients and save all their rows from every source, preserving referential integrity.

    Each input's sample is saved as the table ``NAME_sample``.
    """
    inputs = Inputs(spark, source)
    workspace = Workspace(spark, output)
    tables = {name: inputs[name] for name in identifiers.PATIENT_KEYS}
    reports = []
    for name, table in tables.items():
        sample = sample_entities(table, identifiers.PATIENT_KEYS[name], fraction, seed)
        saved_sample = workspace.save_table(sample, f"{name}_sample")
        reports.append(identifiers.build_sample_report(name, table, saved_sample))
    return union_by_name(reports)
