"""Entity resolution and join key audits for patient identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    count,
    explode,
    isnotnull,
    least,
    lit,
    nullif,
)

from cohortgauge import study
from cohortgauge.functions.categories import passes_all_rules
from cohortgauge.functions.text import canonical_key, is_blank, remove_spaces
from cohortgauge.operators.audits import audit_key_cleaning, audit_left_join
from cohortgauge.operators.components import connected_components
from cohortgauge.operators.frames import alias_columns, union_by_name
from cohortgauge.operators.joins import lookup_join
from cohortgauge.plans.cohort import is_in_england, select_demographics
from cohortgauge.plans.hospital.records import PATIENT_ID
from cohortgauge.sources.inputs import TablesByType

CENSUS_IDENTIFIERS = ("nhsno_deaths", "final_nhs_number", "newnhsno_hes", "hes_nhsno")
# The patient identifier column in each input table.
PATIENT_KEYS = {
    "census_linked": "final_nhs_number",
    "death_records": "nhsno",
    "hes_apc": PATIENT_ID,
    "hes_op": PATIENT_ID,
    "hes_ae": PATIENT_ID,
}


def cluster_identifiers(census: DataFrame) -> DataFrame:
    """Assign each census ``identifier`` to a cluster of identifiers linked by shared rows.

    ``cluster_id`` is the cluster's smallest identifier, and ``covered`` is true if any identifier
    in the cluster appears on an English resident's row. Only identifiers linked to another are
    included in the connected components search.
    """
    id_columns = [nullif(name, lit("")) for name in CENSUS_IDENTIFIERS]
    occurrences = census.select(
        *alias_columns(
            identifier=explode(array_distinct(array(*id_columns))),
            anchor=least(*id_columns),
            covered=(
                passes_all_rules(study.RESIDENT_RULES) & is_in_england()
            ).eqNullSafe(True),
        )
    ).filter("identifier IS NOT NULL")
    identifiers = occurrences.groupBy("identifier").agg(
        bool_or("covered").alias("covered")
    )

    components = connected_components(occurrences.select("identifier", "anchor"))
    components = components.withColumnRenamed("node", "identifier")
    component_stats = (
        components.join(identifiers, "identifier", "left")
        .groupBy("component")
        .agg(
            *alias_columns(
                first=F.min("identifier"), size=count("*"), any=bool_or("covered")
            )
        )
    )
    return identifiers.join(
        lookup_join(components, component_stats, ["component"]), "identifier", "left"
    ).select(
        "identifier",
        *alias_columns(
            cluster_id=coalesce("first", "identifier"),
            cluster_size=coalesce("size", lit(1)),
            covered=coalesce("any", "covered"),
        ),
    )


def find_duplicate_people(census: DataFrame) -> DataFrame:
    """Find census IDs that belong to the same person, matching on NHS number, birth date and sex.

    Each row includes its group's lowest census ID, ``kept_person_id``, and the group size.
    """
    match_columns = ["final_nhs_number", "birth_date", "sex"]
    records = select_demographics(
        census, "census_person_id", "final_nhs_number"
    ).filter(~is_blank(match_columns[0]))
    records = records.select("census_person_id", *match_columns).dropna()
    distinct_records = records.distinct()
    groups = distinct_records.groupBy(*match_columns).agg(
        *alias_columns(kept_person_id=F.min("census_person_id"), n_numbers=count("*"))
    )
    duplicate_groups = groups.filter("n_numbers > 1")
    duplicates = lookup_join(
        distinct_records, duplicate_groups, match_columns, "inner", skewed_like=records
    )
    return duplicates.select(*distinct_records.columns, "kept_person_id", "n_numbers")


JoinKeys = dict[str, tuple[DataFrame, DataFrame]]


def get_string_join_keys(
    deaths: DataFrame,
    postcodes: DataFrame,
    census: DataFrame,
    hospital_tables: TablesByType,
) -> JoinKeys:
    """Return the left and right keys of the study's large string-keyed joins, by join name."""
    return {
        "deaths_postcode": (
            deaths.select(remove_spaces("pcdr")),
            postcodes.select(remove_spaces("pcd")),
        ),
        "deaths_census": (deaths.select("nhsno"), census.select("nhsno_deaths")),
        "hospital_census": (
            union_by_name(
                table.select(PATIENT_ID) for table in hospital_tables.values()
            ),
            census.select("final_nhs_number"),
        ),
    }


def get_person_join_keys(census: DataFrame, linkage: DataFrame) -> JoinKeys:
    """Return the left and right keys of the study's large join on census ID, by join name."""
    join_key = "census_person_id"
    return {"census_linkage": (census.select(join_key), linkage.select(join_key))}


def audit_cardinality(joins: JoinKeys) -> DataFrame:
    """Report unmatched rows and fan-out for each join."""
    return union_by_name(
        audit_left_join(*sides).select(lit(name).alias("join_name"), "*")
        for name, sides in joins.items()
    )


def audit_cleaning(joins: JoinKeys) -> DataFrame:
    """Report the matches each join misses because of case and whitespace differences."""
    return union_by_name(
        audit_key_cleaning(*sides, canonical_key).select(
            lit(name).alias("join_name"), "*"
        )
        for name, sides in joins.items()
    )


def build_sample_report(
    table_name: str, table: DataFrame, sample: DataFrame
) -> DataFrame:
    """Build a one-row report comparing a saved patient sample with its full input table."""
    key = PATIENT_KEYS[table_name]
    combined = union_by_name(
        [table.select(key), sample.select(key, lit(1).alias("saved"))]
    )
    patients = (
        combined.filter(isnotnull(key)).groupBy(key).agg(count("saved").alias("saved"))
    )
    return patients.selectExpr(
        f"'{table_name}' AS table_name",
        "count(*) AS n_identifiers",
        "count_if(saved > 0) AS sampled_identifiers",
        "coalesce(sum(saved), 0) AS sampled_rows",
    )
