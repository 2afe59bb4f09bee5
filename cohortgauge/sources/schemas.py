"""Input schemas and validation of required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cohortgauge.study import COHORT_RULES

_DEATH_DDL = """nhsno string, dod string, dor string, dodyr int, dodmt int, ageinyrs int, sex int,
    pcdr string, cause_text string"""
_RECORD_DDL = "record_id bigint, file_year int, newnhsno_hes string, dob_hes string"
_CODING_DDL = "record_id bigint, file_year int, diag_4_01 string, operstat int"

# Streaming and CSV sources need an explicit schema and are read with these.
SCHEMAS = {
    "census_linked": """census_person_id bigint, present_in_census int, present_in_cenmortlink int,
        uresindpuk11_census int, cen_pr_flag int, region_code_census string, dob_census string,
        age_census int, sex_census int, dod_deaths string, dodyr_deaths int, nhsno_deaths string,
        final_nhs_number string, newnhsno_hes string, hes_nhsno string""",
    "linkage_info": """census_person_id bigint, key_seq int, priority int, matching_method string,
        prob_score double""",
    "death_records": f"death_id bigint, {_DEATH_DDL}, loaded_at timestamp",
    "death_updates": f"""update_id bigint, death_id bigint, change_kind string, sent_at timestamp,
        {_DEATH_DDL}""",
    "hes_apc": f"""{_RECORD_DDL}, admidate_hes string, disdate_hes string, procode_hes string,
        diag_4_01_hes string, operstat_hes int, diag_4_other_hes string, loaded_at timestamp""",
    "hes_op": f"""{_RECORD_DDL}, apptdate_hes string, procode_hes string, diag_4_01_hes string,
        operstat_hes int, loaded_at timestamp""",
    "hes_ae": f"{_RECORD_DDL}, arrivaldate_hes string, procode_hes string, loaded_at timestamp",
    "hes_apc_extra": f"{_CODING_DDL}, diag_4_other string",
    "hes_op_extra": _CODING_DDL,
    "postcode_lookup": """pcd string, pcd2 string, pcds string, ctry string, rgn string,
        ru11ind string""",
    "pop_estimates": "age int, sex int, year int, country string, population bigint",
    "emigration_tracing": "census_person_id bigint, traced_on string, left_on string",
}

# Columns the core study requires per input. Jobs check any others when their plan is built.
_PATIENT_COLUMNS = ("file_year", "newnhsno_hes", "dob_hes")
REQUIRED_COLUMNS = {
    "census_linked": (
        "census_person_id",
        *COHORT_RULES,
        "region_code_census",
        "dob_census",
        "sex_census",
        "dod_deaths",
        "nhsno_deaths",
        "final_nhs_number",
    ),
    "linkage_info": ("census_person_id", "key_seq", "priority"),
    "death_records": ("nhsno", "dod", "dodyr", "dodmt", "ageinyrs", "sex", "pcdr"),
    "death_updates": ("update_id", "death_id", "change_kind", "sent_at"),
    "hes_apc": _PATIENT_COLUMNS,
    "hes_op": _PATIENT_COLUMNS,
    "hes_ae": _PATIENT_COLUMNS,
    "hes_apc_extra": ("file_year", "diag_4_01", "operstat"),
    "hes_op_extra": ("file_year", "diag_4_01", "operstat"),
    "postcode_lookup": ("pcd", "ctry"),
    "pop_estimates": ("age", "sex", "year", "country", "population"),
    "emigration_tracing": ("census_person_id", "left_on"),
}
INLINE_CODING_COLUMNS = ("diag_4_01_hes", "operstat_hes")


class MissingInputError(ValueError):
    """Raised when a required table or column is missing."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise an error listing all missing columns (case-insensitive)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingInputError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df
