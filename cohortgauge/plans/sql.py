"""DuckDB SQL fragments shared by the ``sql`` modules of the analyses.

Those modules are reference implementations: they query views named after the inputs and favour
clarity over scalability. They share no code or constants with the Spark jobs, so the tests compare
two independent implementations of every definition.
"""


def iso_date(column: str) -> str:
    """Return SQL that parses the first ten characters as ``yyyy-MM-dd``, or null if invalid."""
    return f"""(CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND NOT starts_with({column}, '0000') THEN try_cast(left({column}, 10) AS DATE) END)"""


def compact_date(column: str) -> str:
    """Return SQL that parses exactly eight digits as ``yyyyMMdd``, or null if invalid."""
    return f"""(CASE WHEN regexp_full_match({column}, '[0-9]{{8}}')
        AND NOT starts_with({column}, '0000') THEN try_strptime({column}, '%Y%m%d')::DATE END)"""


def age_band(age: str) -> str:
    """Return SQL that maps an age to its ten-year band."""
    return f"""(CASE WHEN {age} >= 90 THEN '90+'
        WHEN {age} >= 0 THEN ({age} // 10 * 10) || '-' || ({age} // 10 * 10 + 9) END)"""


def whole_years(birth_date: str, as_of_date: str) -> str:
    """Return SQL for the number of completed 365-day years between two dates."""
    return f"floor(date_diff('day', {birth_date}, {as_of_date}) / 365)::INT"


def pooled(column: str) -> str:
    """Return SQL that casts a grouping column to a string, with ``All`` in subtotal rows."""
    return f"CASE WHEN grouping({column}) = 1 THEN 'All' ELSE {column}::VARCHAR END"


def percent_label(count: str, total: str) -> str:
    """Return SQL for a percentage rounded half to even to one decimal, in integer arithmetic."""
    tenths = f"(1000 * {count} // nullif(abs({total}), 0))"
    twice_remainder = f"(2 * (1000 * {count} % nullif(abs({total}), 0)))"
    rounds_up = f"{twice_remainder} > abs({total}) OR ({twice_remainder} = abs({total}) AND {tenths} % 2 = 1)"
    return f"sign({total}) * ({tenths} + ({rounds_up})::INT) / 10"


def substitute_study_period(
    statement: str, start_date: str, end_date: str, years: range
) -> str:
    """Replace the study's default follow-up window and mid-year years in a SQL statement."""
    between = "BETWEEN DATE '{}' AND DATE '{}'".format
    statement = statement.replace(
        between("2011-03-27", "2021-12-30"), between(start_date, end_date)
    )
    return statement.replace("range(2011, 2022)", f"range({years.start}, {years.stop})")


IS_RESIDENT = (
    "(present_in_census = 1 AND present_in_cenmortlink = 1 AND uresindpuk11_census = 1)"
)
IS_MEMBER = f"({IS_RESIDENT} AND cen_pr_flag = 1)"
IS_ENGLISH_RESIDENT = f"({IS_RESIDENT} AND region_code_census <> 'W92000004')"
COUNTRY = """(CASE WHEN region_code_census = 'W92000004' THEN 'Wales'
    WHEN region_code_census IS NOT NULL THEN 'England' END)"""

# Shared common table expressions (CTEs).

RECORDS_CTE = f"""
raw_records AS (
    SELECT 'apc' AS type, *, admidate_hes AS began FROM hes_apc
    WHERE file_year BETWEEN 2011 AND 2021
    UNION ALL BY NAME
    SELECT 'op' AS type, *, apptdate_hes AS began FROM hes_op
    WHERE file_year BETWEEN 2011 AND 2021
    UNION ALL BY NAME
    SELECT 'ae' AS type, *, arrivaldate_hes AS began FROM hes_ae
    WHERE file_year BETWEEN 2011 AND 2019
),
records AS (
    SELECT *, file_year AS year, make_date(file_year + 1, 3, 31) AS year_end,
           {iso_date("dob_hes")} AS birth, {iso_date("began")} AS activity_date
    FROM raw_records
)"""

COVERED_PATIENTS_CTE = f"""
covered_patients AS (
    SELECT DISTINCT final_nhs_number AS newnhsno_hes, true AS is_covered
    FROM census_linked WHERE {IS_ENGLISH_RESIDENT}
)"""

FOLLOW_UP_DEATHS_CTE = f"""
followed_deaths AS (
    SELECT *, {compact_date("dod")} AS death_date FROM death_records
    WHERE death_date BETWEEN DATE '2011-03-27' AND DATE '2021-12-30'
)"""

ENGLISH_DEATHS_CTE = f"""{FOLLOW_UP_DEATHS_CTE},
english_deaths AS (
    SELECT death_id, nhsno, death_date, ageinyrs, sex, min(rgn) AS rgn, min(ru11ind) AS ru11ind,
           EXISTS (FROM census_linked WHERE nhsno_deaths = nhsno AND {IS_RESIDENT}) AS is_covered
    FROM followed_deaths JOIN postcode_lookup ON replace(pcdr, ' ', '') = replace(pcd, ' ', '')
    WHERE ctry = 'E92000001'
    GROUP BY death_id, nhsno, death_date, ageinyrs, sex
)"""
