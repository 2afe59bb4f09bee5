"""DuckDB reference queries for each stream's expected output after all files are processed."""

from cohortgauge.plans.coding.sql import OBSERVED_CODING_MISSINGNESS
from cohortgauge.plans.deaths.sql import DEATH_REGISTER_UPSERT
from cohortgauge.plans.hospital.sql import (
    ACTIVITY_EXTRACT,
    COVERAGE_MEASURES,
    PATIENT_RECORDS,
)
from cohortgauge.plans.sql import (
    ENGLISH_DEATHS_CTE,
    RECORDS_CTE,
    compact_date,
    iso_date,
)

STREAM_ACTIVITY_EXTRACT = ACTIVITY_EXTRACT

STREAM_CODING_MISSINGNESS = OBSERVED_CODING_MISSINGNESS

STREAM_DEATH_UPDATES = DEATH_REGISTER_UPSERT

STREAM_DEATH_COVERAGE = f"""
WITH {ENGLISH_DEATHS_CTE}
SELECT date_trunc('month', death_date)::DATE AS death_month, count(*) AS deaths,
       count(*) FILTER (is_covered) AS covered, covered / deaths AS coverage
FROM english_deaths GROUP BY death_month
"""

STREAM_HOSPITAL_COVERAGE = f"""
WITH {PATIENT_RECORDS}
SELECT type, year, age_11, {COVERAGE_MEASURES} FROM patient_ages GROUP BY type, year, age_11
"""

STREAM_WEEKLY_ACTIVITY = f"""
WITH {RECORDS_CTE},
once AS (
    SELECT DISTINCT type, record_id, newnhsno_hes, activity_date,
           make_timestamp(epoch_us(loaded_at))::DATE AS loaded_on
    FROM records
)
SELECT type, date_trunc('week', activity_date)::DATE AS week_start, count(*) AS records,
       count(*) FILTER (newnhsno_hes IS NULL) AS unidentified,
       count(*) FILTER (loaded_on - activity_date > 90) AS late_records
FROM once GROUP BY ALL
"""

STREAM_DEATHS_AFTER_ADMISSION = f"""
SELECT DISTINCT death_id, record_id, nhsno, {iso_date("admidate_hes")} AS admission_date,
       {compact_date("dod")} AS death_date, (death_date - admission_date)::INT AS days_to_death
FROM death_records JOIN hes_apc ON nhsno = newnhsno_hes
WHERE nhsno <> '' AND days_to_death BETWEEN 0 AND 30
"""
