"""DuckDB reference queries for the hospital activity jobs."""

from cohortgauge.plans.linkage.sql import CLUSTERS
from cohortgauge.plans.sql import (
    COVERED_PATIENTS_CTE,
    FOLLOW_UP_DEATHS_CTE,
    IS_ENGLISH_RESIDENT,
    IS_MEMBER,
    RECORDS_CTE,
    age_band,
    compact_date,
    iso_date,
    pooled,
    whole_years,
)

PATIENT_RECORDS = f"""{RECORDS_CTE}, {COVERED_PATIENTS_CTE},
patient_records AS (
    FROM records LEFT JOIN covered_patients USING (newnhsno_hes) WHERE newnhsno_hes IS NOT NULL
),
patient_ages AS (
    SELECT type, year, newnhsno_hes, is_covered,
           ({whole_years("max(birth)", "year_end")} > 10)::INT AS age_11,
           {whole_years("max(nullif(birth, DATE '1799-12-31'))", "year_end")} AS known_age
    FROM patient_records GROUP BY type, year, year_end, newnhsno_hes, is_covered
)"""

COVERAGE_MEASURES = """count(DISTINCT newnhsno_hes) FILTER (is_covered) AS hosp_in_census,
    count(DISTINCT newnhsno_hes) AS hosp, hosp_in_census / hosp AS coverage"""

ACTIVITY_EXTRACT = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT newnhsno_hes, dob_hes, year, type, (year_end - birth)::INT AS age FROM records
"""

ACTIVITY_EXTRACT_REFRESH = f"""
WITH {RECORDS_CTE}
SELECT newnhsno_hes, dob_hes, year, type, (year_end - birth)::INT AS age,
       min(loaded_at) >= TIMESTAMPTZ '2021-01-01 00:00:00+00' AS added
FROM records GROUP BY ALL
"""

PATIENT_YEAR_AGES = f"""
WITH {RECORDS_CTE}
SELECT year, newnhsno_hes, type, {whole_years("max(birth)", "year_end")} AS age
FROM records GROUP BY year, year_end, newnhsno_hes, type
"""

PATIENTS_BY_TYPE = f"""
WITH {PATIENT_RECORDS}
SELECT type, count(DISTINCT newnhsno_hes) AS n FROM patient_records GROUP BY type
"""

HOSPITAL_COVERAGE = f"""
WITH {PATIENT_RECORDS} SELECT type, {COVERAGE_MEASURES} FROM patient_records GROUP BY type
"""

HOSPITAL_COVERAGE_BY_AGE = f"""
WITH {PATIENT_RECORDS}
SELECT type, age_11, {COVERAGE_MEASURES} FROM patient_ages GROUP BY type, age_11
"""

HOSPITAL_COVERAGE_MARGINS = f"""
WITH {PATIENT_RECORDS}
SELECT {pooled("type")} AS type, {pooled("year")} AS year, {pooled("age_grp")} AS age_grp,
       {COVERAGE_MEASURES}
FROM (SELECT *, {age_band("known_age")} AS age_grp FROM patient_ages)
GROUP BY CUBE (type, year, age_grp) HAVING count(*) > 0
"""

HOSPITAL_COVERAGE_BY_KEY_CHOICE = f"""
WITH {RECORDS_CTE},
people AS (FROM census_linked WHERE {IS_ENGLISH_RESIDENT}),
offers AS (
    SELECT 'final' AS key_choice, final_nhs_number AS newnhsno_hes, true AS is_covered FROM people
    UNION SELECT 'fallback', coalesce(newnhsno_hes, hes_nhsno), true FROM people
    UNION SELECT 'any', unnest([final_nhs_number, newnhsno_hes, hes_nhsno]), true FROM people
),
trials AS (
    SELECT unnest(['final', 'fallback', 'any']) AS key_choice, type, newnhsno_hes
    FROM records WHERE newnhsno_hes IS NOT NULL
)
SELECT key_choice, type, {COVERAGE_MEASURES}
FROM trials LEFT JOIN offers USING (key_choice, newnhsno_hes) GROUP BY key_choice, type
"""

HOSPITAL_COVERAGE_RESOLVED_IDS = f"""
WITH RECURSIVE {CLUSTERS}, {RECORDS_CTE},
covered_clusters AS (
    SELECT DISTINCT cluster_id, true AS is_covered
    FROM mentions JOIN clusters USING (identifier) WHERE {IS_ENGLISH_RESIDENT}
)
SELECT type, count(DISTINCT newnhsno_hes) AS identifiers,
       count(DISTINCT cluster_id) FILTER (is_covered) AS hosp_in_census,
       count(DISTINCT coalesce(cluster_id, newnhsno_hes)) AS hosp, hosp_in_census / hosp AS coverage
FROM records
LEFT JOIN clusters ON identifier = newnhsno_hes
LEFT JOIN covered_clusters USING (cluster_id)
WHERE newnhsno_hes IS NOT NULL GROUP BY type
"""

RECORD_COVERAGE_BY_PROVIDER = f"""
WITH {RECORDS_CTE}, {COVERED_PATIENTS_CTE}
SELECT type, procode_hes, count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) FILTER (is_covered) AS covered_records,
       covered_records / count(DISTINCT record_id) AS record_coverage,
       count(DISTINCT newnhsno_hes) AS patients,
       count(DISTINCT newnhsno_hes) FILTER (is_covered) AS covered_patients
FROM records LEFT JOIN covered_patients USING (newnhsno_hes) GROUP BY type, procode_hes
"""

PATIENT_TYPE_OVERLAP = f"""
WITH {PATIENT_RECORDS},
patients AS (
    SELECT newnhsno_hes, is_covered, bool_or(type = 'apc') AS in_apc,
           bool_or(type = 'op') AS in_op, bool_or(type = 'ae') AS in_ae
    FROM patient_records GROUP BY ALL
)
SELECT in_apc, in_op, in_ae, {COVERAGE_MEASURES} FROM patients GROUP BY in_apc, in_op, in_ae
"""

COHORT_HOSPITAL_HISTORY = f"""
WITH {RECORDS_CTE},
contacts AS (
    SELECT *, activity_date - lag(activity_date)
              OVER (PARTITION BY newnhsno_hes ORDER BY activity_date) AS gap
    FROM records
)
SELECT final_nhs_number,
       count(DISTINCT record_id) FILTER (type = 'apc') AS n_apc,
       count(DISTINCT record_id) FILTER (type = 'op') AS n_op,
       count(DISTINCT record_id) FILTER (type = 'ae') AS n_ae,
       min(activity_date) AS first_contact, max(activity_date) AS last_contact,
       nullif(max(gap), 0)::INT AS longest_gap_days
FROM (SELECT DISTINCT final_nhs_number FROM census_linked WHERE {IS_MEMBER})
LEFT JOIN contacts ON newnhsno_hes = final_nhs_number
WHERE final_nhs_number IS NOT NULL GROUP BY final_nhs_number
"""

INPATIENT_SPELLS = f"""
WITH {RECORDS_CTE},
episodes AS (
    SELECT DISTINCT record_id, newnhsno_hes, activity_date AS first_day,
           greatest(activity_date, {iso_date("disdate_hes")}) AS last_day
    FROM records WHERE type = 'apc' AND newnhsno_hes IS NOT NULL AND activity_date IS NOT NULL
),
openings AS (
    SELECT DISTINCT newnhsno_hes, first_day AS spell_start FROM episodes e
    WHERE NOT EXISTS (FROM episodes o WHERE o.newnhsno_hes = e.newnhsno_hes
                      AND o.first_day < e.first_day AND o.last_day >= e.first_day)
)
SELECT e.newnhsno_hes, spell_start, max(last_day) AS spell_end, count(*) AS n_episodes
FROM episodes e ASOF JOIN openings o ON e.newnhsno_hes = o.newnhsno_hes AND first_day >= spell_start
GROUP BY ALL
"""

LAST_CONTACT_BEFORE_DEATH = f"""
WITH {RECORDS_CTE}, {FOLLOW_UP_DEATHS_CTE}
SELECT death_id, death_date, type, record_id, activity_date AS contact_date,
       (death_date - activity_date)::INT AS days_before
FROM followed_deaths LEFT JOIN records ON nhsno = newnhsno_hes AND activity_date <= death_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY death_id
    ORDER BY activity_date DESC, list_position(['apc', 'ae', 'op'], type), record_id DESC
)
"""

ACTIVITY_AFTER_DEATH = f"""
WITH {RECORDS_CTE},
died AS (SELECT nhsno, min({compact_date("dod")}) AS death_date FROM death_records GROUP BY nhsno)
SELECT nhsno, type, death_date, count(DISTINCT record_id) AS n_records,
       min(activity_date) AS first_after, max(activity_date) AS last_after
FROM died JOIN records ON nhsno = newnhsno_hes AND activity_date > death_date GROUP BY ALL
"""

HOSPITAL_DELIVERY_QUALITY = f"""
WITH {RECORDS_CTE},
deliveries AS (
    SELECT type, unnest(range(2011, until))::INT AS year
    FROM (VALUES ('apc', 2022), ('op', 2022), ('ae', 2020)) t(type, until)
)
SELECT type, year, count(record_id) AS n, n - count(DISTINCT record_id) AS n_repeats,
       count(record_id) FILTER (coalesce(trim(newnhsno_hes, ' '), '') = '') AS n_no_identifier,
       count(record_id) FILTER (birth IS NULL) AS n_no_birth,
       count(record_id) FILTER (birth = DATE '1799-12-31') AS n_sentinel_birth,
       count(record_id) FILTER (activity_date IS NULL) AS n_no_activity_date,
       count(record_id) FILTER (activity_date < make_date(year, 3, 31)) AS n_before_year
FROM deliveries LEFT JOIN records USING (type, year) GROUP BY type, year
"""

BIRTH_DATE_CONFLICTS = f"""
WITH {RECORDS_CTE},
support AS (
    SELECT newnhsno_hes, birth, count(DISTINCT (type, record_id)) AS n FROM records
    WHERE newnhsno_hes IS NOT NULL AND birth <> DATE '1799-12-31' GROUP BY ALL
)
SELECT newnhsno_hes, count(*) AS n_dates, sum(n)::BIGINT AS n_records, min(birth) AS earliest,
       max(birth) AS latest, first(birth ORDER BY n DESC, birth DESC) AS usual,
       max(n) / sum(n) AS usual_share
FROM support GROUP BY newnhsno_hes HAVING count(*) > 1
"""

OVERUSED_IDENTIFIERS = f"""
WITH {RECORDS_CTE}
SELECT type, newnhsno_hes, count(*) AS n_records,
       sum(count(*)) OVER (PARTITION BY type)::BIGINT AS n_identified
FROM records WHERE newnhsno_hes IS NOT NULL GROUP BY type, newnhsno_hes
QUALIFY 1000 * n_records >= 3 * n_identified
"""

# Exact baselines for the approximate jobs.

EXACT_PATIENT_COVERAGE = f"""
WITH {PATIENT_RECORDS}
SELECT {pooled("type")} AS type, {pooled("year")} AS year, {COVERAGE_MEASURES}
FROM patient_records GROUP BY CUBE (type, year) HAVING count(*) > 0
"""

PATIENTS_OF_EACH_YEAR = f"""
WITH {PATIENT_RECORDS}
SELECT year, list(DISTINCT newnhsno_hes) AS patients FROM patient_records GROUP BY year
"""

RECORD_AGES = f"""
WITH {RECORDS_CTE}, {COVERED_PATIENTS_CTE}
SELECT type, year, coalesce(is_covered, false) AS covered, list(year_end - birth) AS ages
FROM records LEFT JOIN covered_patients USING (newnhsno_hes)
WHERE birth <> DATE '1799-12-31' GROUP BY ALL
"""

FIRST_ADMISSION_INCIDENCE = f"""
WITH people AS (
    SELECT final_nhs_number, min(age_census) AS age, min({iso_date("dod_deaths")}) AS death
    FROM census_linked WHERE {IS_MEMBER} AND final_nhs_number IS NOT NULL GROUP BY ALL
),
admissions AS (
    SELECT newnhsno_hes AS final_nhs_number, min({iso_date("admidate_hes")}) AS admission
    FROM hes_apc WHERE {iso_date("admidate_hes")} >= DATE '2011-03-27' GROUP BY ALL
),
followed AS (
    SELECT {age_band("age")} AS age_grp, least(admission, death, DATE '2021-12-30') AS last_day,
           CASE last_day WHEN admission THEN 'admitted' WHEN death THEN 'died' END AS outcome
    FROM people LEFT JOIN admissions USING (final_nhs_number)
    WHERE death IS NULL OR death >= DATE '2011-03-27'
),
days AS (
    SELECT age_grp, last_day AS event_date,
           sum(count(*)) OVER (PARTITION BY age_grp ORDER BY last_day DESC)::BIGINT AS at_risk,
           count(*) FILTER (outcome = 'admitted') AS admitted,
           count(*) FILTER (outcome = 'died') AS died
    FROM followed GROUP BY age_grp, last_day
),
curves AS (
    SELECT *, coalesce(product(1 - (admitted + died) / at_risk) OVER earlier, 1) AS free_before
    FROM days WHERE admitted + died > 0
    WINDOW earlier AS (PARTITION BY age_grp ORDER BY event_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE free_before, free_before * (1 - (admitted + died) / at_risk) AS event_free,
       sum(free_before * admitted / at_risk) OVER so_far AS cum_admitted,
       sum(free_before * died / at_risk) OVER so_far AS cum_died
FROM curves WINDOW so_far AS (PARTITION BY age_grp ORDER BY event_date)
"""

# Input to the hazard model: daily counts of members at risk and of deaths.
DAILY_RISK_SETS = f"""
WITH people AS (
    SELECT final_nhs_number, {age_band("min(age_census)")} AS age_grp,
           min(sex_census)::VARCHAR AS sex, min({iso_date("dod_deaths")}) AS dod
    FROM census_linked WHERE {IS_MEMBER} AND final_nhs_number IS NOT NULL GROUP BY final_nhs_number
),
days AS (
    SELECT moment::DATE AS day
    FROM generate_series(DATE '2011-03-27', DATE '2021-12-30', INTERVAL 1 DAY) t(moment)
),
recent AS (
    SELECT DISTINCT newnhsno_hes AS final_nhs_number, 'yes' AS answer,
           {iso_date("admidate_hes")} + unnest(range(1, 366))::INT AS day
    FROM hes_apc
)
SELECT day, age_grp, sex, coalesce(answer, 'no') AS admitted, count(*) AS at_risk,
       count(*) FILTER (day = dod) AS deaths
FROM people JOIN days ON day <= coalesce(dod, DATE '9999-12-31')
LEFT JOIN recent USING (final_nhs_number, day)
GROUP BY ALL
"""
