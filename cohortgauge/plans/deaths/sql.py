"""DuckDB SQL definitions of the death outputs."""

from cohortgauge.plans.sql import (
    ENGLISH_DEATHS_CTE,
    FOLLOW_UP_DEATHS_CTE,
    IS_RESIDENT,
    age_band,
    compact_date,
    iso_date,
    percent_label,
    pooled,
)

_VALUES = "nhsno, dod, dor, dodyr, dodmt, ageinyrs, sex, pcdr, cause_text"

_PLACED = f"""{FOLLOW_UP_DEATHS_CTE},
placed AS (
    FROM followed_deaths LEFT JOIN postcode_lookup ON replace(pcdr, ' ', '') = replace(pcd, ' ', '')
)"""

_JOINED = f"""{_PLACED},
joined AS (
    SELECT ageinyrs, sex, dodyr, dodmt, {age_band("ageinyrs")} AS age_grp,
           CASE WHEN sex = 1 THEN 'Male' WHEN sex < 3 THEN 'Female' END AS sex_label,
           CASE WHEN dodyr BETWEEN 1 AND 9999 AND dodmt BETWEEN 1 AND 12
                THEN make_date(dodyr, dodmt, 1) END AS dodym,
           CASE WHEN {IS_RESIDENT} THEN 1 WHEN nhsno_deaths IS NOT NULL THEN 0 END AS resident
    FROM placed LEFT JOIN census_linked ON nhsno = nhsno_deaths
    WHERE ctry = 'E92000001'
)"""

_COVERAGE = """count(*) FILTER (resident = 1) AS deaths_in_census, count(*) AS deaths,
    deaths_in_census / nullif(deaths, 0) AS coverage"""

_ENTRIES = f"""
entries AS (
    SELECT DISTINCT death_id, {_VALUES}, 'new' AS change_kind FROM death_records
    UNION ALL BY NAME
    SELECT DISTINCT death_id, {_VALUES}, change_kind, sent_at, update_id FROM death_updates
    WHERE change_kind IN ('new', 'amend', 'cancel')
),
updated_register AS (
    SELECT death_id, {_VALUES}, update_id AS last_update_id FROM entries
    QUALIFY change_kind <> 'cancel' AND 1 = row_number()
        OVER (PARTITION BY death_id ORDER BY sent_at DESC NULLS LAST, update_id DESC)
)"""

MORTALITY_EXTRACT = f"""
SELECT * FROM death_records
WHERE {compact_date("dod")} BETWEEN DATE '2011-01-01' AND DATE '2022-12-31'
"""

DEATHS_WITH_GEOGRAPHY = f"""
WITH {_PLACED}
SELECT death_id, nhsno, death_date AS dod, dodyr, dodmt, ageinyrs, sex,
       replace(pcdr, ' ', '') AS pcd, ctry, ru11ind, rgn, pcds, pcd2,
       (ctry IS NOT NULL)::INT AS linked_pcd
FROM placed
"""

LOOKUP_LINKAGE_RATE = f"""
WITH {_PLACED}
SELECT dodyr, count(*) AS n, count(ctry) AS linked, linked / n AS linkage_rate
FROM placed GROUP BY dodyr
"""

DEATH_COVERAGE_CELLS = f"""
WITH {_JOINED}
SELECT ageinyrs, sex, dodyr, dodmt, sum(resident)::BIGINT AS deaths_in_census, count(*) AS deaths,
       deaths_in_census / deaths AS coverage, dodym
FROM joined GROUP BY ageinyrs, sex, dodyr, dodmt, dodym
"""

DEATH_COVERAGE_SUMMARY = f"""
WITH {_JOINED}
SELECT 'All' AS sex, 'All' AS age_grp, 'All' AS year, {_COVERAGE} FROM joined
UNION ALL
SELECT 'All', 'All', dodyr::VARCHAR, {_COVERAGE} FROM joined GROUP BY dodyr
UNION ALL
SELECT sex_label, 'All', 'All', {_COVERAGE} FROM joined WHERE sex < 3 GROUP BY sex_label
UNION ALL
SELECT sex_label, age_grp, 'All', {_COVERAGE} FROM joined WHERE sex < 3 GROUP BY sex_label, age_grp
"""

DEATH_COVERAGE_BY_MONTH = f"""
WITH {_JOINED} SELECT dodym, dodyr, dodmt, {_COVERAGE} FROM joined GROUP BY dodym, dodyr, dodmt
"""

DEATH_COVERAGE_BY_YEAR = f"""
WITH {_JOINED} SELECT dodyr, {_COVERAGE} FROM joined GROUP BY dodyr
"""

DEATH_COVERAGE_BY_YEAR_SEX = f"""
WITH {_JOINED} SELECT sex, dodyr, {_COVERAGE} FROM joined GROUP BY sex, dodyr
"""

DEATH_COVERAGE_BY_AGE_YEAR_SEX = f"""
WITH {_JOINED} SELECT sex, dodyr, age_grp, {_COVERAGE} FROM joined GROUP BY sex, dodyr, age_grp
"""

DEATH_COVERAGE_BY_AGE_SEX = f"""
WITH {_JOINED}
SELECT sex_label AS sex, age_grp, {_COVERAGE}
FROM joined WHERE sex_label IS NOT NULL GROUP BY sex_label, age_grp
"""

DEATH_CHART_SERIES = f"""
WITH {_JOINED},
points AS (
    SELECT 'age_sex' AS chart, age_grp AS x, sex_label AS series, {_COVERAGE}
    FROM joined WHERE sex < 3 GROUP BY age_grp, sex_label
    UNION ALL
    SELECT 'month', printf('%04d-%02d', dodyr, dodmt), 'All', {_COVERAGE}
    FROM joined WHERE dodym IS NOT NULL AND NOT (dodyr < 2012 AND dodmt = 3) GROUP BY dodyr, dodmt
    UNION ALL
    SELECT 'year', dodyr::VARCHAR, 'All', {_COVERAGE}
    FROM joined WHERE dodyr IS NOT NULL GROUP BY dodyr
)
SELECT chart, x, series, 100 * deaths_in_census / deaths AS pct,
       {percent_label("deaths_in_census", "deaths")} AS label
FROM points
"""

DEATH_COVERAGE_BY_AREA = f"""
WITH {ENGLISH_DEATHS_CTE}
SELECT {pooled("rgn")} AS rgn, {pooled("ru11ind")} AS ru11ind, count(*) AS deaths,
       count(*) FILTER (is_covered) AS covered, covered / nullif(deaths, 0) AS coverage
FROM english_deaths GROUP BY CUBE (rgn, ru11ind)
"""

DEATH_COVERAGE_ROLLING = f"""
WITH {ENGLISH_DEATHS_CTE},
months AS (
    SELECT (DATE '2011-04-01' + to_months(n::INT))::DATE AS death_month FROM range(129) t(n)
),
counts AS (
    SELECT death_month, count(death_id) AS deaths, count(*) FILTER (is_covered) AS covered,
           covered / nullif(deaths, 0) AS coverage
    FROM months LEFT JOIN english_deaths ON date_trunc('month', death_date) = death_month
    GROUP BY death_month
)
SELECT *, sum(covered) OVER recent / nullif(sum(deaths) OVER recent, 0) AS coverage_12m,
       lag(coverage, 12) OVER (ORDER BY death_month) AS coverage_year_before
FROM counts WINDOW recent AS (ORDER BY death_month ROWS 11 PRECEDING)
"""

UNCOVERED_DEATH_REASONS = f"""
WITH {ENGLISH_DEATHS_CTE},
explained AS (
    SELECT year(death_date)::INT AS year, CASE
        WHEN nhsno IS NULL THEN 'no_identifier'
        WHEN EXISTS (FROM census_linked WHERE nhsno_deaths = nhsno AND present_in_census = 1
                     AND present_in_cenmortlink = 1) THEN 'not_usual_resident'
        WHEN EXISTS (FROM census_linked WHERE nhsno_deaths = nhsno AND present_in_census = 1)
            THEN 'not_respondent'
        WHEN ageinyrs >= 0 AND ageinyrs < year(death_date) - 2012 THEN 'born_after_census'
        ELSE 'not_found' END AS reason
    FROM english_deaths WHERE NOT is_covered
)
SELECT year, reason, count(*) AS deaths, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM explained GROUP BY year, reason
"""

DEATH_CSV_HAND_OFF = """
SELECT death_id, nullif(nhsno, 'NA') AS nhsno, nullif(dod, 'NA') AS dod, nullif(dor, 'NA') AS dor,
       dodyr, dodmt, ageinyrs, sex, nullif(pcdr, 'NA') AS pcdr,
       nullif(cause_text, 'NA') AS cause_text
FROM death_records
"""

DEATH_RECORDS_QUARANTINE = f"""
WITH dated AS (
    SELECT *, {compact_date("dod")} AS died, {compact_date("dor")} AS registered FROM death_records
),
judged AS (
    SELECT death_id, CASE
        WHEN nhsno IS NULL OR trim(nhsno, ' ') = '' THEN 'no_identifier'
        WHEN died IS NULL THEN 'bad_death_date'
        WHEN registered IS NULL OR registered < died THEN 'bad_registration_date'
        WHEN dodyr IS DISTINCT FROM year(died) OR dodmt IS DISTINCT FROM month(died)
            THEN 'period_mismatch'
        WHEN ageinyrs IS NULL OR ageinyrs NOT BETWEEN 0 AND 120 THEN 'bad_age'
        WHEN sex IS NULL OR sex NOT IN (1, 2) THEN 'bad_sex'
        WHEN NOT EXISTS (FROM postcode_lookup WHERE replace(pcd, ' ', '') = replace(pcdr, ' ', ''))
            THEN 'unknown_postcode'
        ELSE 'ok' END AS status
    FROM dated
)
SELECT death_id, status, count(*) AS copies FROM judged GROUP BY death_id, status
"""

DEATH_DATE_RECONCILIATION = f"""
WITH c AS (
    SELECT nhsno_deaths AS id, min({iso_date("dod_deaths")}) AS census_date
    FROM census_linked WHERE nhsno_deaths IS NOT NULL GROUP BY id
),
r AS (
    SELECT nhsno AS id, min({compact_date("dod")}) AS register_date
    FROM death_records WHERE nhsno IS NOT NULL GROUP BY id
)
SELECT coalesce(c.id, r.id) AS nhsno,
       CASE WHEN r.id IS NULL THEN 'census_only' WHEN c.id IS NULL THEN 'register_only'
            WHEN census_date IS NULL OR register_date IS NULL THEN 'date_missing'
            ELSE 'differ' END AS status,
       census_date, register_date, (census_date - register_date)::INT AS gap_days
FROM c FULL JOIN r ON c.id = r.id
WHERE (census_date = register_date) IS NOT TRUE
"""

REGISTRATION_DELAY_TRIANGLE = f"""
WITH dated AS (
    SELECT DISTINCT death_id, {compact_date("dod")} AS died, {compact_date("dor")} AS registered
    FROM death_records
),
counts AS (
    SELECT year(died)::INT AS death_year, date_diff('month', died, registered)::INT AS delay_months,
           count(*) AS deaths
    FROM dated WHERE year(died) BETWEEN 2011 AND 2022 AND registered >= died GROUP BY ALL
)
SELECT *, sum(deaths) OVER (PARTITION BY death_year ORDER BY delay_months)
          / sum(deaths) OVER (PARTITION BY death_year) AS share_registered
FROM counts
"""

DEATH_REGISTRATION_NOWCAST = f"""
WITH dated AS (
    SELECT DISTINCT death_id, {compact_date("dod")} AS died, {compact_date("dor")} AS registered
    FROM death_records
),
known AS (
    SELECT date_trunc('month', died)::DATE AS death_month,
           date_diff('month', died, registered) AS delay,
           date_diff('month', died, DATE '2022-12-01') AS age
    FROM dated WHERE year(died) >= 2011 AND registered >= died AND year(registered) <= 2022
),
growth AS (
    SELECT step, count(*) / nullif(count(*) FILTER (delay < step), 0) AS factor
    FROM range(144) t(step) JOIN known ON step BETWEEN delay AND age GROUP BY step
)
SELECT death_month, count(*) AS registered,
       1 / coalesce((SELECT product(factor) FROM growth WHERE step > age), 1) AS completeness,
       count(*) * coalesce((SELECT product(factor) FROM growth WHERE step > age), 1)
           AS expected_deaths
FROM known GROUP BY death_month, age
"""

DEATH_REGISTER_UPSERT = f"WITH {_ENTRIES} SELECT * FROM updated_register"

DEATH_REGISTER_HISTORY = f"""
WITH {_ENTRIES},
periods AS (
    SELECT *, lead(sent_at) OVER (PARTITION BY death_id ORDER BY sent_at NULLS FIRST, update_id)
              AS valid_to
    FROM entries
)
SELECT death_id,
       row_number() OVER (PARTITION BY death_id ORDER BY sent_at NULLS FIRST, update_id)::INT
           AS version,
       sent_at AS valid_from, valid_to, {_VALUES}
FROM periods WHERE change_kind <> 'cancel'
"""

DEATH_REGISTER_AS_OF = f"""
WITH {_ENTRIES}
SELECT death_id, count_if(change_kind <> 'cancel') OVER (PARTITION BY death_id)::INT AS version,
       {_VALUES}
FROM entries WHERE sent_at IS NULL OR sent_at <= TIMESTAMPTZ '2023-07-01 00:00:00+00'
QUALIFY change_kind <> 'cancel' AND 1 = row_number()
    OVER (PARTITION BY death_id ORDER BY sent_at DESC NULLS LAST, update_id DESC)
"""

DEATH_COUNT_REVISIONS = f"""
WITH {_ENTRIES},
was AS (
    SELECT DISTINCT death_id, date_trunc('month', {compact_date("dod")})::DATE AS death_month
    FROM death_records
),
now AS (SELECT death_id, date_trunc('month', {compact_date("dod")})::DATE FROM updated_register),
tagged AS (
    SELECT *, 'before' AS tag FROM was
    UNION ALL SELECT *, 'after' FROM now
    UNION ALL SELECT *, 'added' FROM (FROM now EXCEPT FROM was)
    UNION ALL SELECT *, 'removed' FROM (FROM was EXCEPT FROM now)
)
SELECT death_month,
       count(*) FILTER (tag = 'before') AS n_before, count(*) FILTER (tag = 'after') AS n_after,
       count(*) FILTER (tag = 'added') AS n_added, count(*) FILTER (tag = 'removed') AS n_removed
FROM tagged GROUP BY death_month
"""
