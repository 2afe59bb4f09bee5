"""DuckDB SQL equivalents of the clinical coding outputs."""

from cohortgauge.plans.sql import COVERED_PATIENTS_CTE, RECORDS_CTE, iso_date

CODING_ROWS = f"""{RECORDS_CTE},
extras AS (
    SELECT 'apc' AS type, * FROM hes_apc_extra WHERE file_year BETWEEN 2011 AND 2019
    UNION ALL BY NAME
    SELECT 'op' AS type, * FROM hes_op_extra WHERE file_year BETWEEN 2011 AND 2019
),
main_records AS (
    SELECT DISTINCT type, record_id, file_year, newnhsno_hes, procode_hes FROM records
),
coding AS (
    SELECT *, diagnosis IS NULL OR diagnosis = 'R69X' AS missing FROM (
        SELECT type, file_year AS year, record_id, diag_4_01 AS diagnosis, operstat,
               diag_4_other AS further, newnhsno_hes, procode_hes
        FROM extras LEFT JOIN main_records USING (type, record_id, file_year)
        UNION ALL
        SELECT type, year, record_id, diag_4_01_hes, operstat_hes, diag_4_other_hes, newnhsno_hes,
               procode_hes
        FROM records WHERE year >= 2020
    )
)"""

_MISSING_DIAGNOSES = """count(*) AS n, count(*) FILTER (missing) AS n_missing_diag,
    n_missing_diag / n AS missing_rate_diag"""

_CODE_SHARES = f"""{CODING_ROWS},
shares AS (
    SELECT type, year, diagnosis, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY type, year) AS share
    FROM coding WHERE NOT missing GROUP BY type, year, diagnosis
)"""

HOSPITAL_RECORDS_HARMONISED = f"""
WITH {CODING_ROWS}
SELECT DISTINCT type, record_id, year, newnhsno_hes, procode_hes,
       nullif(birth, DATE '1799-12-31') AS birth_date, activity_date,
       {iso_date("disdate_hes")} AS end_date,
       if(year >= 2020, diag_4_01_hes, diag_4_01) AS diagnosis,
       if(year >= 2020, operstat_hes, extras.operstat) AS operstat
FROM records LEFT JOIN (SELECT DISTINCT * FROM extras) extras USING (type, record_id, file_year)
"""

OBSERVED_CODING_MISSINGNESS = f"""
WITH {CODING_ROWS}
SELECT type, year, count(*) AS n, count(*) FILTER (missing) AS n_missing_diag,
       sum((operstat = 1)::INT)::BIGINT AS n_missing_op,
       n_missing_diag / n AS missing_rate_diag, n_missing_op / n AS missing_rate_op
FROM coding GROUP BY type, year
"""

CODING_MISSINGNESS = f"""
SELECT n_missing_diag, n_missing_op, coalesce(n, 0) AS n, missing_rate_diag, missing_rate_op,
       year, type
FROM (SELECT unnest(['apc', 'op']) AS type, y::INT AS year FROM range(2011, 2022) t(y))
LEFT JOIN ({OBSERVED_CODING_MISSINGNESS}) USING (type, year)
"""

CODING_VALIDITY = f"""
SELECT type,
       if(count(n_missing_diag) = 11, 1 - sum(n_missing_diag) / sum(n), NULL) AS valid_rate_diag,
       if(count(n_missing_op) = 11, 1 - sum(n_missing_op) / sum(n), NULL) AS valid_rate_proc
FROM ({CODING_MISSINGNESS}) GROUP BY type
"""

CODING_MISSINGNESS_BY_MEMBERSHIP = f"""
WITH {CODING_ROWS}, {COVERED_PATIENTS_CTE}
SELECT type, year,
       CASE WHEN newnhsno_hes IS NULL THEN 'unknown' WHEN is_covered THEN 'covered'
            ELSE 'uncovered' END AS membership,
       {_MISSING_DIAGNOSES}
FROM coding LEFT JOIN covered_patients USING (newnhsno_hes) GROUP BY type, year, membership
"""

PROVIDER_CODING_SCORES = f"""
WITH {CODING_ROWS},
overall AS (SELECT type, year, avg(missing::INT) AS p FROM coding GROUP BY type, year)
SELECT type, year, procode_hes, {_MISSING_DIAGNOSES},
       (missing_rate_diag - p) / nullif(sqrt(p * (1 - p) / n), 0) AS z_score
FROM coding JOIN overall USING (type, year) GROUP BY type, year, procode_hes, p
"""

TOP_DIAGNOSES = f"""
WITH {_CODE_SHARES}
SELECT type, year,
       row_number() OVER (PARTITION BY type, year ORDER BY n DESC, diagnosis)::INT AS rank,
       diagnosis, n, share
FROM shares QUALIFY rank <= 10
"""

DIAGNOSIS_CODE_DRIFT = f"""
WITH {_CODE_SHARES},
earlier AS (SELECT type, year + 1 AS year, diagnosis, share AS old_share FROM shares)
SELECT type, year, sum(abs(coalesce(share, 0) - coalesce(old_share, 0))) / 2 AS distance,
       count(*) FILTER (old_share IS NULL) AS new_codes,
       count(*) FILTER (share IS NULL) AS dropped_codes
FROM shares FULL JOIN earlier USING (type, year, diagnosis)
GROUP BY type, year HAVING count(share) > 0 AND count(old_share) > 0
"""

CODING_DEPTH = f"""
WITH {CODING_ROWS},
depths AS (
    SELECT year, len(list_distinct([
        trim(entry, ' ') FOR entry IN string_split(coalesce(further, ''), ',')
        IF trim(entry, ' ') NOT IN ('', 'R69X')
    ]))::INT AS depth
    FROM coding WHERE type = 'apc'
)
SELECT year, depth, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM depths GROUP BY year, depth
"""

# Baseline for the missing-diagnosis model: each provider's Laplace-smoothed historical rate.
PLAIN_PROVIDER_PREDICTIONS = f"""
WITH {CODING_ROWS},
labelled AS (SELECT DISTINCT type, year, record_id, procode_hes, missing FROM coding),
history AS (
    SELECT type, procode_hes, count(*) AS n, count(*) FILTER (missing) AS m
    FROM labelled SEMI JOIN records USING (type, record_id, year) WHERE year < 2020 GROUP BY ALL
)
SELECT l.type, record_id, missing, (coalesce(m, 0) + 1) / (coalesce(n, 0) + 2) AS p_missing
FROM labelled l
LEFT JOIN history h ON l.type = h.type AND l.procode_hes IS NOT DISTINCT FROM h.procode_hes
WHERE year >= 2020
"""

CODING_QUALITY_REPORT = """
WITH coding(type, year, diagnosis, operstat) AS (
    SELECT 'apc', file_year, diag_4_01, operstat FROM hes_apc_extra WHERE file_year < 2020
    UNION ALL SELECT 'op', file_year, diag_4_01, operstat FROM hes_op_extra WHERE file_year < 2020
    UNION ALL
    SELECT 'apc', file_year, diag_4_01_hes, operstat_hes FROM hes_apc WHERE file_year >= 2020
    UNION ALL
    SELECT 'op', file_year, diag_4_01_hes, operstat_hes FROM hes_op WHERE file_year >= 2020
),
counted AS (
    SELECT type, year, count(*) AS n, sum((diagnosis IS NULL OR diagnosis = 'R69X')::INT) AS diag,
           sum((operstat = 1)::INT) AS op
    FROM coding GROUP BY ALL
),
yearly AS (
    FROM (SELECT unnest(['apc', 'op']) AS type, range AS year FROM range(2010, 2023))
    LEFT JOIN counted USING (type, year)
),
totals AS (
    SELECT type, coalesce(year::VARCHAR, 'All') AS year, coalesce(sum(n), 0)::BIGINT AS n,
           if(count(diag) = count(*), sum(diag), NULL)::BIGINT AS n_missing_diag,
           if(count(op) = count(*), sum(op), NULL)::BIGINT AS n_missing_op
    FROM yearly GROUP BY type, ROLLUP (yearly.year)
)
SELECT *, 1 - n_missing_diag / n AS valid_rate_diag, 1 - n_missing_op / n AS valid_rate_proc
FROM totals
"""
