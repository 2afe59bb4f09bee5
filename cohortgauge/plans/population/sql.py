"""DuckDB reference queries for the population results."""

from cohortgauge.plans.linkage.sql import COHORT_WITH_LINKAGE
from cohortgauge.plans.sql import (
    COUNTRY,
    IS_MEMBER,
    IS_RESIDENT,
    RECORDS_CTE,
    age_band,
    iso_date,
    percent_label,
    pooled,
    whole_years,
)

_MIDYEARS = """
midyears AS (SELECT y::INT AS year, make_date(y, 6, 30) AS midyear FROM range(2011, 2022) t(y))"""

_LIVES = f"""{_MIDYEARS},
lives AS (
    SELECT sex_census AS sex, {COUNTRY} AS country, region_code_census,
           {iso_date("dob_census")} AS dob, {iso_date("dod_deaths")} AS dod
    FROM (SELECT DISTINCT * FROM census_linked WHERE {IS_MEMBER})
),
living AS (
    SELECT *, {whole_years("dob", "midyear")} AS age
    FROM lives JOIN midyears ON coalesce(dod, DATE '9999-12-31') > midyear WHERE year <= 2020
)"""

_CELLS_AND_ESTIMATES = f"""{_LIVES},
cells AS (
    SELECT year, country, sex, if(age > 90, 90, age) AS age, count(*) AS n FROM living GROUP BY ALL
),
estimates AS (
    SELECT year, country, sex, age, max(population) AS estimate FROM pop_estimates
    WHERE year BETWEEN 2011 AND 2020 AND COLUMNS(*) IS NOT NULL GROUP BY ALL
)"""

MIDYEAR_POPULATION = f"""
WITH {_MIDYEARS}
SELECT {whole_years("dob", "midyear")} AS age, sex, country, count(*) AS n, year
FROM ({COHORT_WITH_LINKAGE}) JOIN midyears ON coalesce(dod, DATE '9999-12-31') > midyear
GROUP BY ALL
"""

MIDYEAR_CONTROL_TOTALS = f"""
WITH {_MIDYEARS},
people AS (
    SELECT census_person_id, coalesce({iso_date("dod_deaths")}, DATE '9999-12-31') AS dod,
           (SELECT greatest(count(*), 1) FROM linkage_info l
            WHERE l.census_person_id = c.census_person_id) AS joined_rows
    FROM census_linked c WHERE {IS_MEMBER}
)
SELECT year, coalesce(sum(joined_rows), 0)::BIGINT AS n, count(dod) AS n_rows,
       count(DISTINCT census_person_id) AS n_persons
FROM midyears LEFT JOIN people ON dod > midyear GROUP BY year
"""

POPULATION_BENCHMARK_CELLS = f"""
SELECT c.*, population FROM (
    SELECT sex, year, country, if(age > 90, 90, age) AS age, sum(n)::BIGINT AS census
    FROM ({MIDYEAR_POPULATION}) WHERE year <= 2020 GROUP BY ALL
) c
LEFT JOIN pop_estimates e ON c.year = e.year AND c.country IS NOT DISTINCT FROM e.country
    AND c.sex IS NOT DISTINCT FROM e.sex AND c.age IS NOT DISTINCT FROM e.age
"""

BENCHMARK_JOIN_CHECKS = f"""
SELECT year, country, count(DISTINCT (sex, age)) AS n_cells, count(*) AS n_joined,
       count(*) FILTER (population IS NULL) AS n_no_population,
       n_joined = n_cells AS rows_kept, n_no_population = 0 AS complete
FROM ({POPULATION_BENCHMARK_CELLS}) GROUP BY year, country
"""


def _build_coverage_query(condition: str) -> str:
    return f"""
    SELECT *, 100 * census / nullif(population, 0) AS coverage FROM (
        SELECT year, {pooled("band")} AS age_grp,
               CASE WHEN grouping(code) = 1 THEN 'All' WHEN code = 1 THEN 'Male'
                    WHEN code <> 1 THEN 'Female' END AS sex,
               code AS sex_code, sum(census)::BIGINT AS census,
               if(bool_and(population IS NOT NULL), sum(population), NULL)::BIGINT AS population
        FROM (
            SELECT year, {age_band("age")} AS band, sex AS code, census, population
            FROM ({POPULATION_BENCHMARK_CELLS}) WHERE {condition}
        )
        GROUP BY year, CUBE (band, code)
    )
    """


POPULATION_COVERAGE = _build_coverage_query("country = 'England'")

POPULATION_COVERAGE_MATCHED_CELLS = _build_coverage_query(
    "country = 'England' AND population IS NOT NULL"
)

POPULATION_CHART_SERIES = f"""
WITH c AS ({POPULATION_COVERAGE}),
points AS (
    SELECT 'year' AS chart, year::VARCHAR AS x, 'All' AS series, * FROM c
    WHERE age_grp = 'All' AND sex = 'All'
    UNION ALL
    SELECT 'year_age', year::VARCHAR, age_grp, * FROM c WHERE sex = 'All' AND age_grp <> '0-9'
    UNION ALL
    SELECT 'age_2011', age_grp, 'All', * FROM c WHERE year = 2011 AND sex = 'All'
    UNION ALL
    SELECT 'age_sex_2011', age_grp, sex, * FROM c WHERE year = 2011 AND sex IS DISTINCT FROM 'All'
)
SELECT chart, x, series, coverage AS pct, {percent_label("census", "population")} AS label
FROM points
"""

POPULATION_COVERAGE_FULL_BENCHMARK = f"""
WITH {_CELLS_AND_ESTIMATES}
SELECT year, country, coalesce(sum(n) FILTER (estimate IS NOT NULL), 0)::BIGINT AS census,
       coalesce(sum(n) FILTER (estimate IS NULL), 0)::BIGINT AS unplaced,
       coalesce(sum(estimate), 0)::BIGINT AS population,
       100 * census / nullif(population, 0) AS coverage
FROM cells FULL JOIN estimates USING (year, country, sex, age) GROUP BY year, country
"""

DUAL_SYSTEM_POPULATION = f"""
WITH {RECORDS_CTE},
listed AS (
    SELECT final_nhs_number AS id, max({iso_date("dob_census")}) AS birth FROM census_linked
    WHERE {IS_RESIDENT} AND final_nhs_number IS NOT NULL GROUP BY id
),
treated AS (
    SELECT newnhsno_hes AS id, max(birth) AS birth FROM records
    WHERE year = 2011 AND newnhsno_hes IS NOT NULL GROUP BY id
)
SELECT (year(coalesce(l.birth, t.birth)) // 10 * 10)::INT AS birth_decade,
       count(l.id) AS n_census, count(t.id) AS n_hospital, count(*) FILTER (l.id = t.id) AS n_both,
       (n_census + 1) * (n_hospital + 1) / (n_both + 1) - 1 AS estimate,
       n_census / estimate AS coverage
FROM listed l FULL JOIN treated t ON l.id = t.id
WHERE coalesce(l.birth, t.birth) BETWEEN DATE '1900-01-01' AND DATE '2011-03-27'
GROUP BY birth_decade
"""

PERSON_YEARS_MORTALITY = f"""
WITH {_LIVES},
lives_by_band AS (
    SELECT *, unnest(range(0, 100, 10)) AS lowest_age FROM lives WHERE dob <= DATE '2011-03-27'
),
pieces AS (
    SELECT year::INT AS year, sex, {age_band("lowest_age")} AS age_grp, dod,
           greatest(DATE '2011-03-27', make_date(year, 1, 1), dob + (365 * lowest_age)::INT)
               AS first_day,
           least(DATE '2021-12-30', make_date(year, 12, 31), dod,
                 if(lowest_age < 90, dob + (365 * (lowest_age + 10) - 1)::INT, NULL)) AS last_day
    FROM (SELECT *, unnest(range(2011, 2022)) AS year FROM lives_by_band)
)
SELECT year, sex, age_grp, sum(last_day - first_day + 1)::BIGINT AS person_days,
       count(*) FILTER (dod = last_day) AS deaths, 100000 * 365 * deaths / person_days AS rate
FROM pieces WHERE first_day <= last_day GROUP BY year, sex, age_grp
"""

COHORT_LIFE_TABLE = f"""
WITH bands AS (
    SELECT sex, age_grp, sum(person_days) / 365 AS person_years, sum(deaths)::BIGINT AS deaths,
           sum(deaths) / person_years AS hazard, left(age_grp, 1)::INT AS band
    FROM ({PERSON_YEARS_MORTALITY}) GROUP BY sex, age_grp
),
ahead AS (
    SELECT b.*,
           exp(-10 * (sum(later.hazard) OVER (PARTITION BY b.sex, b.band ORDER BY later.band)
                      - later.hazard)) AS reaches,
           CASE WHEN later.band = 9 THEN 1 / nullif(later.hazard, 0) WHEN later.hazard = 0 THEN 10
                ELSE (1 - exp(-10 * later.hazard)) / later.hazard END AS years
    FROM bands b JOIN bands later ON b.sex IS NOT DISTINCT FROM later.sex AND later.band >= b.band
)
SELECT sex, age_grp, person_years, deaths, hazard,
       if(count(years) = 10 - band, sum(reaches * years), NULL) AS life_expectancy
FROM ahead GROUP BY sex, age_grp, person_years, deaths, hazard, band
"""

# Input cells for fitting the mortality model.
RISK_CELLS = f"""
WITH {_LIVES}
SELECT year, {age_band("age")} AS age_grp, sex, region_code_census AS region, count(*) AS at_risk,
       count(*) FILTER (dod <= make_date(year + 1, 6, 30)) AS deaths
FROM living WHERE dob <= midyear GROUP BY ALL
"""

STANDARDISED_MORTALITY = f"""
WITH bands AS (
    SELECT year, region, age_grp, sum(at_risk) AS n, sum(deaths) AS died
    FROM ({RISK_CELLS}) GROUP BY ALL
),
weights AS (
    SELECT {age_band("age")} AS age_grp, sum(population) AS weight FROM pop_estimates
    WHERE year = 2011 AND population > 0 GROUP BY ALL
)
SELECT year, region AS region_code_census, sum(n)::BIGINT AS at_risk, sum(died)::BIGINT AS deaths,
       100000 * sum(weight * died / n) / sum(weight) AS std_rate
FROM bands LEFT JOIN weights USING (age_grp) GROUP BY year, region
"""

# Input cells and targets for raking.
RAKING_CELLS = f"""
WITH {_CELLS_AND_ESTIMATES}
SELECT * FROM cells JOIN estimates USING (year, country, sex, age) WHERE estimate > 0
"""

ELIGIBLE_CONTROLS = f"""
WITH people AS (
    SELECT census_person_id AS id, year(min({iso_date("dob_census")})) AS born,
           min(sex_census) AS sex, min(region_code_census) AS region,
           min({iso_date("dod_deaths")}) AS died
    FROM census_linked WHERE {IS_MEMBER} AND census_person_id IS NOT NULL GROUP BY id
)
SELECT cases.id AS case_id, cases.died AS index_date,
       coalesce(list(peers.id) FILTER (peers.id IS NOT NULL), []) AS candidates
FROM people cases LEFT JOIN people peers
    ON cases.born = peers.born AND cases.sex = peers.sex AND cases.region = peers.region
    AND coalesce(peers.died, DATE '9999-12-31') > cases.died
WHERE cases.died BETWEEN DATE '2011-03-27' AND DATE '2021-12-30' GROUP BY ALL
"""

# Observed member-years for England, before the probability of emigration is estimated.
TRACED_MEMBER_YEARS = f"""
WITH {_MIDYEARS},
contacts AS (
    SELECT newnhsno_hes AS final_nhs_number, max(file_year) AS file_year
    FROM (FROM hes_apc UNION ALL BY NAME FROM hes_op UNION ALL BY NAME FROM hes_ae) GROUP BY ALL
),
people AS (
    SELECT census_person_id, max(file_year) AS last_seen, min({iso_date("dod_deaths")}) AS dod
    FROM census_linked LEFT JOIN contacts USING (final_nhs_number)
    WHERE {IS_MEMBER} AND {COUNTRY} = 'England' AND census_person_id IS NOT NULL GROUP BY ALL
)
SELECT census_person_id, year, last_seen,
       (SELECT bool_or(coalesce({iso_date("left_on")} <= midyear, false)) FROM emigration_tracing t
        WHERE t.census_person_id = people.census_person_id) AS known_left
FROM people JOIN midyears ON coalesce(dod, DATE '9999-12-31') > midyear WHERE year <= 2020
"""
