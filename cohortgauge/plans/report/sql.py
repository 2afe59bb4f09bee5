"""DuckDB reference queries for the results that span all subject areas."""

from cohortgauge.plans.coding.sql import HOSPITAL_RECORDS_HARMONISED
from cohortgauge.plans.deaths.sql import (
    DEATH_CHART_SERIES,
    DEATH_COVERAGE_CELLS,
    LOOKUP_LINKAGE_RATE,
    MORTALITY_EXTRACT,
)
from cohortgauge.plans.hospital.sql import ACTIVITY_EXTRACT, PATIENT_YEAR_AGES
from cohortgauge.plans.population.sql import (
    MIDYEAR_POPULATION,
    POPULATION_BENCHMARK_CELLS,
    POPULATION_CHART_SERIES,
)
from cohortgauge.plans.sql import (
    COVERED_PATIENTS_CTE,
    IS_MEMBER,
    IS_RESIDENT,
    RECORDS_CTE,
    compact_date,
    iso_date,
    substitute_study_period,
)

_FOLLOW_UP_OVERVIEW = f"""
WITH rates AS ({LOOKUP_LINKAGE_RATE}),
death_cells AS ({DEATH_COVERAGE_CELLS}),
counts AS ({MIDYEAR_POPULATION}),
asked AS (SELECT y::INT AS year FROM range(2011, 2022) t(y))
SELECT year,
       (SELECT coalesce(sum(n), 0) FROM asked a LEFT JOIN counts USING (year)
        WHERE a.year = y.year GROUP BY a.year)::BIGINT AS alive,
       (SELECT linkage_rate FROM rates WHERE dodyr IS NOT DISTINCT FROM year) AS linkage_rate,
       coalesce(n_deaths, 0)::BIGINT AS deaths, coalesce(n_covered, 0)::BIGINT AS deaths_in_census,
       coalesce(n_covered, 0) / n_deaths AS coverage
FROM (FROM asked UNION SELECT dodyr FROM rates) y
LEFT JOIN (
    SELECT dodyr, sum(deaths) AS n_deaths, sum(deaths_in_census) AS n_covered
    FROM death_cells GROUP BY dodyr
) totals ON totals.dodyr IS NOT DISTINCT FROM year
"""

EXTENDED_FOLLOW_UP = substitute_study_period(
    _FOLLOW_UP_OVERVIEW, "2011-07-01", "2022-12-31", range(2011, 2023)
)

CHART_SERIES = f"""
SELECT 'deaths' AS subject, * FROM ({DEATH_CHART_SERIES})
UNION ALL
SELECT 'population', * FROM ({POPULATION_CHART_SERIES})
"""

COVERAGE_BY_AGE_BANDS = f"""
WITH {COVERED_PATIENTS_CTE},
bands(lower_age, next_age, band) AS (
    VALUES (0, 1, 'infant'), (1, 11, 'child'), (11, 25, 'youth'), (25, 65, 'adult'),
           (65, 85, 'older'), (85, NULL, 'oldest')
),
aged(source, year, age, part, whole) AS (
    SELECT 'deaths', dodyr, ageinyrs, deaths_in_census, deaths FROM ({DEATH_COVERAGE_CELLS})
    UNION ALL
    SELECT 'population', year, age, census, population FROM ({POPULATION_BENCHMARK_CELLS})
    WHERE country = 'England'
    UNION ALL
    SELECT type, year, age, is_covered::INT, 1
    FROM ({PATIENT_YEAR_AGES}) LEFT JOIN covered_patients USING (newnhsno_hes)
    WHERE newnhsno_hes IS NOT NULL
)
SELECT source, year, band, lower_age, coalesce(sum(part), 0)::BIGINT AS covered,
       if(count(whole) = count(*), sum(whole), NULL)::BIGINT AS total,
       covered / nullif(total, 0) AS coverage
FROM aged LEFT JOIN bands ON age >= lower_age AND age < coalesce(next_age, 2 ** 31)
GROUP BY source, year, band, lower_age
"""

STUDY_EXTRACTS = f"""
SELECT 'deaths_2011_2022_20230116' AS table_name, count(*) AS n_rows FROM ({MORTALITY_EXTRACT})
UNION ALL
SELECT 'hospital_extract_20230116', count(*) FROM ({ACTIVITY_EXTRACT})
"""

SAVED_EXTRACT_HAND_OVER = f"""
WITH residents AS (FROM census_linked WHERE {IS_RESIDENT}),
saved(source, year, identifier, is_member) AS (
    SELECT 'deaths', left(dod, 4)::INT, nhsno, nhsno IN (SELECT nhsno_deaths FROM residents)
    FROM ({MORTALITY_EXTRACT})
    UNION ALL
    SELECT type, year, newnhsno_hes, newnhsno_hes IN (SELECT final_nhs_number FROM residents)
    FROM ({ACTIVITY_EXTRACT})
)
SELECT source, year, count(*) AS n_rows, count(DISTINCT identifier) AS n_identifiers,
       count(DISTINCT identifier) FILTER (is_member) AS n_members
FROM saved GROUP BY source, year
"""

# Both snapshots are filtered from the same delivery, so rows can only have been added.
EXTRACT_SNAPSHOT_CHANGES = f"""
WITH {RECORDS_CTE},
extracted(source, year, loaded) AS (
    SELECT 'deaths', left(dod, 4)::INT, epoch_us(loaded_at) FROM death_records
    WHERE year({compact_date("dod")}) BETWEEN 2011 AND 2022
    UNION ALL
    SELECT type, year, epoch_us(min(loaded_at)) FROM records
    GROUP BY type, year, newnhsno_hes, dob_hes
)
SELECT source, year, count(*) FILTER (loaded < epoch_us(TIMESTAMP '2021-01-01')) AS n_earlier,
       count(*) - n_earlier AS n_added, 0::BIGINT AS n_removed, count(*) AS n_later
FROM extracted WHERE loaded < epoch_us(TIMESTAMP '2023-01-17') GROUP BY source, year
"""

# The two release tables, with the original identifiers in place of pseudonyms.
IDENTIFIED_RELEASE_RECORDS = f"""
SELECT newnhsno_hes AS identifier, type, year, diagnosis, operstat
FROM ({HOSPITAL_RECORDS_HARMONISED})
WHERE newnhsno_hes IN (SELECT final_nhs_number FROM census_linked WHERE {IS_MEMBER})
"""

IDENTIFIED_RELEASE_MEMBERS = f"""
WITH people AS (
    SELECT final_nhs_number AS identifier, year(min({iso_date("dob_census")}))::INT AS born,
           min(sex_census) AS sex, min(region_code_census) AS region,
           year(min({iso_date("dod_deaths")}))::INT AS death_year
    FROM census_linked WHERE {IS_MEMBER} AND final_nhs_number IS NOT NULL GROUP BY identifier
),
coarser AS (
    SELECT * REPLACE (if(count(*) OVER alike < 5, NULL, region) AS region)
    FROM people WINDOW alike AS (PARTITION BY born, sex, region)
)
SELECT identifier, if(is_rare, NULL, born) AS birth_year, if(is_rare, NULL, sex) AS sex,
       if(is_rare, NULL, region) AS region, death_year, coalesce(n, 0) AS n_records
FROM (SELECT *, count(*) OVER (PARTITION BY born, sex, region) < 5 AS is_rare FROM coarser)
LEFT JOIN (SELECT identifier, count(*) AS n FROM ({IDENTIFIED_RELEASE_RECORDS}) GROUP BY identifier)
    USING (identifier)
"""
