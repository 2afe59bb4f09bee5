"""DuckDB SQL reference queries for the selection and linkage results."""

from cohortgauge.plans.sql import (
    COUNTRY,
    IS_MEMBER,
    IS_RESIDENT,
    RECORDS_CTE,
    age_band,
    iso_date,
)

_CENSUS_COLUMNS = (
    """census_person_id present_in_census present_in_cenmortlink uresindpuk11_census
    cen_pr_flag region_code_census dob_census age_census sex_census dod_deaths dodyr_deaths
    nhsno_deaths final_nhs_number newnhsno_hes hes_nhsno""".split()
)

# These CTEs must follow WITH RECURSIVE.
CLUSTERS = """
mentions AS (
    SELECT *, unnest(identifiers) AS identifier FROM (
        SELECT *, [id FOR id IN [nhsno_deaths, final_nhs_number, newnhsno_hes, hes_nhsno]
                   IF id <> ''] AS identifiers
        FROM census_linked
    )
),
ties AS (SELECT DISTINCT identifier AS one, unnest(identifiers) AS other FROM mentions),
reachable(identifier, reached) AS (
    SELECT one, other FROM ties
    UNION
    SELECT identifier, other FROM reachable JOIN ties ON reached = one
),
clusters AS (
    SELECT identifier, min(reached) AS cluster_id, count(*) AS cluster_size
    FROM reachable GROUP BY identifier
)"""

SAMPLE_FLOW = f"""
SELECT {COUNTRY} AS country, count(*) AS n_census,
       count(*) FILTER (present_in_cenmortlink = 1) AS n_real_resp,
       count(*) FILTER {IS_RESIDENT} AS n_real_resp_ur, count(*) FILTER {IS_MEMBER} AS n_linked
FROM census_linked WHERE present_in_census = 1 GROUP BY country
"""

INCLUSION_RULE_PATTERNS = f"""
SELECT *, n / sum(n) OVER (PARTITION BY country) AS share FROM (
    SELECT {COUNTRY} AS country, (present_in_census = 1) IS TRUE AS in_census,
           (present_in_cenmortlink = 1) IS TRUE AS respondent,
           (uresindpuk11_census = 1) IS TRUE AS usual_resident,
           (cen_pr_flag = 1) IS TRUE AS linked, count(*) AS n
    FROM census_linked GROUP BY ALL
)
"""

CENSUS_COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS n_null,
           coalesce(sum(n) FILTER (trim(v, ' ') = ''), 0)::BIGINT AS n_blank,
           count(v) AS n_distinct, count(v) FILTER (n > 1) AS n_repeated,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {column}::VARCHAR AS v, count(*) AS n FROM census_linked GROUP BY v)
    """ for column in _CENSUS_COLUMNS)

LINKAGE_BIAS_PROFILE = f"""
WITH levels AS (
    SELECT unnest(['sex', 'region', 'age_grp']) AS factor,
           unnest([sex_census::VARCHAR, region_code_census, {age_band("age_census")}]) AS level,
           (cen_pr_flag = 1) IS TRUE AS linked
    FROM census_linked WHERE {IS_RESIDENT}
),
counts AS (
    SELECT factor, level, count(*) FILTER (linked) AS n_linked,
           count(*) FILTER (NOT linked) AS n_unlinked, avg(linked::INT) AS link_rate
    FROM levels GROUP BY factor, level
),
shares AS (
    SELECT *, n_linked / nullif(sum(n_linked) OVER (PARTITION BY factor), 0) AS a,
           n_unlinked / nullif(sum(n_unlinked) OVER (PARTITION BY factor), 0) AS b
    FROM counts
)
SELECT * EXCLUDE (a, b), (a - b) / nullif(sqrt((a * (1 - a) + b * (1 - b)) / 2), 0) AS std_diff
FROM shares
"""

COHORT_WITH_LINKAGE = f"""
SELECT census_person_id, age_census AS age, sex_census AS sex, {iso_date("dob_census")} AS dob,
       {iso_date("dod_deaths")} AS dod, dodyr_deaths AS dodyr, {COUNTRY} AS country,
       region_code_census, final_nhs_number, key_seq, priority, matching_method, prob_score
FROM census_linked LEFT JOIN linkage_info USING (census_person_id) WHERE {IS_MEMBER}
"""

LINKAGE_BY_PRIORITY = f"""
SELECT priority, count(*) AS n FROM ({COHORT_WITH_LINKAGE}) WHERE country = 'England' GROUP BY ALL
"""

LINKAGE_BY_MATCHKEY = f"""
SELECT key_seq, count(*) AS n FROM ({COHORT_WITH_LINKAGE}) WHERE country = 'England' GROUP BY ALL
"""

BEST_LINK_PER_PERSON = """
SELECT *, count(*) OVER (PARTITION BY census_person_id) AS n_links FROM (
    SELECT DISTINCT census_person_id, key_seq, priority, matching_method,
           if(isnan(prob_score), NULL, prob_score) AS prob_score
    FROM linkage_info WHERE census_person_id IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY census_person_id
    ORDER BY priority NULLS LAST, prob_score DESC NULLS LAST, key_seq NULLS LAST,
             matching_method NULLS LAST
)
"""

LINK_SCORE_THRESHOLDS = f"""
WITH scores AS (
    SELECT max(prob_score) AS threshold FROM linkage_info
    WHERE prob_score BETWEEN 0 AND 1
      AND census_person_id IN (SELECT census_person_id FROM census_linked WHERE {IS_MEMBER})
    GROUP BY census_person_id
)
SELECT threshold, count(*) AS persons,
       sum(count(*)) OVER (ORDER BY threshold DESC)::BIGINT AS persons_kept,
       persons_kept / (SELECT count(*) FROM scores) AS share_kept
FROM scores GROUP BY threshold
"""

BIRTH_DATE_AGREEMENT_BY_MATCHKEY = f"""
WITH {RECORDS_CTE},
births AS (SELECT DISTINCT newnhsno_hes, birth FROM records WHERE birth <> DATE '1799-12-31'),
claims AS (
    SELECT DISTINCT census_person_id, final_nhs_number, nullif(dob, DATE '1799-12-31') AS dob,
           key_seq
    FROM ({COHORT_WITH_LINKAGE})
),
judged AS (
    SELECT key_seq,
           dob IS NOT NULL AND EXISTS (FROM births WHERE newnhsno_hes = final_nhs_number) AS known,
           EXISTS (FROM births WHERE newnhsno_hes = final_nhs_number AND birth = dob) AS agrees
    FROM claims
)
SELECT key_seq, count(*) AS links, count(*) FILTER (known) AS comparable,
       count(*) FILTER (known AND NOT agrees) AS disagreeing,
       disagreeing / nullif(comparable, 0) AS disagreement_rate
FROM judged GROUP BY key_seq
"""

IDENTIFIER_CLUSTERS = f"WITH RECURSIVE {CLUSTERS} SELECT * FROM clusters"

DUPLICATE_CENSUS_PEOPLE = f"""
SELECT *, min(census_person_id) OVER person AS kept_person_id, count(*) OVER person AS n_numbers
FROM (
    SELECT DISTINCT census_person_id, final_nhs_number, {iso_date("dob_census")} AS birth_date,
           sex_census AS sex
    FROM census_linked WHERE trim(final_nhs_number, ' ') <> ''
)
WHERE COLUMNS(*) IS NOT NULL
WINDOW person AS (PARTITION BY final_nhs_number, birth_date, sex)
QUALIFY n_numbers > 1
"""

_TEXT_JOINS = [
    (
        "deaths_postcode",
        "replace(pcdr, ' ', '') FROM death_records",
        "replace(pcd, ' ', '') FROM postcode_lookup",
    ),
    ("deaths_census", "nhsno FROM death_records", "nhsno_deaths FROM census_linked"),
    (
        "hospital_census",
        """newnhsno_hes
        FROM (FROM hes_apc UNION ALL BY NAME FROM hes_op UNION ALL BY NAME FROM hes_ae)""",
        "final_nhs_number FROM census_linked",
    ),
]
_PERSON_JOIN = (
    "census_linkage",
    "census_person_id FROM census_linked",
    "census_person_id FROM linkage_info",
)
_CLEAN_KEY = r"nullif(upper(regexp_replace(k, '[\s\pZ]', '', 'g')), '')"

KEY_CLEANING_GAIN = "UNION ALL".join(f"""(
    WITH l AS (SELECT k, {_CLEAN_KEY} AS clean FROM (SELECT {left}) t(k)),
    r AS (SELECT DISTINCT k, {_CLEAN_KEY} AS clean FROM (SELECT {right}) t(k))
    SELECT '{name}' AS join_name, count(*) AS n_left, count(*) FILTER (matched) AS n_matched,
           count(*) FILTER (NOT matched AND spellings > 0) AS n_gained,
           count(*) FILTER (NOT matched AND spellings > 1) AS n_ambiguous
    FROM (
        SELECT EXISTS (FROM r WHERE r.k = l.k) AS matched,
               (SELECT count(*) FROM r WHERE r.clean = l.clean) AS spellings
        FROM l
    ))""" for name, left, right in _TEXT_JOINS)

JOIN_CARDINALITY_AUDIT = "UNION ALL".join(f"""
    SELECT '{name}' AS join_name, count(*) AS n_left, count(*) FILTER (k IS NULL) AS n_null_key,
           count(*) FILTER (matches = 0) AS n_unmatched,
           count(*) FILTER (matches > 1) AS n_multiplied,
           coalesce(sum(greatest(matches, 1)), 0)::BIGINT AS n_joined,
           coalesce(max(matches), 0) AS max_matches, n_joined = n_left AS rows_kept
    FROM (
        SELECT k, (SELECT count(*) FROM (SELECT {right}) r(k) WHERE r.k = l.k) AS matches
        FROM (SELECT {left}) l(k)
    )
    """ for name, left, right in [*_TEXT_JOINS, _PERSON_JOIN])

# Aggregated input cells for the linkage propensity model.
RESIDENTS_BY_TRAITS = f"""
SELECT sex_census AS sex, region_code_census AS region, {age_band("age_census")} AS age_grp,
       count(*) AS n, count(*) FILTER (cen_pr_flag = 1) AS n_linked
FROM census_linked WHERE {IS_RESIDENT} GROUP BY ALL
"""
