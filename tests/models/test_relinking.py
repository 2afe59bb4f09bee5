"""Evaluate record linkage for unidentified deaths by masking known identifiers."""

import random
from math import prod

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortgauge.models.matching import score_candidates
from cohortgauge.operators.frames import create_literal_df
from cohortgauge.plans.deaths.jobs import unidentified_death_linkage
from cohortgauge.plans.sql import ENGLISH_DEATHS_CTE
from cohortgauge.sources.inputs import get_input_paths
from tests.comparison import to_dicts, to_sorted_rows, run_sql

GROUND_TRUTH_SQL = f"""
WITH {ENGLISH_DEATHS_CTE}
SELECT death_id, is_covered, list(census_person_id) AS people
FROM english_deaths LEFT JOIN census_linked ON nhsno = nhsno_deaths
WHERE nhsno = upper(trim(nhsno)) AND nhsno <> '' GROUP BY ALL
"""
MASK_IDENTIFIER_SQL = """
SELECT * REPLACE (if(hash(death_id) % 5 = 0, NULL, nhsno) AS nhsno) FROM death_records
"""
MASK_DATE_SQL = """
WITH hidden AS (SELECT nhsno FROM death_records WHERE hash(death_id) % 5 = 0)
SELECT * REPLACE (if(nhsno_deaths IN (FROM hidden), NULL, dod_deaths) AS dod_deaths)
FROM census_linked
"""


def test_aggregated_candidate_scores_match_pairwise_reference(spark):
    rng, values = random.Random(0), [None, 0, 1, 2]
    reliability = {"day": 0.9, "age": 0.8, "area": 0.6}
    records = [(n, rng.randrange(4), *rng.choices(values, k=2)) for n in range(40)]
    candidates = [
        (n, rng.randrange(3), *rng.choices(values, k=2), n % 2 == 0) for n in range(30)
    ]

    def compute_likelihood_ratio(record: tuple, person: tuple) -> float:
        fields = zip(record[2:], person[2:], (reliability["age"], reliability["area"]))
        factors = [
            1 - r + r * (left == right) / 0.25
            for left, right, r in fields
            if left is not None
        ]
        return prod(factors) * reliability["day"] / 0.25

    expected = {}
    for record in records:
        pairs = [
            (compute_likelihood_ratio(record, person), person[-1])
            for person in candidates
            if person[1] == record[1]
        ]
        if pairs:
            aggregates = [
                sum(r for r, _ in pairs),
                sum(r for r, trait in pairs if trait),
                max(pairs)[0],
            ]
            expected[record[0]] = pytest.approx(aggregates)

    columns = "day int, age int, area int"
    frequencies = [f"0.25d AS {field}_frequency" for field in reliability]
    scores_df = score_candidates(
        create_literal_df(spark, records, f"record int, {columns}").selectExpr(
            "*", *frequencies
        ),
        create_literal_df(spark, candidates, f"person int, {columns}, trait boolean"),
        record_id="record",
        candidate_id="person",
        trait="trait",
        block="day",
        reliability=reliability,
    )
    assert {row[0]: list(row[1:4]) for row in to_sorted_rows(scores_df)} == expected


def relink_masked_deaths(
    spark, tables: str, masked_dir, **masking_queries: str
) -> list[dict]:
    """Run linkage on masked inputs and return the masked records' links joined to ground truth."""
    source = get_input_paths(tables)
    for name, query in masking_queries.items():
        source[name] = f"{masked_dir}/{name}.parquet"
        pq.write_table(run_sql(query, tables), source[name])
    unidentified_death_linkage(spark, source)
    ground_truth = {
        row["death_id"]: row for row in to_dicts(run_sql(GROUND_TRUTH_SQL, tables))
    }
    links = to_dicts(
        spark.table("unidentified_death_links").filter("fault = 'missing'")
    )
    return [
        link | ground_truth[link["death_id"]]
        for link in links
        if link["death_id"] in ground_truth
    ]


def test_estimates_resident_count_when_census_death_dates_are_missing(
    spark, large_study_tables, tmp_path
):
    links = relink_masked_deaths(
        spark,
        large_study_tables,
        tmp_path,
        death_records=MASK_IDENTIFIER_SQL,
        census_linked=MASK_DATE_SQL,
    )
    n_residents = sum(link["is_covered"] for link in links)
    assert sum(link["p_resident"] for link in links) == pytest.approx(
        n_residents, rel=0.05
    )
    assert sum(link["accepted"] for link in links) < 0.01 * len(links)
    mean_probabilities = {
        outcome: np.mean(
            [link["p_resident"] for link in links if link["is_covered"] == outcome]
        )
        for outcome in (False, True)
    }
    assert mean_probabilities[False] < mean_probabilities[True]


def test_relinks_masked_deaths_with_high_precision_and_recall(
    spark, large_study_tables, tmp_path
):
    links = relink_masked_deaths(
        spark, large_study_tables, tmp_path, death_records=MASK_IDENTIFIER_SQL
    )
    accepted_links = [link for link in links if link["accepted"]]
    true_positives = [
        link for link in accepted_links if link["census_person_id"] in link["people"]
    ]
    n_residents = sum(link["is_covered"] for link in links)

    assert len(true_positives) / len(accepted_links) > 0.97
    assert sum(link["is_covered"] for link in true_positives) / n_residents > 0.85
    assert sum(link["p_resident"] for link in links) == pytest.approx(
        n_residents, rel=0.03
    )


def test_relinking_never_reduces_identifier_based_coverage(
    spark, awkward_tables, as_if_large
):
    baseline_sql = f"""WITH {ENGLISH_DEATHS_CTE}
        SELECT year(death_date), count(*), count(*) FILTER (is_covered AND trim(nhsno, ' ') <> '')
        FROM english_deaths GROUP BY ALL"""
    report = unidentified_death_linkage(spark, awkward_tables).toArrow()
    assert [row[:3] for row in to_sorted_rows(report)] == to_sorted_rows(
        run_sql(baseline_sql, awkward_tables)
    )
    for year_row in to_dicts(report):
        assert (
            year_row["relinked_residents"]
            <= year_row["relinked"]
            <= year_row["unidentified"]
        )
        assert year_row["coverage"] <= year_row["coverage_relinked"] <= 1
        assert year_row["coverage"] <= year_row["coverage_expected"] <= 1
