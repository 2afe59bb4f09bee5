"""Test leave-one-out emigration probabilities against each member's held-out tracing outcome."""

import random

import numpy as np
import pandas as pd
import pytest

from cohortgauge.models.shrinkage import with_held_out_rate
from cohortgauge.operators.frames import create_literal_df
from cohortgauge.plans.population import sql
from cohortgauge.plans.population.jobs import emigration_adjusted_coverage
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.made_up import make_census_row, make_hospital_record


def test_probabilities_match_baseline_log_loss_and_reconcile_with_report(
    spark, large_study_tables, tmp_path
):
    result = emigration_adjusted_coverage(
        spark, large_study_tables, output=str(tmp_path)
    ).toArrow()
    reference = run_sql(sql.TRACED_MEMBER_YEARS, large_study_tables)
    sort_keys = ["census_person_id", "year"]
    actual, expected = (
        t.to_pandas().sort_values(sort_keys, ignore_index=True)
        for t in (result, reference)
    )
    pd.testing.assert_frame_equal(actual[reference.column_names], expected)
    assert actual.p_left.between(0, 1, inclusive="neither").all()

    traced = actual.dropna(subset="known_left").astype({"known_left": int})
    grouped_labels = traced.groupby(["year", "last_seen"], dropna=False).known_left
    baseline = (
        grouped_labels.transform("sum") - traced.known_left + 0.1
    ) / grouped_labels.transform("size")
    model_loss, baseline_loss = (
        -np.log(np.where(traced.known_left, p, 1 - p)).sum()
        for p in (traced.p_left, baseline)
    )
    assert model_loss < 1.005 * baseline_loss

    report = pd.concat(
        map(pd.read_csv, sorted(tmp_path.glob("csv/*/part-*")))
    ).set_index("year")
    benchmark = run_sql(
        sql.POPULATION_COVERAGE_FULL_BENCHMARK, large_study_tables
    ).to_pandas()
    population = benchmark[benchmark.country == "England"].set_index("year").population
    for year, living in actual.groupby("year"):
        coverage = 100 * (1 - living.p_left).sum() / population[year]
        assert living.coverage.unique().tolist() == pytest.approx([coverage])
        report_row = report.loc[
            year, ["living", "expected_leavers", "unadjusted_coverage", "coverage"]
        ]
        unadjusted_coverage = 100 * len(living) / population[year]
        assert report_row.tolist() == pytest.approx(
            [len(living), living.p_left.sum(), unadjusted_coverage, coverage]
        )


def test_handles_edge_case_rows_and_missing_estimates(spark, deliver, as_if_large):
    people = [(1, "A", None), (1, "B", "2013-06-30"), (2, None, "soon"), (3, "", None)]
    people += [(None, "A", None)]
    columns = ["census_person_id", "final_nhs_number", "dod_deaths"]
    tracing_rows = [(1, None), (1, "2012-06-30 10:00"), (2, ""), (None, "2012-01-01")]
    source = deliver(
        census_linked=[
            make_census_row(**dict(zip(columns, values))) for values in people
        ]
        * 2,
        hes_op=[
            make_hospital_record(1, "A", 2009),
            make_hospital_record(2, None, 2015),
        ],
        hes_ae=[make_hospital_record(1, "B", 2031), make_hospital_record(2, "", 2010)],
        emigration_tracing=[
            {"census_person_id": n, "left_on": day} for n, day in tracing_rows
        ]
        * 2,
    )
    result_df = emigration_adjusted_coverage(spark, source)
    assert_same_rows(
        result_df.drop("p_left", "coverage"), run_sql(sql.TRACED_MEMBER_YEARS, source)
    )
    assert result_df.where(
        "p_left <= 0 OR p_left >= 1 OR coverage IS NOT NULL"
    ).isEmpty()


def test_held_out_rate_excludes_current_row(spark, as_if_large):
    rng = random.Random(0)
    outcomes = rng.choices([None, True, False], k=60)
    rows = [
        (n, *rng.choices([None, 1, 2], k=2), outcome)
        for n, outcome in enumerate(outcomes)
    ]
    input_df = create_literal_df(
        spark, rows, "id int, wide int, narrow int, outcome boolean"
    )
    result_df = with_held_out_rate(
        input_df, "outcome", [("wide", 3), ("narrow", 5)], 0.2, "p"
    )
    for *current_row, actual_rate in to_sorted_rows(result_df):
        rate = 0.2
        for end, weight in (2, 3), (3, 5):
            labels = [
                row[3]
                for row in rows
                if row[0] != current_row[0] and list(row[1:end]) == current_row[1:end]
            ]
            rate = (labels.count(True) + weight * rate) / (
                len(labels) - labels.count(None) + weight
            )
        assert actual_rate == pytest.approx(rate)
