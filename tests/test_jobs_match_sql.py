"""Compare every job that has an exact result with an independent reference SQL query."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cohortgauge.catalogue import JOBS
from tests.comparison import (
    SQL_STATEMENTS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)
from tests.failures import simulate_executor_loss
from tests.settings import changed_settings, planned_as_if_large

# Streaming jobs have their own tests, which ingest the edge-case tables file by file.
BATCH_JOBS = [name for name in SQL_STATEMENTS if not name.startswith("stream_")]
FIXED_ROW_COUNTS = {
    "death_coverage_summary": 1,
    "death_coverage_by_area": 1,
    "death_coverage_rolling": 129,
    "hospital_delivery_quality": 31,
    "coding_missingness": 22,
    "coding_validity": 2,
    "coding_quality_report": 28,
    "study_extracts": 2,
    "extended_follow_up": 12,
    "saved_extract_hand_over": 0,
    "extract_snapshot_changes": 0,
    "census_column_profile": 15,
    "join_cardinality_audit": 4,
    "midyear_control_totals": 11,
}


def get_selected_jobs(request: pytest.FixtureRequest) -> Iterable[str]:
    """Return the job names of the selected tests that use the requested fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return [test.callspec.params["name"] for test in tests]


def run_jobs_concurrently(
    spark, source: str, job_names: Iterable[str]
) -> dict[str, Future]:
    """Return a future of each job's rows and physical plan.

    Jobs run concurrently because running small jobs serially would leave most cores idle.
    """

    def run_job(name: str):
        result_df = JOBS[name](spark, source)
        return result_df.toArrow(), get_physical_plan(result_df)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def study_results(request, spark, study_tables):
    return run_jobs_concurrently(spark, study_tables, get_selected_jobs(request))


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_tables):
    non_utc_conf = {"spark.sql.session.timeZone": "Pacific/Auckland"}
    with planned_as_if_large(spark), changed_settings(spark, non_utc_conf):
        return run_jobs_concurrently(spark, awkward_tables, get_selected_jobs(request))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_study_tables(study_results, study_tables, name):
    rows, _ = study_results[name].result()
    assert len(rows) > 0
    assert_same_rows(rows, run_sql(SQL_STATEMENTS[name], study_tables))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_on_edge_cases_with_large_table_plan(
    awkward_results, awkward_tables, name
):
    rows, plan = awkward_results[name].result()
    assert len(rows) > 0
    assert_same_rows(rows, run_sql(SQL_STATEMENTS[name], awkward_tables))
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan


@pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
def test_reports_have_fixed_row_counts_on_empty_input(spark, deliver, name):
    empty_source = deliver()
    expected = run_sql(SQL_STATEMENTS[name], empty_source)
    assert len(expected) == FIXED_ROW_COUNTS[name]
    assert_same_rows(JOBS[name](spark, empty_source), expected)


@pytest.mark.parametrize(
    "name", ["identifier_clusters", "link_score_thresholds", "activity_after_death"]
)
def test_truncated_lineage_and_salts_survive_executor_loss(
    spark, awkward_tables, as_if_large, name
):
    result_df = JOBS[name](spark, awkward_tables)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, run_sql(SQL_STATEMENTS[name], awkward_tables))


def test_only_estimates_samples_and_full_run_lack_reference_sql():
    assert JOBS.keys() - SQL_STATEMENTS.keys() == {
        "approx_patient_coverage",
        "approx_patient_retention",
        "approx_record_age_quantiles",
        "death_coverage_model",
        "emigration_adjusted_coverage",
        "emigration_from_silence",
        "full_study_run",
        "link_score_mixture",
        "linkage_propensity_weights",
        "linkage_review_sample",
        "linked_patient_sample",
        "matched_death_controls",
        "missing_diagnosis_model",
        "mortality_hazard_after_admission",
        "mortality_rate_model",
        "patient_ages_preview",
        "pseudonymised_cohort_release",
        "raking_weights",
        "unidentified_death_linkage",
    }
