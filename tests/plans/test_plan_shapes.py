"""Tests for the physical plans of the core analyses when no input is small enough to broadcast."""

import re

import pytest

from cohortgauge.catalogue import JOBS
from cohortgauge.plans.coding import eras, missingness
from cohortgauge.plans.deaths import coverage as death_coverage
from cohortgauge.plans.hospital import coverage as hospital_coverage
from cohortgauge.plans.hospital.records import (
    select_patient_records,
    select_extract_columns,
)
from cohortgauge.plans.linkage import selection
from cohortgauge.sources.inputs import Inputs
from cohortgauge.study import CODING_ERAS, COHORT_YEARS
from tests.comparison import capture_executed_plans, get_physical_plan


@pytest.fixture
def inputs(spark, study_tables, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    return Inputs(spark, study_tables)


def test_cohort_flow_uses_one_scan_and_one_shuffle(inputs):
    plan = get_physical_plan(selection.compute_cohort_flow(inputs["census_linked"]))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.fixture
def plans_of_job(spark, study_tables, configure, as_if_large):
    """Return a function that captures every plan executed while building and collecting a job."""
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: capture_executed_plans(
        spark, lambda: JOBS[name](spark, study_tables).collect()
    )


@pytest.mark.parametrize(
    ("name", "table", "passes"),
    [
        ("midyear_population", "census_linked", 1),
        ("approx_record_age_quantiles", "hes_op", 1),
        ("approx_patient_coverage", "hes_op", 1),
        ("activity_after_death", "hes_op", 2),
        ("last_contact_before_death", "hes_op", 2),
    ],
)
def test_largest_table_scan_count(plans_of_job, name, table, passes):
    assert plans_of_job(name).count(f"/{table}.parquet") == passes


def test_patient_sketches_shuffle_patients_once(plans_of_job):
    plans = plans_of_job("approx_patient_coverage")
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plans)
    assert sorted(shuffle_keys) == ["newnhsno_hes", "newnhsno_hes", "type", "type"]


def test_preview_filters_to_selected_groups_before_shuffle(
    spark, study_tables, as_if_large
):
    plan = get_physical_plan(JOBS["patient_ages_preview"](spark, study_tables))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan.partition("BroadcastHashJoin")[2]


def test_large_extract_is_shuffled_once(plans_of_job):
    assert plans_of_job("activity_extract").count("Exchange") == 1


def test_coding_scans_each_table_once_with_year_filter_pushdown(inputs):
    plan = get_physical_plan(
        missingness.compute_yearly_rates(
            eras.read_codes(inputs, COHORT_YEARS, CODING_ERAS)
        )
    )
    assert plan.count("FileScan") == plan.count("PushedFilters: [In(file_year") == 4


def test_hospital_coverage_shuffles_each_side_once_and_reads_two_columns(inputs):
    records_df = select_patient_records(inputs.hospital())
    plan = get_physical_plan(
        hospital_coverage.compute_coverage_by_type(records_df, inputs["census_linked"])
    )
    assert plan.count("Exchange hashpartitioning(newnhsno_hes") == 2
    assert plan.count("Exchange") == 3
    assert plan.count("ReadSchema: struct<file_year:int,newnhsno_hes:string>") == 3


def test_hospital_coverage_by_age_adds_no_shuffle(inputs):
    extract_df = select_extract_columns(
        select_patient_records(inputs.hospital(), "dob_hes")
    )
    assert (
        get_physical_plan(
            hospital_coverage.compute_coverage_by_age(
                extract_df, inputs["census_linked"]
            )
        ).count("Exchange")
        == 3
    )


def test_harmonising_one_year_reads_only_that_year(inputs):
    plan = get_physical_plan(
        eras.harmonise_records(
            inputs.hospital(), inputs.coding()[1], only={"op": [2015]}
        )
    )
    assert plan.count("FileScan") == plan.count("EqualTo(file_year,2015)") == 2


def test_follow_up_filter_is_pushed_down_to_register_scan(inputs):
    table_names = ("death_records", "postcode_lookup", "census_linked")
    plan = get_physical_plan(
        death_coverage.cells(*(inputs[name] for name in table_names))
    )
    assert "GreaterThanOrEqual(dod,20110327), LessThanOrEqual(dod,20211230)" in plan
    assert "cause_text" not in plan
