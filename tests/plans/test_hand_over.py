"""Tests for reading extracts saved by an earlier run without a shared catalog."""

import pytest

from cohortgauge.plans.report import jobs, sql
from cohortgauge.sources.inputs import get_input_paths
from cohortgauge.sources.schemas import MissingInputError
from tests.comparison import assert_same_rows, get_file_mtimes, run_sql
from tests.failures import Stopped, stop_at_marker


def run_saved_extract_hand_over(spark, source: str, output_dir, suffix: str):
    input_paths = {"census_linked": get_input_paths(source)["census_linked"]}
    options = {"output": str(output_dir), "suffix": suffix, "save": False}
    return jobs.saved_extract_hand_over(spark, input_paths, **options)


def test_second_stage_reads_extracts_without_catalog_tables(
    spark, awkward_tables, deliver, tmp_path
):
    saved_tables = jobs.study_extracts(
        spark, awkward_tables, output=str(tmp_path), suffix="h1"
    ).collect()
    initial_mtimes = get_file_mtimes(tmp_path)
    jobs.study_extracts(spark, deliver(), output=str(tmp_path), suffix="h2")
    for table_name, _ in saved_tables:
        spark.sql(f"DROP TABLE {table_name}")

    expected = run_sql(sql.SAVED_EXTRACT_HAND_OVER, awkward_tables)
    assert_same_rows(
        run_saved_extract_hand_over(spark, awkward_tables, tmp_path, "h1"), expected
    )
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_rejects_missing_and_partially_written_extracts(
    spark, awkward_tables, tmp_path
):
    options = {"output": str(tmp_path), "suffix": "h3"}
    with pytest.raises(MissingInputError, match="no table deaths_2011_2022_h3"):
        run_saved_extract_hand_over(spark, awkward_tables, tmp_path, "h3")

    with stop_at_marker("hospital_extract"), pytest.raises(Stopped):
        jobs.study_extracts(spark, awkward_tables, **options)
    with pytest.raises(
        MissingInputError, match="hospital_extract_h3 is only half written"
    ):
        run_saved_extract_hand_over(spark, awkward_tables, tmp_path, "h3")

    next(tmp_path.glob("tables/deaths_*/*/part-*")).unlink()
    with pytest.raises(
        MissingInputError, match="deaths_2011_2022_h3 is only half written"
    ):
        run_saved_extract_hand_over(spark, awkward_tables, tmp_path, "h3")
