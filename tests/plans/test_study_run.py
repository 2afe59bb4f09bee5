"""The full study run: its outputs, and resuming after an interruption."""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest

from cohortgauge.operators.frames import create_literal_df
from cohortgauge.plans.report.jobs import full_study_run
from cohortgauge.plans.sql import substitute_study_period
from cohortgauge.sources.csv import read_csv
from cohortgauge.sources.inputs import get_input_paths
from cohortgauge.sources.resumable import ResumableOutputs
from cohortgauge.sources.schemas import MissingInputError
from cohortgauge.sources.workspace import Workspace
from cohortgauge.study import DateRange
from tests.comparison import (
    SQL_STATEMENTS,
    assert_same_rows,
    get_file_mtimes,
    to_sorted_rows,
    run_sql,
)
from tests.failures import Stopped, stop_at_marker
from tests.made_up import ENGLISH_POSTCODE, to_arrow_table, death, make_census_row

TABLES = {
    "mortality_extract": "deaths_2011_2022_t1",
    "activity_extract": "hospital_extract_t1",
}


def get_written_outputs(caplog) -> set[str]:
    return {
        record.args[1]
        for record in caplog.records
        if record.getMessage().startswith("wrote")
    }


def test_resumed_run_recomputes_only_incomplete_outputs(
    spark, awkward_tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "cohortgauge")
    options = {"output": str(tmp_path), "suffix": "t1"}
    with stop_at_marker("death_coverage_summary"), pytest.raises(Stopped):
        full_study_run(spark, awkward_tables, **options)
    extract_mtimes = get_file_mtimes(tmp_path / "tables")
    # Delete a part file from a completed output, and drop the tables to simulate a new session.
    next((tmp_path / "csv" / "sample_flow").glob("part-*")).unlink()
    for table in TABLES.values():
        spark.sql(f"DROP TABLE {table}")

    caplog.clear()
    manifest = to_sorted_rows(full_study_run(spark, awkward_tables, **options))
    assert get_written_outputs(caplog) == {
        "death_coverage_summary",
        "death_coverage_by_month",
        "sample_flow",
    }
    assert get_file_mtimes(tmp_path / "tables") == extract_mtimes
    assert (
        "placed by their postcode" in caplog.text
        and "without a population" in caplog.text
    )

    assert len(manifest) == 13
    for name, output_type, n_rows in manifest:
        expected = run_sql(SQL_STATEMENTS[name], awkward_tables)
        if output_type == "table":
            saved_df = spark.table(TABLES[name]).select(*expected.column_names)
        else:
            schema = spark.createDataFrame(expected).schema
            saved_df = read_csv(spark, str(tmp_path / "csv" / name), schema)
        assert n_rows == len(expected)
        assert_same_rows(saved_df, expected)


@pytest.mark.parametrize("in_place", [False, True])
def test_changed_inputs_invalidate_all_outputs(
    spark, deliver, tmp_path, caplog, in_place
):
    source = deliver(census_linked=[make_census_row()])
    full_study_run(spark, source, output=str(tmp_path))
    if in_place:
        census_file = f"{source}/census_linked.parquet/part-000.parquet"
        pq.write_table(to_arrow_table("census_linked", []), census_file)
    else:
        source = deliver()
    caplog.set_level(logging.INFO, "cohortgauge")
    manifest = to_sorted_rows(full_study_run(spark, source, output=str(tmp_path)))
    assert len(get_written_outputs(caplog)) == 13
    nonzero_row_counts = {name: n_rows for name, _, n_rows in manifest if n_rows}
    assert nonzero_row_counts == {"coding_missingness": 22, "death_coverage_summary": 1}


def test_missing_column_fails_run_before_any_write(spark, deliver, tmp_path):
    create_literal_df(spark, [], "file_year int, operstat int").createOrReplaceTempView(
        "old_coding"
    )
    source = get_input_paths(deliver()) | {"hes_op_extra": "old_coding"}
    with pytest.raises(
        MissingInputError, match="hes_op_extra lacks required columns: diag_4_01"
    ):
        full_study_run(spark, source, output=str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_changed_date_options_recompute_only_dependent_outputs(
    spark, deliver, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "cohortgauge")
    estimate = {
        "year": 2022,
        "country": "England",
        "sex": 1,
        "age": 72,
        "population": 4,
    }
    source = deliver(
        census_linked=[make_census_row(nhsno_deaths="P2")],
        death_records=[death(1), death(2, dod="20230101", dodyr=2023, dodmt=1)],
        postcode_lookup=[ENGLISH_POSTCODE],
        pop_estimates=[estimate],
    )

    def run_and_get_written_outputs(**date_options) -> set[str]:
        caplog.clear()
        assert (
            full_study_run(spark, source, output=str(tmp_path), **date_options).count()
            == 13
        )
        return get_written_outputs(caplog)

    run_and_get_written_outputs()
    period = DateRange(date(2012, 1, 1), date(2023, 1, 1))
    years = range(2011, 2023)
    affected_reports = {
        f"death_coverage_{name}" for name in ("cells", "summary", "by_month")
    }
    affected_reports.add("midyear_population")
    assert run_and_get_written_outputs(period=period, years=years) == {
        "mortality_extract",
        *affected_reports,
    }
    assert spark.table("deaths_2011_2023_20230116").count() == 2
    for name in affected_reports:
        expected = run_sql(
            substitute_study_period(SQL_STATEMENTS[name], *period, years), source
        )
        schema = spark.createDataFrame(expected).schema
        assert_same_rows(
            read_csv(spark, str(tmp_path / "csv" / name), schema), expected
        )

    assert run_and_get_written_outputs(
        period=period, years=years, benchmark_years=[2022]
    ) == {"population_coverage"}
    report_df = spark.read.csv(
        str(tmp_path / "csv" / "population_coverage"), header=True
    )
    assert set(to_sorted_rows(report_df.select("year", "coverage"))) == {
        ("2022", "25.0")
    }


def test_resume_rewrites_table_with_externally_replaced_partition(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    original_df, external_df = (
        spark.sql(f"SELECT {n} AS visits, 2020 AS year") for n in (1, 2)
    )
    outputs = ResumableOutputs(workspace, "first", resume=True)
    outputs.table("visits", original_df, "mixed_years", ["year"])
    workspace.replace_partitions(external_df, "mixed_years", ["year"], [(2020,)])
    assert to_sorted_rows(
        outputs.table("visits", original_df, "mixed_years", ["year"])
    ) == [(1, 2020)]
