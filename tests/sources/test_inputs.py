"""Resolving inputs from directories, CSV files, catalog tables and per-year tables."""

from pathlib import Path

import pytest

from cohortgauge import study
from cohortgauge.operators.frames import create_literal_df
from cohortgauge.plans.coding import jobs as coding
from cohortgauge.plans.coding import sql as coding_sql
from cohortgauge.plans.hospital import jobs as hospital
from cohortgauge.sources.csv import import_csv, read_csv
from cohortgauge.sources.inputs import Inputs, get_input_paths
from cohortgauge.sources.schemas import SCHEMAS, MissingInputError, require_columns
from cohortgauge.sources.yearly import Era, scan_yearly_tables
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql

OLD_ERA = Era([2018, 2019], "{type}_{year}_old", {"code": "old_code"})
NEW_ERA = Era([2020], "{type}_{year}_new", {"code": "new_code"})


@pytest.fixture
def family(spark):
    tables = {
        "op_2018_old": ([], "old_code string"),
        "op_2019_old": ([["A"], ["A"]], "OLD_CODE string"),
        "op_2020_new": ([[1, None]], "unused int, new_code string"),
    }
    for name, rows_and_schema in tables.items():
        create_literal_df(spark, *rows_and_schema).createOrReplaceTempView(name)


def test_declared_schemas_match_input_tables(spark, study_tables):
    inputs = Inputs(spark, study_tables)
    for name, schema in SCHEMAS.items():
        assert inputs[name].dtypes == create_literal_df(spark, [], schema).dtypes


def test_require_columns_ignores_case_and_reports_all_missing_columns(spark):
    deaths_df = create_literal_df(spark, [], "NHSNO string")
    with pytest.raises(
        MissingInputError, match="deaths lacks required columns: dod, sex$"
    ):
        require_columns(deaths_df, ["nhsno", "dod", "sex"], "deaths")


def test_only_coding_jobs_require_coding_columns(spark, study_tables):
    Inputs(spark, study_tables)["hes_op"].drop("operstat_hes").createOrReplaceTempView(
        "uncoded"
    )
    inputs = Inputs(spark, get_input_paths(study_tables) | {"hes_op": "uncoded"})
    assert inputs.hospital().keys() == {"apc", "op", "ae"}
    with pytest.raises(
        MissingInputError, match="hes_op lacks required columns: operstat_hes"
    ):
        inputs.coding()


def test_missing_inputs_are_reported_by_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no location given for hes_op"):
        Inputs(spark, {})["hes_op"]
    with pytest.raises(MissingInputError, match="not found: no_such_table"):
        Inputs(spark, {"hes_op": "no_such_table"})["hes_op"]
    with pytest.raises(MissingInputError, match="hes_op not found"):
        Inputs(spark, str(tmp_path))["hes_op"]


@pytest.mark.parametrize("contents", ["sex,age\n1,40\n", "age,sex\nforty,1\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path: Path, contents):
    (tmp_path / "estimates.csv").write_text(contents)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "estimates.csv"), "age int, sex int").collect()


def test_estimate_columns_are_resolved_by_name_ignoring_unnamed_index(
    spark, tmp_path: Path
):
    path = tmp_path / "estimates.csv"
    path.write_text(
        '"","Country","year","sex","age","population"\n"1","Wales",2011,2,90,NA\n'
    )
    inputs = Inputs(spark, {"pop_estimates": str(path)})
    assert to_sorted_rows(inputs["pop_estimates"]) == [(90, 2, 2011, "Wales", None)]

    path.write_text("age,sex,year,country\n")
    with pytest.raises(MissingInputError, match="lacks required columns: population"):
        inputs["pop_estimates"]


def test_import_csv_rejects_inconsistent_headers(spark, tmp_path: Path):
    (tmp_path / "first.csv").write_text("age,sex\n60,2\n")
    (tmp_path / "second.csv").write_text("sex,age\n2,60\n")
    with pytest.raises(Exception, match="header does not conform"):
        import_csv(spark, str(tmp_path), "age int, sex int").collect()


def test_yearly_scan_standardises_column_names_and_adds_provenance(spark, family):
    assert to_sorted_rows(scan_yearly_tables(spark, ["op"], [OLD_ERA, NEW_ERA])) == [
        ("op_2019_old", "op", 2019, "A"),
        ("op_2019_old", "op", 2019, "A"),
        ("op_2020_new", "op", 2020, None),
    ]


def test_yearly_scan_fails_on_missing_tables_or_columns(spark, family):
    with pytest.raises(MissingInputError, match="not found: ae_2018_old, ae_2019_old$"):
        scan_yearly_tables(spark, ["op", "ae"], [OLD_ERA])
    with pytest.raises(
        MissingInputError, match="op_2020_new lacks required columns: old_code"
    ):
        scan_yearly_tables(
            spark, ["op"], [Era(NEW_ERA.years, NEW_ERA.pattern, OLD_ERA.columns)]
        )


def test_jobs_handle_schema_drift_across_yearly_tables(spark, awkward_tables):
    all_years_df = Inputs(spark, awkward_tables)["hes_op"]
    for year in study.COHORT_YEARS:
        dropped_columns = (
            []
            if year in study.INLINE_CODING_YEARS
            else ["diag_4_01_hes", "operstat_hes"]
        )
        year_df = all_years_df.filter(f"file_year = {year}").drop(
            "file_year", *dropped_columns
        )
        year_df.createOrReplaceTempView(f"delivered_op_{year}")
    source = get_input_paths(awkward_tables) | {"hes_op": "delivered_op_{year}"}
    expected = run_sql(coding_sql.CODING_MISSINGNESS, awkward_tables)
    assert_same_rows(coding.coding_missingness(spark, source), expected)


def test_activity_extract_reads_exactly_the_requested_yearly_tables(spark):
    for year in (2015, 2021, 2022):
        patients_df = create_literal_df(
            spark, [("A", None)], "newnhsno_hes string, dob_hes string"
        )
        patients_df.createOrReplaceTempView(f"sparse_op_{year}")
    source = {"hes_op": "sparse_op_{year}"}
    for years in [2015], [2021, 2022]:
        extract_df = hospital.activity_extract(spark, source, years={"op": years})
        assert to_sorted_rows(extract_df.select("year")) == [(year,) for year in years]


def test_coding_quality_report_accepts_custom_years_and_eras(spark):
    for activity_type in study.CODED_TYPES:
        rows = [(2029, "R69X", 1), (2029, "A", 8), (2030, "A", 8)]
        schema = "file_year int, main string, status int"
        create_literal_df(spark, rows, schema).createOrReplaceTempView(
            f"all_{activity_type}"
        )
        year_df = create_literal_df(spark, [(None, None)], "icd string, opcs int")
        year_df.createOrReplaceTempView(f"coded_{activity_type}_2030")
    eras = [
        study.CodingEra(2030, "coded_{type}_{year}", "icd", "opcs"),
        study.CodingEra(2000, "all_{type}", "main", "status"),
    ]
    report_df = coding.coding_quality_report(spark, {}, years=[2029, 2030], eras=eras)
    assert to_sorted_rows(report_df.filter("type = 'op'").drop("type")) == [
        ("2029", 2, 1, 1, 0.5, 0.5),
        ("2030", 1, 1, None, 0.0, None),
        ("All", 3, 2, None, pytest.approx(1 / 3), None),
    ]
    with pytest.raises(
        MissingInputError, match="not found: coded_apc_2031, coded_op_2031$"
    ):
        coding.coding_quality_report(spark, {}, years=[2031], eras=eras)
    with pytest.raises(MissingInputError, match="all_apc lacks required columns: icd$"):
        coding.coding_quality_report(
            spark, {}, eras=[eras[1]._replace(diagnosis="icd")]
        )
    with pytest.raises(ValueError, match="an era that has begun"):
        coding.coding_quality_report(spark, {}, years=[1999], eras=eras)


def test_provider_membership_and_depth_reports_support_years_after_study_period(
    spark, deliver
):
    schema = (
        "record_id long, newnhsno_hes string, procode_hes string, diag_4_01_hes string, "
        "diag_4_other_hes string"
    )
    rows = [(1, "A", "P1", "I10", "X,Y"), (None, None, "P2", None, "")]
    records_df = create_literal_df(spark, rows, schema)
    codes_df = create_literal_df(
        spark, [(1, "R69X"), (2, "I10")], "record_id long, icd string"
    )
    source = get_input_paths(deliver())
    for activity_type in study.CODED_TYPES:
        source[f"hes_{activity_type}"] = f"late_{activity_type}_{{year}}"
        records_df.createOrReplaceTempView(f"late_{activity_type}_2029")
        records_df.createOrReplaceTempView(f"late_{activity_type}_2030")
        codes_df.createOrReplaceTempView(f"apart_{activity_type}_2030")
    eras = [
        study.CodingEra(2020, "late_{type}_{year}", "diag_4_01_hes", "operstat_hes"),
        study.CodingEra(2030, "apart_{type}_{year}", "icd", "opcs"),
    ]

    def get_missing_diagnosis_counts(job, group_column: str) -> set[tuple]:
        report_df = job(spark, source, years=[2029, 2030], eras=eras).filter(
            "type = 'op'"
        )
        return set(
            to_sorted_rows(report_df.select("year", group_column, "n_missing_diag"))
        )

    provider_counts = get_missing_diagnosis_counts(
        coding.provider_coding_scores, "procode_hes"
    )
    assert provider_counts == {
        (2029, "P1", 0),
        (2029, "P2", 1),
        (2030, "P1", 1),
        (2030, None, 0),
    }
    assert get_missing_diagnosis_counts(
        coding.coding_missingness_by_membership, "membership"
    ) == {
        (2029, "uncovered", 0),
        (2029, "unknown", 1),
        (2030, "uncovered", 1),
        (2030, "unknown", 0),
    }
    depth_df = coding.coding_depth(spark, source, years=[2029])
    assert to_sorted_rows(depth_df) == [(2029, 0, 1, 0.5), (2029, 2, 1, 0.5)]
