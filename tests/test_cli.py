"""Tests for the command-line interface."""

from datetime import UTC, date, datetime

import pytest

from cohortgauge.catalogue import JOBS, get_job_description
from cohortgauge.cli import build_parser, main
from cohortgauge.functions.categories import Bands
from tests.made_up import make_census_row


def test_list_shows_every_job_with_its_description(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and get_job_description(job) in stdout
        for name, job in JOBS.items()
    )


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        (
            "mortality_extract --period 0001-01-01..9999-12-31",
            "period",
            (date.min, date.max),
        ),
        ("activity_extract --years op=2011..2012", "years", {"op": range(2011, 2013)}),
        (
            "activity_extract_refresh --since 2022-03-01",
            "since",
            datetime(2022, 3, 1, tzinfo=UTC),
        ),
        ("coding_validity --years 2015", "years", range(2015, 2016)),
        (
            "coding_validity --eras 2000:hdfs:/x:a:b",
            "eras",
            [(2000, "hdfs:/x", "a", "b")],
        ),
        (
            "coverage_by_age_bands --bands 0=young,65=old",
            "bands",
            Bands((0, 65), ("young", "old")),
        ),
        ("midyear_population --years 2011..2022", "years", range(2011, 2023)),
        (
            "pseudonymised_cohort_release --secret-file /keys/a",
            "secret_file",
            "/keys/a",
        ),
        ("full_study_run --no-resume", "resume", False),
        ("linked_patient_sample --seed 7", "seed", 7),
        ("linked_patient_sample", "fraction", 0.1),
    ],
)
def test_options_are_parsed_by_type(command, option, value):
    assert getattr(build_parser().parse_args(command.split()), option) == value


def test_job_saves_and_prints_result(spark, deliver, tmp_path, capsys):
    source = deliver(census_linked=[make_census_row()])
    assert main(["sample_flow", "--input", source, "--output", str(tmp_path)]) == 0
    assert "England" in capsys.readouterr().out
    [csv_path] = (tmp_path / "csv" / "sample_flow").glob("*.csv")
    assert csv_path.read_text().splitlines()[1] == "England,1,1,1,1"


def test_cli_writes_csv_when_job_does_not_save_result(spark, deliver, tmp_path):
    source = deliver(census_linked=[make_census_row()])
    assert (
        main(["inclusion_rule_patterns", "--input", source, "--output", str(tmp_path)])
        == 0
    )
    [csv_path] = (tmp_path / "csv" / "inclusion_rule_patterns").glob("*.csv")
    assert csv_path.read_text().splitlines()[1] == "England,true,true,true,true,1,1.0"


def test_missing_input_prints_error_and_exits_nonzero(spark, capsys):
    assert main(["sample_flow", "--table", "census_linked=nowhere"]) == 1
    assert capsys.readouterr().err.endswith("error: tables not found: nowhere\n")
