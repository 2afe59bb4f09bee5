"""Extract snapshots: partial reloads by year, refreshes, and diffs between two snapshot dates."""

from collections import Counter
from datetime import UTC, date, datetime
from random import Random

import pytest

from cohortgauge.catalogue import JOBS
from cohortgauge.operators.changes import count_differences
from cohortgauge.operators.frames import create_literal_df
from cohortgauge.sources.inputs import get_input_paths
from cohortgauge.sources.workspace import Workspace
from tests.comparison import get_file_mtimes, get_physical_plan, to_sorted_rows
from tests.failures import Stopped, stop_at_marker
from tests.made_up import death, make_hospital_record

NEW_YEAR = datetime(2021, 1, 1, tzinfo=UTC)


def test_count_differences_uses_multiset_semantics(spark):
    choice = Random(0).choice
    old, new = (
        [
            (choice([None, 1, unique_year]), choice([None, "", *"abcdef"]))
            for _ in range(60)
        ]
        for unique_year in (2, 3)
    )
    snapshot_dfs = [
        create_literal_df(spark, rows, "year int, value string") for rows in (old, new)
    ]
    counters = [
        Counter(old),
        Counter(new) - Counter(old),
        Counter(old) - Counter(new),
        Counter(new),
    ]
    expected = {
        (
            year,
            *(
                sum(n for row, n in counter.items() if row[0] == year)
                for counter in counters
            ),
        )
        for year in (None, 1, 2, 3)
    }
    result_df = count_differences(*snapshot_dfs, ["year"])
    assert set(to_sorted_rows(result_df)) == expected
    assert "Join" not in get_physical_plan(result_df)


def test_saved_extracts_are_compared_without_source_tables(spark, deliver, tmp_path):
    first_source = deliver(
        death_records=[
            death(1),
            death(2),
            death(2),
            death(3),
            death(4, dod="20160101"),
        ],
        hes_op=[
            make_hospital_record(1, "P1"),
            make_hospital_record(2, None),
            make_hospital_record(3, "P3"),
        ],
    )
    second_source = deliver(
        death_records=[death(1, loaded_at=NEW_YEAR), death(2), death(3, cause_text="")],
        hes_op=[
            make_hospital_record(7, "P1"),
            make_hospital_record(2, None),
            make_hospital_record(3, "P3", dob_hes=None),
        ],
        hes_ae=[make_hospital_record(1, "P1")],
    )
    for source, suffix in (first_source, "20220101"), (second_source, "20220701"):
        JOBS["study_extracts"](spark, source, output=str(tmp_path), suffix=suffix)
    initial_mtimes = get_file_mtimes(tmp_path)

    snapshot_dates = {"earlier": date(2022, 1, 1), "later": date(2022, 7, 1)}
    assert to_sorted_rows(
        JOBS["extract_snapshot_changes"](
            spark, {}, output=str(tmp_path), **snapshot_dates
        )
    ) == [
        ("ae", 2015, 0, 1, 0, 1),
        ("deaths", 2015, 4, 1, 2, 3),
        ("deaths", 2016, 1, 0, 1, 0),
        ("op", 2015, 3, 1, 1, 3),
    ]
    assert get_file_mtimes(tmp_path) == initial_mtimes


def test_missing_extract_is_built_from_rows_loaded_before_midnight_utc(
    spark, deliver, configure
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    load_times = [
        NEW_YEAR - datetime.resolution,
        NEW_YEAR,
        datetime(2023, 1, 17, tzinfo=UTC),
    ]
    source = deliver(
        death_records=[
            death(n, loaded_at=load_time) for n, load_time in enumerate(load_times)
        ],
        hes_apc=[
            make_hospital_record(n, "P1", loaded_at=load_time)
            for n, load_time in enumerate(load_times)
        ],
    )
    changes = to_sorted_rows(JOBS["extract_snapshot_changes"](spark, source))
    assert changes == [("apc", 2015, 1, 0, 0, 1), ("deaths", 2015, 1, 1, 0, 2)]
    assert to_sorted_rows(
        spark.sql("SELECT death_id FROM deaths_2011_2022_20201231")
    ) == [(0,)]


def test_partial_reload_overwrites_only_requested_partitions(spark, deliver, tmp_path):
    def collect_patients(extract_df) -> list[tuple]:
        return to_sorted_rows(extract_df.select("newnhsno_hes", "year", "type"))

    output_options = {"output": str(tmp_path), "suffix": "resent"}
    first_source = deliver(
        hes_op=[
            make_hospital_record(1, "P1", 2019),
            make_hospital_record(2, "P2", 2020),
            make_hospital_record(3, "P3", 2021),
        ],
        hes_apc=[make_hospital_record(4, "P4", 2021)],
    )
    initial_rows = collect_patients(
        JOBS["activity_extract"](spark, first_source, **output_options)
    )
    initial_mtimes = get_file_mtimes(tmp_path)

    second_source = deliver(
        hes_op=[
            make_hospital_record(5, "P5", 2019),
            make_hospital_record(6, "P6", 2021),
            make_hospital_record(7, "P7", 2022),
        ]
    )
    outpatient_source = {"hes_op": get_input_paths(second_source)["hes_op"]}
    options = output_options | {
        "years": {"op": range(2020, 2023)},
        "keep_other_years": True,
    }
    with stop_at_marker(), pytest.raises(Stopped):
        JOBS["activity_extract"](spark, outpatient_source, **options)
    assert collect_patients(spark.table("hospital_extract_resent")) == initial_rows

    expected = [
        ("P1", 2019, "op"),
        ("P4", 2021, "apc"),
        ("P6", 2021, "op"),
        ("P7", 2022, "op"),
    ]
    assert (
        collect_patients(JOBS["activity_extract"](spark, outpatient_source, **options))
        == expected
    )
    assert collect_patients(spark.table("hospital_extract_resent")) == expected
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_refreshed_extract_can_be_reopened_from_output_dir(spark, deliver, tmp_path):
    source = deliver(
        hes_op=[
            make_hospital_record(1, "P1"),
            make_hospital_record(2, "P2", loaded_at=NEW_YEAR),
        ]
    )
    JOBS["activity_extract_refresh"](spark, source, output=str(tmp_path))
    extract_options = {"extract_table": "hospital_extract", "saved_in": str(tmp_path)}
    assert to_sorted_rows(JOBS["patients_by_type"](spark, {}, **extract_options)) == [
        ("op", 2)
    ]
    [saved_table] = Workspace(spark, str(tmp_path)).saved_tables()
    assert saved_table.name == "hospital_extract"
