"""Test that streaming results match batch results regardless of arrival order, batching and restarts."""

import re
import shutil
from datetime import date, timedelta
from itertools import product
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from cohortgauge.catalogue import JOBS_BY_SUBJECT
from cohortgauge.sources.inputs import StreamingInputs
from cohortgauge.sources.workspace import Workspace
from cohortgauge.streaming import jobs, monitors, runner, sql
from tests import made_up
from tests.comparison import (
    assert_same_rows,
    capture_executed_plans,
    get_file_mtimes,
    to_sorted_rows,
    run_sql,
)
from tests.failures import stop_at_marker
from tests.made_up import add_input_file, make_hospital_record

STATIC_INPUTS = ("census_linked", "postcode_lookup")


def delete_last_commit(output: Path) -> None:
    """Simulate a failure between writing a micro-batch and committing it to the checkpoint."""
    commit_file = max(output.glob("checkpoints/*/commits/[0-9]*"))
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)


def postdate_last_batch(output: Path) -> None:
    """Move the last micro-batch's timestamp forward one day to simulate clock skew."""
    offset_file = max(output.glob("checkpoints/*/offsets/[0-9]*"))
    timestamp_pattern = re.compile(r'(?<="batchTimestampMs":)\d+')
    updated_text, n_matches = timestamp_pattern.subn(
        lambda match: str(int(match[0]) + 86_400_000), offset_file.read_text()
    )
    assert n_matches == 1
    offset_file.write_text(updated_text)
    offset_file.with_name(f".{offset_file.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS_BY_SUBJECT["streaming"])
def test_stream_tolerates_late_files_batch_replay_and_clock_skew(
    spark, tmp_path, configure, name
):
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    source = tmp_path / "inputs"
    output = tmp_path / "output"
    static_tables = (
        (*STATIC_INPUTS, "death_records")
        if name == "stream_death_updates"
        else STATIC_INPUTS
    )
    tables = made_up.awkward_tables(seed=3)
    job = JOBS_BY_SUBJECT["streaming"][name]

    for table, rows in tables.items():
        add_input_file(source, table, rows if table in static_tables else rows[::2])
    job(spark, str(source), output=str(output))

    delete_last_commit(output)
    postdate_last_batch(output)
    for table in tables.keys() - static_tables:
        made_up.backdate_file(add_input_file(source, table, tables[table][1::2]))
    result_df = job(spark, str(source), output=str(output))
    assert_same_rows(result_df, run_sql(getattr(sql, name.upper()), source))


def test_stream_salts_skewed_postcode(spark, deliver, as_if_large):
    source = deliver(
        death_records=[made_up.death(i % 150) for i in range(200)],
        postcode_lookup=[made_up.ENGLISH_POSTCODE] * 2,
        census_linked=[
            made_up.make_census_row(nhsno_deaths=f"P{i}") for i in range(30)
        ],
    )
    assert to_sorted_rows(jobs.stream_death_coverage(spark, source)) == [
        (date(2015, 6, 1), 150, 30, 0.2)
    ]


def test_patient_age_group_updates_when_lower_age_arrives(
    spark, deliver, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    source = deliver(census_linked=[made_up.make_census_row(final_nhs_number="A")])
    for record_id, (dob, age_11) in enumerate(
        [(None, None), ("1799-12-31", 1), ("2010-01-01", 0)]
    ):
        add_input_file(
            source, "hes_op", [make_hospital_record(record_id, "A", dob_hes=dob)]
        )
        jobs.stream_hospital_coverage(spark, source, output=str(tmp_path))
        assert to_sorted_rows(spark.table("live_hospital_coverage")) == [
            ("op", 2015, age_11, 1, 1, 1.0)
        ]


def test_batches_are_identified_without_python_udfs_on_input_records(
    spark, deliver, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    source = deliver(
        hes_op=[make_hospital_record(1, "A"), make_hospital_record(2, None)]
    )
    add_input_file(
        source,
        "hes_op",
        [
            make_hospital_record(1, "A"),
            make_hospital_record(3, "A"),
            make_hospital_record(4, ""),
        ],
    )
    plans = capture_executed_plans(
        spark, lambda: jobs.stream_hospital_coverage(spark, source, batch_bytes=1)
    )
    assert to_sorted_rows(spark.table("live_hospital_coverage")) == [
        ("op", 2015, 1, 0, 2, 0.0)
    ]
    python_udf_sources = re.findall(r"EvalPython.*?(Range|FileScan)", plans, re.DOTALL)
    assert set(python_udf_sources) == {"Range"}


def test_record_is_late_when_delay_exceeds_90_days(spark, deliver):
    event_dates = [
        str(made_up.LOAD_TIMESTAMP.date() - timedelta(delay)) for delay in (90, 91)
    ]
    rows = [
        make_hospital_record(i, "A", apptdate_hes=event_date)
        for i, event_date in enumerate(event_dates)
    ]
    weekly_df = jobs.stream_weekly_activity(spark, deliver(hes_op=rows * 2))
    assert to_sorted_rows(weekly_df) == [("op", date(2020, 3, 2), 2, 0, 1)]


def test_only_on_time_records_share_state_rows(spark, deliver, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    event_dates = ["2020-05-25"] * 1000 + ["2015-06-01"] * 50 + [None] * 50
    source = deliver(
        hes_op=[
            make_hospital_record(i, "A", apptdate_hes=event_date)
            for i, event_date in enumerate(event_dates)
        ]
    )
    jobs.stream_weekly_activity(spark, source, output=str(tmp_path))
    state_df = spark.read.load(
        f"{tmp_path}/checkpoints/live_weekly_activity", "statestore"
    )
    state_row_counts = dict(state_df.groupBy("key.week_start").count().collect())
    assert state_row_counts == {date(2020, 5, 25): 16, date(2015, 6, 1): 50, None: 50}


def test_edge_case_counts_match_with_and_without_state_bucketing(
    spark, deliver, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    record_ids = (None, 0, 1, -(2**63), 2**63 - 1)
    patient_ids = (None, "", "A")
    event_dates = (None, "unknown", "2015-06-01", "2020-05-25")
    load_timestamps = (None, made_up.LOAD_TIMESTAMP)
    rows = [
        make_hospital_record(
            record_id,
            patient_id,
            apptdate_hes=event_date,
            admidate_hes=event_date,
            loaded_at=loaded_at,
        )
        for record_id, patient_id, event_date, loaded_at in product(
            record_ids, patient_ids, event_dates, load_timestamps
        )
    ]
    results = []
    for n_buckets in (None, 2):
        source = deliver(hes_op=rows[::5] * 2)
        output = str(tmp_path / str(n_buckets))
        with mock.patch.object(monitors, "bundles_per_week", return_value=n_buckets):
            jobs.stream_weekly_activity(spark, source, output=output)
        add_input_file(source, "hes_op", rows)
        add_input_file(source, "hes_apc", rows)
        results.append(
            to_sorted_rows(jobs.stream_weekly_activity(spark, source, output=output))
        )
    assert results[0] == results[1]
    assert ("op", date(2020, 5, 25), 20, 10, 0) in results[1]


def test_restart_rewrites_only_failed_batch(spark, deliver, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    source = deliver(
        hes_op=[make_hospital_record(1, "A"), make_hospital_record(2, "B")]
    )
    add_input_file(
        source, "hes_op", [make_hospital_record(3, "B"), make_hospital_record(4, "C")]
    )
    options = {"output": str(tmp_path), "batch_bytes": 1}
    with stop_at_marker("batch=1"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        jobs.stream_activity_extract(spark, source, **options)
    assert spark.table("live_hospital_extract").count() == 2
    first_batch_mtimes = get_file_mtimes(tmp_path, "batch=0/part-*")

    extract_df = jobs.stream_activity_extract(spark, source, **options)
    assert to_sorted_rows(extract_df.select("newnhsno_hes")) == [("A",), ("B",), ("C",)]
    assert get_file_mtimes(tmp_path, "batch=0/part-*") == first_batch_mtimes


@pytest.mark.parametrize("kept", ["tables", "checkpoints"])
def test_restart_fails_if_checkpoint_or_output_is_missing(
    spark, deliver, tmp_path, configure, kept
):
    configure("spark.sql.shuffle.partitions", 2)
    source = deliver(hes_op=[make_hospital_record(1, "A")])
    jobs.stream_activity_extract(spark, source, output=str(tmp_path / "whole"))
    shutil.copytree(tmp_path / "whole" / kept, tmp_path / "half" / kept)
    add_input_file(source, "hes_op", [make_hospital_record(2, "B")])
    with pytest.raises((RuntimeError, StreamingQueryException), match="out of step"):
        jobs.stream_activity_extract(spark, source, output=str(tmp_path / "half"))


def test_hot_key_within_one_month_is_spread_across_tasks(spark, deliver, tmp_path):
    episodes = [
        make_hospital_record(i, "P1", admidate_hes="2015-06-01") for i in range(2000)
    ]
    source = deliver(death_records=[made_up.death(1)], hes_apc=episodes)
    joined_df = jobs.stream_deaths_after_admission(spark, source, output=str(tmp_path))
    rows_per_task = [
        n for _, n in joined_df.groupBy(col("_metadata.file_path")).count().collect()
    ]
    assert sum(rows_per_task) == 2000
    assert len(rows_per_task) >= 4
    with pytest.raises(ValueError, match="was started with days=30,lanes=8"):
        jobs.stream_deaths_after_admission(spark, source, output=str(tmp_path), lanes=2)


def make_filler_episodes() -> made_up.Rows:
    """Return episodes for enough distinct patients that none of their identifiers is a hot key."""
    return [make_hospital_record(-i, f"other{i}") for i in range(1, 201)]


def test_only_hot_key_deaths_are_replicated_to_every_salt_bucket(
    spark, deliver, tmp_path
):
    episodes = [
        make_hospital_record(i, "P1") for i in range(200)
    ] + make_filler_episodes()
    source = deliver(
        death_records=[made_up.death(1), made_up.death(2)], hes_apc=episodes
    )
    jobs.stream_deaths_after_admission(spark, source, output=str(tmp_path))
    checkpoint = f"{tmp_path}/checkpoints/live_deaths_after_admission"
    state_df = spark.read.load(checkpoint, "statestore", joinSide="left")
    state_row_counts = dict(state_df.groupBy("key.field0").count().collect())
    assert state_row_counts["P1"] == 8
    assert state_row_counts["P2"] <= 3


@pytest.mark.parametrize(
    ("days", "lanes"), [(30, 8), (0, 8), (7, 3), (30, 1), (2, 1000)]
)
def test_join_keeps_matches_at_salt_and_time_bucket_boundaries(spark, days, lanes):
    calendar_df = spark.range(300).selectExpr(
        "id", "date_add(DATE '1969-08-01', int(id)) AS day"
    )
    deaths_df = calendar_df.selectExpr(
        "id death_id", "'A' nhsno", "date_format(day, 'yyyyMMdd') dod"
    )
    admissions_df = calendar_df.selectExpr(
        "id record_id", "'A' newnhsno_hes", "string(day) admidate_hes"
    )
    expected = [
        (death_id, record_id)
        for death_id in range(300)
        for record_id in range(max(death_id - days, 0), death_id + 1)
    ]
    for hot_keys in ([], ["A"], None):
        joined_df = monitors.join_deaths_to_admissions(
            deaths_df, admissions_df, days, lanes, hot_keys
        )
        assert (
            sorted(to_sorted_rows(joined_df.select("death_id", "record_id")))
            == expected
        )


def test_join_keeps_matches_when_key_becomes_hot_later(
    spark, deliver, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    source = deliver(death_records=[made_up.death(1)], hes_apc=make_filler_episodes())
    jobs.stream_deaths_after_admission(spark, source, output=str(tmp_path))
    add_input_file(
        source,
        "hes_apc",
        [make_hospital_record(i, "P1", admidate_hes="2015-06-01") for i in range(500)],
    )
    assert (
        jobs.stream_deaths_after_admission(spark, source, output=str(tmp_path)).count()
        == 500
    )


def test_join_started_without_hot_key_list_resumes(spark, deliver, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    episodes = [
        make_hospital_record(i, "P1", admidate_hes="2015-06-01") for i in range(20)
    ]
    source = deliver(hes_apc=episodes + make_filler_episodes())
    streams = StreamingInputs(spark, source, jobs.BATCH_BYTES)
    joined_df = monitors.join_deaths_to_admissions(
        streams["death_records"], streams["hes_apc"], 30, 8
    )
    workspace = Workspace(spark, str(tmp_path))
    runner.StreamRunner(workspace, "live_deaths_after_admission").append(
        joined_df, "append"
    )
    add_input_file(source, "death_records", [made_up.death(1)])
    assert (
        jobs.stream_deaths_after_admission(spark, source, output=str(tmp_path)).count()
        == 20
    )


def test_join_restart_fails_without_checkpoint(spark, deliver, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    source = deliver(death_records=[made_up.death(1)])
    jobs.stream_deaths_after_admission(spark, source, output=str(tmp_path / "whole"))
    shutil.copytree(tmp_path / "whole" / "tables", tmp_path / "half" / "tables")
    with pytest.raises(RuntimeError, match="out of step"):
        jobs.stream_deaths_after_admission(spark, source, output=str(tmp_path / "half"))


def test_join_uses_only_first_valid_row_per_id(spark, deliver, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    patients = list(enumerate([None, "P1", ""]))
    deaths = [made_up.death(i, nhsno=patient_id) for i, patient_id in patients]
    episodes = [
        make_hospital_record(i, patient_id, admidate_hes="2015-06-01")
        for i, patient_id in patients
    ]
    source = deliver(
        death_records=[made_up.death(1, dod=None), *deaths * 2],
        hes_apc=[
            make_hospital_record(1, "P1", admidate_hes="unknown"),
            *episodes * 2,
            *make_filler_episodes(),
        ],
    )
    jobs.stream_deaths_after_admission(spark, source, output=str(tmp_path))
    add_input_file(source, "death_records", [made_up.death(1, dod="20150630")])
    add_input_file(
        source, "hes_apc", [make_hospital_record(1, "P1", admidate_hes="2015-05-16")]
    )
    joined_df = jobs.stream_deaths_after_admission(spark, source, output=str(tmp_path))
    assert to_sorted_rows(joined_df) == [
        (1, 1, "P1", date(2015, 6, 1), date(2015, 6, 15), 14)
    ]


@pytest.mark.parametrize("column", ["diag_4_01", "file_year"])
def test_stream_fails_when_input_file_lacks_required_column(spark, deliver, column):
    source = deliver()
    arrow_table = made_up.to_arrow_table(
        "hes_op_extra", [{"record_id": 1, "file_year": 2015}]
    )
    pq.write_table(
        arrow_table.drop_columns(column), f"{source}/hes_op_extra.parquet/short.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match=f"lacks the required column {column}"
    ):
        jobs.stream_coding_missingness(spark, source)


def test_empty_sources_return_empty_result_and_leave_session_unchanged(spark, tmp_path):
    for dataset in ("apc", "op", "ae"):
        (tmp_path / f"hes_{dataset}.parquet").mkdir()
    assert jobs.stream_weekly_activity(spark, str(tmp_path)).isEmpty()
    assert not spark.streams.active
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_SETTINGS)


def test_state_stores_do_not_preallocate_disk_space(spark, deliver):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    jobs.stream_activity_extract(spark, deliver(hes_op=[make_hospital_record(1, "A")]))
    new_manifests = set(local_dir.rglob("MANIFEST-*")) - existing_manifests
    assert new_manifests
    assert all(path.stat().st_blocks * 512 < 2**20 for path in new_manifests)
