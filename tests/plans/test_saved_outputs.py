"""Tests for job outputs, logging, options and rerun behaviour."""

import logging
from datetime import UTC, date, datetime, timedelta

import pytest
from pyarrow import csv

from cohortgauge.operators import skew
from cohortgauge.operators.layout import deduplicate_by_partition
from cohortgauge.plans.coding import jobs as coding
from cohortgauge.plans.deaths import jobs as deaths
from cohortgauge.plans.deaths import sql as deaths_sql
from cohortgauge.plans.hospital import jobs as hospital
from cohortgauge.plans.hospital import sql as hospital_sql
from cohortgauge.plans.population import jobs as population
from cohortgauge.plans.population import sql as population_sql
from cohortgauge.sources.scratch import staged
from cohortgauge.study import DateRange
from tests.comparison import assert_same_rows, get_file_mtimes, to_sorted_rows, run_sql
from tests.failures import Stopped, stop_at_marker
from tests.made_up import ENGLISH_POSTCODE, LOAD_TIMESTAMP, death, make_hospital_record

LATE_LOAD_TIMESTAMP = datetime(2022, 1, 1, tzinfo=UTC)


def update(update_id: int, death_id: int, kind: str, day: int) -> dict:
    metadata = {
        "update_id": update_id,
        "change_kind": kind,
        "sent_at": LOAD_TIMESTAMP + timedelta(day),
    }
    return death(death_id, cause_text=f"update {update_id}") | metadata


def test_snapshot_overwrites_only_table_with_same_suffix(spark, deliver, tmp_path):
    source = deliver(death_records=[death(1, dod="20141231", dor="20150102"), death(2)])
    options = {"output": str(tmp_path), "period": DateRange(date(2015, 1, 1), date.max)}
    for suffix, basis in [("a", "dor"), ("b", "dor"), ("b", "dod")]:
        deaths.mortality_extract(spark, source, suffix=suffix, basis=basis, **options)
    assert to_sorted_rows(spark.sql("SELECT death_id FROM deaths_2015_9999_a")) == [
        (1,),
        (2,),
    ]
    assert to_sorted_rows(spark.sql("SELECT death_id FROM deaths_2015_9999_b")) == [
        (2,)
    ]
    with pytest.raises(ValueError, match="basis"):
        deaths.mortality_extract(spark, source, basis="pcdr")


def test_extract_filters_to_requested_years(spark, deliver):
    rows = [make_hospital_record(year, "A", year) for year in (2010, 2020)]
    source = deliver(hes_op=rows, hes_ae=rows, hes_apc=rows)
    hospital.activity_extract(
        spark, source, years={"op": [2010], "ae": [2020]}, suffix="x"
    )
    saved_df = spark.sql("SELECT type, year FROM hospital_extract_x")
    assert to_sorted_rows(saved_df) == [("ae", 2020), ("op", 2010)]


def test_large_extract_writes_fewer_files_than_tasks_plus_partitions(
    spark, study_tables, tmp_path, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    saved_df = hospital.activity_extract(
        spark, study_tables, output=str(tmp_path), suffix="z"
    )
    assert_same_rows(saved_df, run_sql(hospital_sql.ACTIVITY_EXTRACT, study_tables))
    assert 31 < len(get_file_mtimes(tmp_path)) < 16 + 31


def test_heavily_duplicated_row_is_excluded_from_shuffle(spark, as_if_large):
    column_exprs = (
        "if(id % 3 = 0, NULL, id) AS patient",
        "if(id % 3 = 0, 0, id % 2) AS year",
    )
    df = staged(spark.range(3000).selectExpr(*column_exprs))
    assert to_sorted_rows(skew.find_hot_rows(df)) == [(None, 0)]
    assert_same_rows(deduplicate_by_partition(df, ["year"]), df.distinct())


@pytest.mark.parametrize("found_in", ["catalog", "folder"])
def test_hospital_coverage_can_read_saved_extract(
    spark, awkward_tables, tmp_path, found_in
):
    hospital.activity_extract(spark, awkward_tables, output=str(tmp_path), suffix="y")
    options = {"extract_table": "hospital_extract_y"}
    if found_in == "folder":
        spark.sql("DROP TABLE hospital_extract_y")
        options["output"] = str(tmp_path)
    input_paths = {"census_linked": f"{awkward_tables}/census_linked.parquet"}
    coverage_df = hospital.hospital_coverage_by_age(spark, input_paths, **options)
    assert_same_rows(
        coverage_df, run_sql(hospital_sql.HOSPITAL_COVERAGE_BY_AGE, awkward_tables)
    )


def test_refresh_appends_only_new_rows_and_is_idempotent(spark, deliver, tmp_path):
    initial_rows = [
        make_hospital_record(1, None, 2014),
        make_hospital_record(2, "A", 2015),
    ]
    late_rows = [
        make_hospital_record(3, None, 2014),
        make_hospital_record(4, "B", 2015),
        make_hospital_record(5, "C", 2016),
    ]
    hospital.activity_extract_refresh(
        spark, deliver(hes_op=initial_rows), output=str(tmp_path)
    )
    initial_mtimes = get_file_mtimes(tmp_path)

    source = deliver(
        hes_op=initial_rows
        + [row | {"loaded_at": LATE_LOAD_TIMESTAMP} for row in late_rows]
    )
    hospital.activity_extract_refresh(spark, source, output=str(tmp_path))
    new_files = sorted(get_file_mtimes(tmp_path).items() - initial_mtimes.items())
    assert [path.parts[-3] for path, _ in new_files] == ["year=2015", "year=2016"]

    # Simulate an interrupted append (missing file) followed by a new session (no catalog entry).
    new_files[0][0].unlink()
    spark.sql("DROP TABLE hospital_extract")
    for _ in range(2):
        saved_df = hospital.activity_extract_refresh(
            spark, source, output=str(tmp_path)
        )
        rows = to_sorted_rows(saved_df.select("newnhsno_hes", "added"))
        assert rows == [("A", False), ("B", True), ("C", True), (None, False)]
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_harmonised_table_overwrites_only_requested_partition(spark, deliver, tmp_path):
    rows = [make_hospital_record(1, "old", 2015), make_hospital_record(2, "old", 2020)]
    source = deliver(hes_op=rows, hes_ae=rows)
    coding.hospital_records_harmonised(spark, source, output=str(tmp_path))
    updated_rows = [row | {"newnhsno_hes": "new"} for row in rows]
    saved_df = coding.hospital_records_harmonised(
        spark,
        deliver(hes_op=updated_rows, hes_ae=updated_rows),
        output=str(tmp_path),
        only={"op": [2020]},
    )
    assert to_sorted_rows(saved_df.select("type", "year", "newnhsno_hes")) == [
        ("ae", 2015, "old"),
        ("op", 2015, "old"),
        ("op", 2020, "new"),
    ]


def test_reloading_year_with_no_rows_clears_partition(spark, deliver, tmp_path):
    rows = [make_hospital_record(1, "A", 2015), make_hospital_record(2, "A", 2020)]
    coding.hospital_records_harmonised(
        spark, deliver(hes_op=rows), output=str(tmp_path)
    )
    partitions = {"op": [2020, 2021]}
    saved_df = coding.hospital_records_harmonised(
        spark, deliver(), output=str(tmp_path), only=partitions
    )
    assert to_sorted_rows(saved_df.select("type", "year")) == [("op", 2015)]


def test_upsert_writes_only_changes_until_compaction_threshold(
    spark, deliver, tmp_path
):
    def upsert_and_count_updated(death_ids: range) -> int:
        updates = [update(death_id, death_id, "amend", day=1) for death_id in death_ids]
        source = deliver(
            death_records=list(map(death, range(20_000))), death_updates=updates
        )
        saved_df = deaths.death_register_upsert(spark, source, output=str(tmp_path))
        assert saved_df.count() == 20_000
        return saved_df.filter("last_update_id = death_id").count()

    entries_dir = tmp_path / "tables" / "death_register_entries"
    assert upsert_and_count_updated(range(0)) == 0
    initial_mtimes = get_file_mtimes(entries_dir)
    assert upsert_and_count_updated(range(1)) == 1
    assert get_file_mtimes(entries_dir) == initial_mtimes

    assert upsert_and_count_updated(range(1, 15_000)) == 15_000
    assert get_file_mtimes(entries_dir) != initial_mtimes
    assert upsert_and_count_updated(range(15_000, 15_001)) == 15_001
    assert spark.table("death_register_changes").count() == 1


def test_quarantined_deaths_preserve_raw_values(spark, deliver):
    rows = [death(1), death(1), death(2, dod="2015-06-15", sex=9)]
    source = deliver(death_records=rows, postcode_lookup=[ENGLISH_POSTCODE])
    deaths.death_records_quarantine(spark, source)
    assert to_sorted_rows(spark.sql("SELECT death_id, copies FROM deaths_clean")) == [
        (1, 2)
    ]
    quarantined_df = spark.sql("SELECT death_id, dod, status FROM deaths_quarantine")
    assert to_sorted_rows(quarantined_df) == [(2, "2015-06-15", "bad_death_date")]


def test_stale_updates_and_interrupted_upserts_leave_register_unchanged(
    spark, deliver, tmp_path
):
    def run_upsert(*updates: dict) -> list[tuple]:
        source = deliver(
            death_records=[death(1), death(2), death(3)], death_updates=list(updates)
        )
        saved_df = deaths.death_register_upsert(spark, source, output=str(tmp_path))
        return to_sorted_rows(saved_df.select("death_id", "last_update_id"))

    on_time_updates = [update(10, 1, "cancel", day=5), update(11, 2, "amend", day=5)]
    assert run_upsert(*on_time_updates) == [(2, 11), (3, None)]
    late_updates = [
        update(20 + death_id, death_id, "amend", day=4) for death_id in (1, 2, 4)
    ]
    with stop_at_marker(), pytest.raises(Stopped):
        run_upsert(*late_updates)
    assert to_sorted_rows(spark.sql("SELECT death_id FROM death_register")) == [
        (2,),
        (3,),
    ]
    assert run_upsert(*late_updates) == [(2, 11), (3, None), (4, 24)]


def test_saved_history_reproduces_point_in_time_snapshots(spark, deliver):
    updates = [
        update(7, 1, "amend", 1),
        update(8, 1, "cancel", 2),
        update(9, 1, "new", 3),
    ]
    deaths.death_register_history(
        spark, deliver(death_records=[death(1)], death_updates=updates)
    )
    snapshots = [
        deaths.death_register_as_of(
            spark,
            {},
            moment=LOAD_TIMESTAMP + timedelta(day),
            history_table="death_register_history",
        )
        for day in range(4)
    ]
    versions = [
        to_sorted_rows(snapshot_df.select("version", "cause_text"))
        for snapshot_df in snapshots
    ]
    assert versions == [[(1, None)], [(2, "update 7")], [], [(3, "update 9")]]


def test_death_summary_can_read_saved_cells(spark, awkward_tables, tmp_path):
    deaths.death_coverage_cells(spark, awkward_tables, output=str(tmp_path))
    cells_csv = str(tmp_path / "csv" / "death_coverage_cells")
    summary_df = deaths.death_coverage_summary(spark, {}, cells_csv=cells_csv)
    assert_same_rows(
        summary_df, run_sql(deaths_sql.DEATH_COVERAGE_SUMMARY, awkward_tables)
    )


def test_population_coverage_reads_csv_inputs_and_logs_checks(
    spark, awkward_tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "cohortgauge")
    csv.write_csv(
        run_sql("FROM pop_estimates", awkward_tables), tmp_path / "estimates.csv"
    )
    population.midyear_population(spark, awkward_tables, output=str(tmp_path))
    coverage_df = population.population_coverage(
        spark,
        {},
        estimates_csv=str(tmp_path / "estimates.csv"),
        midyear_csv=str(tmp_path / "csv" / "midyear_population"),
    )
    assert_same_rows(
        coverage_df, run_sql(population_sql.POPULATION_COVERAGE, awkward_tables)
    )

    totals = to_sorted_rows(
        run_sql(population_sql.MIDYEAR_CONTROL_TOTALS, awkward_tables)
    )
    for year, headcount, *_ in totals:
        assert f"cohort alive on 30 June {year}: {headcount}" in caplog.messages
    join_errors_sql = "SELECT sum(n_joined - n_cells), sum(n_no_population) FROM"
    checks = run_sql(
        f"{join_errors_sql} ({population_sql.BENCHMARK_JOIN_CHECKS})", awkward_tables
    )
    assert (
        "added {} rows and left {} without".format(*to_sorted_rows(checks)[0])
        in caplog.text
    )
