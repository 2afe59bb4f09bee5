"""CSV and table outputs: contents, overwrite semantics, and recovery from interrupted writes."""

import csv
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cohortgauge.operators.frames import create_literal_df
from cohortgauge.sources import scratch
from cohortgauge.sources.tables import BatchAppendTable, AtomicSwapTable
from cohortgauge.sources.workspace import Workspace
from tests.comparison import to_sorted_rows
from tests.failures import Stopped, stop_at_marker

EDGE_CASE_TEXT_STRATEGY = st.none() | st.text(
    st.sampled_from('NA",\\\n\r\t #é😀'), max_size=6
)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "a user's folder"))


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=60, max_size=60))
@example(
    [
        "",
        "NA",
        " NA",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        "#",
        " ",
        "007",
        None,
    ]
)
def test_csv_round_trips_all_strings_except_na(spark, texts):
    rows = [(value, index, value) for index, value in enumerate(texts)]
    df = create_literal_df(spark, rows, "first string, number int, last string")
    actual = sorted(
        to_sorted_rows(Workspace(spark).save_csv(df, "texts")), key=lambda row: row[1]
    )
    assert actual == [
        tuple(None if value == "NA" else value for value in row) for row in rows
    ]


def test_csv_files_have_headers_and_are_sorted_with_nulls_last(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    Workspace(spark, str(tmp_path)).save_csv(spark.range(500), "result")
    df = spark.range(100).selectExpr("nullif(id * 37 % 100, 0) AS n")
    Workspace(spark, str(tmp_path)).save_csv(df, "result", order_by=["n"])

    paths = sorted((tmp_path / "csv" / "result").glob("*.csv"))
    values = [
        row["n"]
        for path in paths
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(paths) > 1
    assert values == [*map(str, range(1, 100)), "NA"]


def test_csv_survives_failed_write_and_supports_self_overwrite(spark, workspace):
    original_df = workspace.save_csv(spark.range(2), "result")
    with pytest.raises(Exception, match="bad row"):
        failing_df = spark.range(4).selectExpr(
            "if(id = 3, raise_error('bad row'), id) AS id"
        )
        workspace.save_csv(failing_df, "result")
    assert to_sorted_rows(
        workspace.save_csv(original_df.selectExpr("id + 5 AS id"), "result")
    ) == [(5,), (6,)]


def test_rejects_path_traversal_in_output_name(spark, workspace):
    with pytest.raises(ValueError, match="only letters"):
        workspace.save_csv(spark.range(1), "../elsewhere")


def test_rejects_wildcards_in_workspace_path(spark, tmp_path):
    with pytest.raises(ValueError, match="wildcards"):
        Workspace(spark, str(tmp_path / "run[1]"))


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(
    spark, workspace, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for year in (2011, 2012):
        workspace.save_table(
            spark.range(1).withColumn("year", lit(year)), "yearly", ["year"]
        )
    assert to_sorted_rows(spark.table("yearly")) == [(0, 2012)]


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_failed_overwrite_leaves_previous_version_readable(
    spark, workspace, partition_by
):
    def save(*exprs: str):
        df = spark.range(0, 4, numPartitions=4).selectExpr(*exprs, "id AS year")
        return workspace.save_table(df, "guarded", partition_by)

    def assert_table_rows(expected: list[tuple]) -> None:
        assert to_sorted_rows(spark.sql("SELECT * FROM guarded")) == expected
        assert (
            to_sorted_rows(Workspace(spark, workspace.root).open_table("guarded"))
            == expected
        )

    for exprs in ["1 AS a"], ["'x' AS b", "2 AS c"]:
        saved_rows = to_sorted_rows(save(*exprs))
        with pytest.raises(Exception, match="bad row"):
            save("if(id = 3, raise_error('bad row'), 7) AS a")
        assert_table_rows(saved_rows)
        with stop_at_marker(), pytest.raises(Stopped):
            save("8 AS a")
        assert_table_rows(saved_rows)


def test_table_survives_interrupted_registration_followed_by_failed_write(
    spark, workspace
):
    workspace.save_table(spark.range(1), "lagging")
    with mock.patch.object(Workspace, "register_table", side_effect=Stopped):
        with pytest.raises(Stopped):
            workspace.save_table(spark.range(1, 2), "lagging")
    with pytest.raises(Exception, match="bad row"):
        failing_df = spark.range(4).selectExpr(
            "if(id = 3, raise_error('bad row'), id) AS id"
        )
        workspace.save_table(failing_df, "lagging")
    assert to_sorted_rows(spark.table("lagging")) == [(1,)]


def test_overwrite_with_same_schema_does_not_drop_catalog_table(spark, workspace):
    workspace.save_table(spark.range(1), "steady")
    assert to_sorted_rows(spark.table("steady")) == [(0,)]
    with mock.patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        workspace.save_table(spark.range(1, 2), "steady")
    assert not any(call.args[0].startswith("DROP") for call in sql_spy.call_args_list)
    assert to_sorted_rows(spark.table("steady")) == [(1,)]


def test_save_table_supports_self_overwrite(spark, workspace):
    previous_df = workspace.save_table(spark.range(1), "counter")
    for count in range(3):
        current_df = workspace.save_table(
            spark.sql("SELECT id + 1 AS id FROM counter"), "counter"
        )
        assert (to_sorted_rows(previous_df), to_sorted_rows(current_df)) == (
            [(count,)],
            [(count + 1,)],
        )
        previous_df = current_df
    assert spark.sql("SHOW TABLES LIKE 'counter*'").count() == 1


def test_multi_table_save_is_atomic(spark, workspace):
    with workspace.saving_together("pair") as save:
        save(save(spark.range(1), "one_half"), "other_half")
    with pytest.raises(Stopped), workspace.saving_together("pair") as save:
        save(spark.range(5), "one_half")
        raise Stopped
    for name in "one_half", "other_half":
        assert (
            to_sorted_rows(spark.table(name))
            == to_sorted_rows(workspace.open_table(name, "pair"))
            == [(0,)]
        )


@pytest.mark.parametrize("kind", ["TABLE", "VIEW", "TEMPORARY VIEW"])
def test_rejects_overwrite_of_table_not_created_by_cohortgauge(spark, workspace, kind):
    name = f"foreign_{kind.replace(' ', '_').lower()}"
    spark.sql(f"CREATE {kind} {name} AS SELECT 7 AS id")
    with pytest.raises(ValueError, match="not made by cohortgauge"):
        workspace.save_table(spark.range(1), name)
    with pytest.raises(ValueError, match="not made by cohortgauge"):
        AtomicSwapTable(workspace, name).publish(spark.range(1))
    with pytest.raises(ValueError, match="not made by cohortgauge"):
        workspace.register_view(name, "SELECT 1 AS id")
    assert to_sorted_rows(spark.table(name)) == [(7,)]


def test_save_split_overwrites_all_tables_including_empty_splits(
    spark, workspace, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    names = ["split_kept", "split_rejected"]
    for destination in names:
        workspace.save_split(
            spark.range(2).withColumn("part", lit(destination)), "part", names
        )
    assert [to_sorted_rows(spark.table(name)) for name in names] == [[], [(0,), (1,)]]


def test_atomic_swap_table_supports_self_overwrite(spark, workspace):
    table = AtomicSwapTable(workspace, "swapped")
    table.publish(spark.range(1))
    for _ in range(3):
        table.publish(table.read().selectExpr("id + 1 AS id"))
    assert to_sorted_rows(spark.sql("SELECT * FROM swapped")) == [(3,)]


def test_interrupted_swap_preserves_previous_rows_even_without_catalog_entry(
    spark, workspace
):
    table = AtomicSwapTable(workspace, "swapped")
    table.publish(spark.range(1))
    with stop_at_marker(), pytest.raises(Stopped):
        table.publish(spark.range(5))
    assert to_sorted_rows(spark.table("swapped")) == [(0,)]

    spark.sql("DROP TABLE swapped")
    assert to_sorted_rows(AtomicSwapTable(workspace, "swapped").read()) == [(0,)]


def test_batch_append_table_ignores_then_overwrites_uncommitted_batch(spark, workspace):
    schema = spark.range(0).schema
    table = BatchAppendTable(workspace, "growing", schema)
    table.publish(spark.range(1))
    with stop_at_marker(), pytest.raises(Stopped):
        table.publish(spark.range(1, 9))

    reopened_table = BatchAppendTable(workspace, "growing", schema)
    assert to_sorted_rows(reopened_table.read()) == [(0,)]
    reopened_table.publish(spark.range(1, 2))
    assert to_sorted_rows(reopened_table.read()) == [(0,), (1,)]


def test_scratch_output_is_written_under_checkpoint_dir(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    [staged_file] = scratch.staged(spark.range(1).coalesce(1)).inputFiles()
    assert Path(staged_file.removeprefix("file:")).is_relative_to(checkpoint_dir)
    assert Path(Workspace(spark).root.removeprefix("file:")).is_relative_to(
        checkpoint_dir
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
