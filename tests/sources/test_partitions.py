"""Atomically overwriting selected partitions of a saved table, leaving the others unchanged."""

import pytest

from cohortgauge.operators.frames import create_literal_df
from cohortgauge.sources.schemas import MissingInputError
from cohortgauge.sources.workspace import Workspace
from tests.comparison import get_file_mtimes
from tests.failures import Stopped, stop_at_marker

SCHEMA = "visits int, year int, type string"
PARTITION_COLUMNS = ["year", "type"]
UNCHANGED_ROWS = [(1, 2019, "op"), (2, 2020, None)]
INITIAL_ROWS = [*UNCHANGED_ROWS, (3, 2020, "op"), (4, 2021, "op")]
OVERWRITTEN_PARTITIONS = [(2020, "op"), (2021, "op")]


@pytest.fixture
def workspace(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "a user's folder"))
    workspace.save_table(
        create_literal_df(spark, INITIAL_ROWS, SCHEMA), "resent", PARTITION_COLUMNS
    )
    return workspace


def replace(
    workspace: Workspace,
    rows: list[tuple],
    partitions: list[tuple] = OVERWRITTEN_PARTITIONS,
):
    df = create_literal_df(workspace.spark, rows, SCHEMA)
    return workspace.replace_partitions(df, "resent", PARTITION_COLUMNS, partitions)


def assert_table_rows(workspace: Workspace, expected: list[tuple]) -> None:
    assert sorted(workspace.spark.sql("SELECT * FROM resent").collect()) == expected
    assert (
        sorted(
            Workspace(workspace.spark, workspace.root).open_table("resent").collect()
        )
        == expected
    )


def test_partitions_are_overwritten_emptied_and_added_with_bounded_file_count(
    workspace, tmp_path
):
    initial_mtimes = get_file_mtimes(tmp_path)
    for rows in (
        [(5, 2020, "op"), (6, 2021, "op")],
        [(7, 2021, "op")],
        [(8, 2020, "op")],
    ):
        assert sorted(replace(workspace, rows).collect()) == UNCHANGED_ROWS + rows
    replace(workspace, [(9, 2022, "ae")], [(2022, "ae")])
    assert_table_rows(workspace, [*UNCHANGED_ROWS, (8, 2020, "op"), (9, 2022, "ae")])
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert (
        len(get_file_mtimes(tmp_path))
        == len(initial_mtimes) + 2 * len(OVERWRITTEN_PARTITIONS) + 1
    )


def test_interrupted_or_rejected_overwrite_leaves_partitions_unchanged(workspace):
    expected = INITIAL_ROWS
    for visits in 5, 6:
        with stop_at_marker(), pytest.raises(Stopped):
            replace(workspace, [(90, 2020, "op"), (91, 2021, "op")])
        with pytest.raises(Exception, match="outside the replaced partitions: 2019/op"):
            replace(workspace, [(92, 2020, "op"), (93, 2019, "op")])
        assert_table_rows(workspace, expected)
        replace(workspace, [(visits, 2020, "op")])
        expected = [*UNCHANGED_ROWS, (visits, 2020, "op")]
    assert_table_rows(workspace, expected)


def test_partitions_support_self_overwrite_and_are_reset_by_full_save(spark, workspace):
    for _ in range(3):
        updated_df = spark.sql(
            "SELECT visits + 10 AS visits, year, type FROM resent WHERE year = 2021"
        )
        workspace.replace_partitions(
            updated_df, "resent", PARTITION_COLUMNS, [(2021, "op")]
        )
    assert_table_rows(workspace, [*INITIAL_ROWS[:-1], (34, 2021, "op")])
    for _ in range(2):
        workspace.save_table(
            create_literal_df(spark, INITIAL_ROWS, SCHEMA), "resent", PARTITION_COLUMNS
        )
        assert_table_rows(workspace, INITIAL_ROWS)


def test_rejects_schema_mismatch_and_detects_missing_file(spark, workspace, tmp_path):
    extra_column_df = create_literal_df(spark, [], f"{SCHEMA}, note string")
    with pytest.raises(ValueError, match="other columns or partitions"):
        workspace.replace_partitions(
            extra_column_df, "resent", PARTITION_COLUMNS, OVERWRITTEN_PARTITIONS
        )
    replace(workspace, [(5, 2020, "op")])
    next(tmp_path.rglob("_replaced/**/part-*")).unlink()
    with pytest.raises(MissingInputError, match="half written"):
        workspace.open_table("resent")
