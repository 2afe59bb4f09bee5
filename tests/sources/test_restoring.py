"""Listing saved tables and rolling a table back to its previous version."""

import pytest

from cohortgauge.cli import main
from cohortgauge.sources.schemas import MissingInputError
from cohortgauge.sources.workspace import Workspace
from tests.comparison import get_file_mtimes, to_sorted_rows
from tests.failures import Stopped, stop_at_marker


@pytest.fixture
def workspace(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    workspace.save_table(
        spark.sql("SELECT 'good' AS note, 2020 AS year"), "undone", ["year"]
    )
    workspace.save_table(spark.range(1), "undone")
    return workspace


def assert_table_rows(workspace: Workspace, expected: list[tuple]) -> None:
    assert to_sorted_rows(workspace.spark.table("undone")) == expected
    assert (
        to_sorted_rows(Workspace(workspace.spark, workspace.root).open_table("undone"))
        == expected
    )


def assert_restore_rejected(workspace: Workspace) -> None:
    assert [table.can_restore for table in workspace.saved_tables()] == [False]
    with pytest.raises(MissingInputError, match="no complete earlier version"):
        workspace.restore_previous("undone")
    assert_table_rows(workspace, [(0,)])


def test_restores_rows_schema_and_partitioning_without_rewriting_files(
    workspace, tmp_path
):
    initial_mtimes = get_file_mtimes(tmp_path)
    for expected in [("good", 2020)], [(0,)], [("good", 2020)]:
        assert to_sorted_rows(workspace.restore_previous("undone")) == expected
        assert_table_rows(workspace, expected)
    assert get_file_mtimes(tmp_path) == initial_mtimes


def test_save_after_restore_overwrites_rolled_back_version(spark, workspace):
    workspace.restore_previous("undone")
    workspace.save_table(spark.range(5, 6), "undone")
    assert to_sorted_rows(workspace.restore_previous("undone")) == [("good", 2020)]


def test_restore_rejects_uncommitted_version(spark, workspace):
    with stop_at_marker(), pytest.raises(Stopped):
        workspace.save_table(spark.range(5), "undone")
    assert_restore_rejected(workspace)


def test_restore_rejects_version_with_missing_file(workspace, tmp_path):
    next(tmp_path.rglob("year=2020/part-*")).unlink()
    assert_restore_rejected(workspace)


def test_cli_lists_and_restores_tables(spark, workspace, tmp_path, capsys):
    workspace.save_table(spark.range(1), "saved_once")
    output_args = ["--output", str(tmp_path)]
    assert main(["tables", *output_args]) == 0
    first_line, second_line = capsys.readouterr().out.splitlines()
    assert first_line.startswith("saved_once: version 0") and first_line.endswith(
        "no other is kept"
    )
    assert second_line.startswith("undone: version 1") and second_line.endswith(
        "can be restored"
    )

    assert main(["restore", "undone", *output_args]) == 0
    assert_table_rows(workspace, [("good", 2020)])
    assert main(["restore", "saved_once", *output_args]) == 1
    assert "no complete earlier version of saved_once" in capsys.readouterr().err
