"""Helpers to run reference SQL in DuckDB and compare results regardless of row order."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortgauge.catalogue import JOBS
from cohortgauge.plans.coding import sql as coding
from cohortgauge.plans.deaths import sql as deaths
from cohortgauge.plans.hospital import sql as hospital
from cohortgauge.plans.linkage import sql as linkage
from cohortgauge.plans.population import sql as population
from cohortgauge.plans.report import sql as report
from cohortgauge.sources.inputs import get_input_paths
from cohortgauge.streaming import sql as streaming

# Each job's SQL is stored in a constant named after the job, in uppercase.
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (report, deaths, hospital, coding, linkage, population, streaming)
    for name in JOBS
    if hasattr(module, name.upper())
}


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, with each input in ``input_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name, path in get_input_paths(str(input_dir)).items():
            if Path(path).exists():
                files = f"{path}/*.parquet" if Path(path).is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows as tuples, sorted by non-float values first to tolerate rounding errors."""
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [
            value for value in row if isinstance(value, float) and value == value
        ]

    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def to_dicts(table: pa.Table | DataFrame) -> list[dict]:
    """Return all rows as dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` prints it, or the final plan after an action."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def capture_executed_plans(spark: SparkSession, action: Callable[[], object]) -> str:
    """Run ``action`` and return the final plans of its queries, including sampling and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    prior_executions = status_store.executionsList()
    first_id = (
        prior_executions.last().executionId() + 1 if prior_executions.size() else 0
    )
    action()
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        first_id, status_store.executionsList().last().executionId() + 1
    )
    graphs = [
        status_store.planGraph(execution_id).allNodes()
        for execution_id in execution_ids
    ]
    return "\n".join(
        nodes.apply(n).desc() for nodes in graphs for n in range(nodes.size())
    )


def get_file_mtimes(directory: str | Path, pattern: str = "part-*") -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each data file under ``directory``."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob(pattern)}


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal column names, order and types, and equal rows, including duplicate counts."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
