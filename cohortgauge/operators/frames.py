"""Helpers for building and unioning DataFrames and filling in missing report rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Build a ``select`` expression that explodes each input row into ``rows`` in a single scan."""
    return inline(array(*(struct(*alias_columns(**row)) for row in rows)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small literal DataFrame. Arrow embeds it in the plan, so no Python worker starts."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_keys(
    report: DataFrame, expected: Iterable[Sequence], keys: str, zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each ``expected`` key missing from ``report``; ``keys`` is their DDL schema.

    In added rows, the count columns listed in ``zero`` are 0 and other non-key columns are null.
    """
    expected_df = create_literal_df(report.sparkSession, expected, keys)
    filled = report.join(expected_df, expected_df.columns, "full").select(
        *report.columns
    )
    return filled.fillna(0, list(zero))
