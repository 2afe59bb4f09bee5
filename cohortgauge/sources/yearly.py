"""Read catalog tables split by activity type and year as a single DataFrame."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortgauge.operators.frames import union_by_name
from cohortgauge.sources.schemas import MissingInputError, require_columns


@dataclass(frozen=True)
class Era:
    """A range of years that share a table naming pattern and column names.

    ``pattern`` is a table name template with ``{type}`` and ``{year}`` placeholders, optionally
    qualified by a database. ``columns`` maps each output column to its source column in this era.
    """

    years: Sequence[int]
    pattern: str
    columns: Mapping[str, str]


def read_tables(spark: SparkSession, names: Sequence[str]) -> list[DataFrame]:
    """Read catalog tables, or raise an error listing all missing tables."""
    missing = [name for name in names if not spark.catalog.tableExists(name)]
    if missing:
        raise MissingInputError(f"tables not found: {', '.join(missing)}")
    return [spark.table(name) for name in names]


def scan_yearly_tables(
    spark: SparkSession, types: Sequence[str], eras: Sequence[Era]
) -> DataFrame:
    """Union the yearly tables from all eras using standardized column names.

    Prepends the lineage columns ``source_table`` (unqualified), ``type`` and ``year``. These are
    literals per table, so filtering on them prunes non-matching tables from the scan.
    """
    specs = [
        (era, activity_type, year)
        for era in eras
        for activity_type in types
        for year in era.years
    ]
    names = [
        era.pattern.format(type=activity_type, year=year)
        for era, activity_type, year in specs
    ]
    return union_by_name(
        require_columns(df, era.columns.values(), name).select(
            lit(name.rpartition(".")[2]).alias("source_table"),
            lit(activity_type).alias("type"),
            lit(year).alias("year"),
            *(col(source).alias(target) for target, source in era.columns.items()),
        )
        for (era, activity_type, year), name, df in zip(
            specs, names, read_tables(spark, names)
        )
    )


def union_yearly_tables(
    spark: SparkSession,
    pattern: str,
    years: Sequence[int],
    required_cols: Collection[str],
) -> DataFrame:
    """Union yearly tables, keeping all columns and adding ``file_year``.

    Every table must contain ``required_cols``. Other missing columns are filled with nulls.
    """
    names = [pattern.format(year=year) for year in years]
    return union_by_name(
        require_columns(df.withColumn("file_year", lit(year)), required_cols, name)
        for year, name, df in zip(years, names, read_tables(spark, names))
    )
