"""Union hospital records across activity types and build the patient extract from them."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, expr, lit, nullif

from cohortgauge import study
from cohortgauge.functions.dates import file_year_end, iso_date, days_to_whole_years
from cohortgauge.operators.changes import filter_new_rows
from cohortgauge.operators.frames import create_literal_df, union_by_name
from cohortgauge.operators.joins import null_safe_join
from cohortgauge.operators.layout import deduplicate_by_partition
from cohortgauge.sources.inputs import TablesByType
from cohortgauge.sources.schemas import require_columns
from cohortgauge.study import YearsByType

PATIENT_ID = "newnhsno_hes"
ACTIVITY_DATE_COLUMNS = {
    "apc": "admidate_hes",
    "op": "apptdate_hes",
    "ae": "arrivaldate_hes",
}
EXTRACT_KEY = (PATIENT_ID, "dob_hes", "year", "type")
EXTRACT_COLUMNS = (*EXTRACT_KEY, "age")
# Partition saved hospital tables so each year and type can be read or overwritten independently.
PARTITION_COLUMNS = ("year", "type")


def select_file_years(
    table: DataFrame,
    table_name: str,
    activity_type: str,
    years: Sequence[int],
    columns: Mapping[str, str],
) -> DataFrame:
    """Filter a table to the given file years and select ``type``, ``year`` and ``columns``.

    ``columns`` maps output names to source column names.
    """
    require_columns(table, ["file_year", *columns.values()], table_name)
    return table.filter(col("file_year").isin(*years)).selectExpr(
        f"'{activity_type}' AS type",
        "file_year AS year",
        *(f"{source_column} AS {alias}" for alias, source_column in columns.items()),
    )


def select_study_records(
    tables: TablesByType, *columns: str, years: YearsByType = study.ACTIVITY_YEARS
) -> DataFrame:
    """Union the records for the study years, selecting ``type``, ``year`` and ``columns``.

    In addition to source columns, ``columns`` may include the parsed dates ``birth_date`` and
    ``activity_date``. Duplicates are kept. Streaming DataFrames are supported.
    """
    dfs = []
    for activity_type, table in tables.items():
        date_columns = {
            "birth_date": "dob_hes",
            "activity_date": ACTIVITY_DATE_COLUMNS[activity_type],
        }
        column_mapping = {name: date_columns.get(name, name) for name in columns}
        dfs.append(
            select_file_years(
                table,
                f"hes_{activity_type}",
                activity_type,
                years[activity_type],
                column_mapping,
            )
        )
    parsed_dates = {
        name: iso_date(name)
        for name in ("birth_date", "activity_date")
        if name in columns
    }
    return union_by_name(dfs).withColumns(parsed_dates)


def select_patient_records(tables: TablesByType, *columns: str) -> DataFrame:
    """Return study records with a non-null patient ID, selecting the ID along with ``columns``."""
    return select_study_records(tables, PATIENT_ID, *columns).filter(
        f"{PATIENT_ID} IS NOT NULL"
    )


def nullify_placeholder_birth(birth_date: Column | str = "birth_date") -> Column:
    """Replace the placeholder for an unknown birth date with null."""
    return nullif(birth_date, lit(study.UNKNOWN_BIRTH_DATE))


def age_in_days(birth_date: Column | str) -> Column:
    """Return the signed number of days from ``birth_date`` to the end of the row's file year."""
    return datediff(file_year_end(col("year")), birth_date)


def select_extract_columns(records: DataFrame) -> DataFrame:
    """Select the extract's key columns and derive ``age`` in days."""
    return records.select(*EXTRACT_KEY, age_in_days(iso_date("dob_hes")).alias("age"))


def nullify_placeholder_ages(extract: DataFrame) -> DataFrame:
    """Set ``age`` to null for extract rows with the placeholder birth date."""
    return extract.withColumn(
        "age", age_in_days(nullify_placeholder_birth(iso_date("dob_hes")))
    )


def build_extract(records: DataFrame) -> DataFrame:
    """Deduplicate on raw identifier, raw birth date, year and type, treating nulls as equal."""
    return select_extract_columns(records.select(*EXTRACT_KEY).distinct())


def build_partitioned_extract(
    tables: TablesByType, years: YearsByType = study.ACTIVITY_YEARS
) -> DataFrame:
    """Build the extract for ``years``, laid out to write few files per year and type partition."""
    keys = select_study_records(tables, PATIENT_ID, "dob_hes", years=years)
    return select_extract_columns(deduplicate_by_partition(keys, PARTITION_COLUMNS))


def extract_name(suffix: str) -> str:
    """Return the extract table name for a snapshot suffix."""
    return f"hospital_extract_{suffix}"


def in_partitions(partitions: Iterable[tuple[int, str]]) -> Column:
    """Build a predicate that matches rows in any of the given (year, type) partitions."""
    predicates = [
        f"(year = {year} AND type = '{activity_type}')"
        for year, activity_type in partitions
    ]
    return expr(" OR ".join(predicates) or "false")


def find_new_extract_rows(saved_extract: DataFrame, records: DataFrame) -> DataFrame:
    """Return the extract rows of ``records`` that are missing from ``saved_extract``.

    Only the affected partitions of ``saved_extract`` are scanned.
    """
    partition_filter = in_partitions(
        records.select(*PARTITION_COLUMNS).distinct().collect()
    )
    return filter_new_rows(
        build_extract(records), saved_extract.filter(partition_filter), EXTRACT_KEY
    )


def get_youngest_ages(extract: DataFrame) -> DataFrame:
    """Return the minimum ``age`` per year, identifier and type, converted from days to years.

    The placeholder birth date is in 1799, so any real birth date takes precedence.
    """
    return extract.groupBy("year", PATIENT_ID, "type").agg(
        days_to_whole_years(F.min("age")).alias("age")
    )


def preview_youngest_ages(tables: TablesByType, limit: int) -> DataFrame:
    """Return up to ``limit`` arbitrary rows of ``get_youngest_ages``.

    Only the records for the selected group keys are shuffled.
    """
    records = select_study_records(tables, PATIENT_ID, "dob_hes")
    keys = records.select("year", PATIENT_ID, "type")
    selected_keys = list(dict.fromkeys(keys.take(10 * limit)))[:limit]
    if len(selected_keys) < limit:
        selected_keys = keys.distinct().take(limit)
    broadcast_keys = broadcast(
        create_literal_df(records.sparkSession, selected_keys, keys.schema.toDDL())
    )
    return get_youngest_ages(
        select_extract_columns(
            null_safe_join(records, broadcast_keys, keys.columns, "inner")
        )
    )
