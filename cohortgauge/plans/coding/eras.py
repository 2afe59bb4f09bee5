"""Read clinical codes from each era's tables into a common schema.

``records`` are the main tables and ``extras`` the separate coding tables, keyed by activity type.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from cohortgauge import study
from cohortgauge.functions.categories import is_missing
from cohortgauge.functions.dates import iso_date
from cohortgauge.operators.frames import alias_columns, union_by_name
from cohortgauge.plans.hospital.records import (
    ACTIVITY_DATE_COLUMNS,
    PATIENT_ID,
    in_partitions,
    nullify_placeholder_birth,
    select_file_years,
)
from cohortgauge.sources.inputs import Inputs, TablesByType
from cohortgauge.sources.yearly import Era, scan_yearly_tables
from cohortgauge.study import CodingEra, CodingEras, Years, YearsByType

# The years, yearly table name pattern and column mapping of each era.
SEPARATE_ERA = Era(
    study.SEPARATE_CODING_YEARS,
    "{type}_hes_{year}_extra_std",
    {"record_id": "record_id", "diagnosis": "diag_4_01", "operstat": "operstat"},
)
INLINE_ERA = Era(
    study.INLINE_CODING_YEARS,
    "{type}_hes_{year}_std",
    {
        "record_id": "record_id",
        "diagnosis": "diag_4_01_hes",
        "operstat": "operstat_hes",
    },
)
CODE_COLUMNS = ("diagnosis", "operstat")
# record_id comes first because Spark sorts fastest when the leading key determines the order.
RECORD_KEY = ["record_id", "type", "year"]

_MAIN_TABLE_PATTERN = "hes_{type}"
# The source column for an episode's secondary diagnoses in each of the study's eras.
_SECONDARY_DIAGNOSIS_COLUMNS = dict(
    zip(study.CODING_ERAS, ["diag_4_other", "diag_4_other_hes"])
)


def _union_era_tables(
    tables: TablesByType, suffix: str, era: Era, columns: Sequence[str]
) -> DataFrame:
    column_map = {name: era.columns.get(name, name) for name in columns}
    return union_by_name(
        select_file_years(
            table, f"hes_{activity_type}{suffix}", activity_type, era.years, column_map
        )
        for activity_type, table in tables.items()
    )


def select_separate_codes(extras: TablesByType, *columns: str) -> DataFrame:
    """Select the earlier era's coding rows from the separate coding tables."""
    return _union_era_tables(extras, "_extra", SEPARATE_ERA, columns)


def select_inline_codes(records: TablesByType, *columns: str) -> DataFrame:
    """Select the later era's coding rows from the main tables."""
    return _union_era_tables(records, "", INLINE_ERA, columns)


def get_separate_era_records(records: TablesByType, *columns: str) -> DataFrame:
    """Return the earlier era's main records, deduplicated by record key."""
    return _union_era_tables(
        records, "", SEPARATE_ERA, ["record_id", *columns]
    ).dropDuplicates(RECORD_KEY)


def union_coding_rows(records: TablesByType, extras: TablesByType) -> DataFrame:
    """Union both eras' ``type``, ``year``, ``diagnosis`` and ``operstat``. Supports streaming."""
    return union_by_name(
        [
            select_separate_codes(extras, *CODE_COLUMNS),
            select_inline_codes(records, *CODE_COLUMNS),
        ]
    )


def _group_years_by_era(years: Years, eras: CodingEras) -> dict[CodingEra, list[int]]:
    """Assign each year to the latest era that starts in or before it."""
    eras = sorted(eras)
    start_years = [era.first_year for era in eras]
    if len(set(start_years)) < len(start_years):
        raise ValueError(f"two eras begin in the same year: {start_years}")
    if not (years and start_years) or min(years) < start_years[0]:
        raise ValueError(
            "name at least one year, and an era that has begun by the earliest"
        )
    years_by_era = defaultdict(list)
    for year in sorted(set(years)):
        years_by_era[eras[bisect_right(start_years, year) - 1]].append(year)
    return years_by_era


def _read_era_table(
    inputs: Inputs,
    table: str,
    years: Years,
    columns: Mapping[str, str],
    types: Sequence[str] = study.CODED_TYPES,
) -> DataFrame:
    """Read ``type``, ``year`` and ``columns`` (alias to source name) from an era's ``table``."""
    if "{year}" in table:
        return scan_yearly_tables(
            inputs.spark, types, [Era(years, table, columns)]
        ).drop("source_table")
    table_names = {
        activity_type: table.format(type=activity_type) for activity_type in types
    }
    return union_by_name(
        select_file_years(
            inputs.table(name, years, columns.values()),
            name,
            activity_type,
            years,
            columns,
        )
        for activity_type, name in table_names.items()
    )


def read_codes(inputs: Inputs, years: Years, eras: CodingEras) -> DataFrame:
    """Read the ``union_coding_rows`` columns for any eras, opening only tables for ``years``."""
    return union_by_name(
        _read_era_table(
            inputs,
            era.table,
            era_years,
            {code: getattr(era, code) for code in CODE_COLUMNS},
        )
        for era, era_years in _group_years_by_era(years, eras).items()
    )


def read_secondary_diagnoses(inputs: Inputs, years: Years) -> DataFrame:
    """Read admitted episodes' ``year`` and comma-separated secondary diagnoses (``further``)."""
    return union_by_name(
        _read_era_table(
            inputs,
            era.table,
            era_years,
            {"further": _SECONDARY_DIAGNOSIS_COLUMNS[era]},
            ["apc"],
        )
        for era, era_years in _group_years_by_era(years, study.CODING_ERAS).items()
    )


def diagnosis_is_missing() -> Column:
    """Check whether a row's diagnosis is null or exactly matches the "unknown" code."""
    return is_missing(col("diagnosis"), study.UNKNOWN_DIAGNOSIS_CODE)


def count_missing_diagnoses_by(
    inputs: Inputs, attribute: str, years: Years, eras: CodingEras
) -> DataFrame:
    """Return coding row counts ``n`` and ``n_missing_diag`` with the main record's ``attribute``.

    Codes stored in separate tables are joined to the main records on the record key. The
    attribute is null for coding rows with no matching main record.
    """
    missing = diagnosis_is_missing()
    key_map = {"record_id": "record_id"}
    attribute_map = {attribute: attribute}
    dfs = []
    for era, era_years in _group_years_by_era(years, eras).items():
        diagnosis_map = {"diagnosis": era.diagnosis}
        if _is_inline(inputs, era):
            df = _read_era_table(
                inputs, era.table, era_years, attribute_map | diagnosis_map
            )
            dfs.append(
                df.withColumns({"n": lit(1), "n_missing_diag": missing.cast("int")})
            )
        else:
            records = _read_era_table(
                inputs, _MAIN_TABLE_PATTERN, era_years, key_map | attribute_map
            )
            dfs.append(
                _read_era_table(inputs, era.table, era_years, key_map | diagnosis_map)
                .groupBy(*RECORD_KEY)
                .agg(*alias_columns(n=count("*"), n_missing_diag=count_if(missing)))
                .join(records.dropDuplicates(RECORD_KEY), RECORD_KEY, "left")
            )
    return union_by_name(dfs).select("type", "year", attribute, "n", "n_missing_diag")


def _is_inline(inputs: Inputs, era: CodingEra) -> bool:
    """Check whether an era stores its codes in the main tables."""
    return all(
        inputs.location(era.table.replace("{type}", activity_type))
        == inputs.location(_MAIN_TABLE_PATTERN.format(type=activity_type))
        for activity_type in study.CODED_TYPES
    )


def _build_typed_records(records: TablesByType) -> DataFrame:
    """Union the study's records of all types, with parsed dates and any available codes."""
    dfs = []
    for activity_type, table in records.items():
        column_map = {
            name: name for name in ("record_id", PATIENT_ID, "procode_hes", "dob_hes")
        }
        column_map["began"] = ACTIVITY_DATE_COLUMNS[activity_type]
        if activity_type == "apc":
            column_map["ended"] = "disdate_hes"
        if activity_type in study.CODED_TYPES:
            column_map |= INLINE_ERA.columns
        dfs.append(
            select_file_years(
                table,
                f"hes_{activity_type}",
                activity_type,
                study.ACTIVITY_YEARS[activity_type],
                column_map,
            )
        )
    dates = alias_columns(
        birth_date=nullify_placeholder_birth(iso_date("dob_hes")),
        activity_date=iso_date("began"),
        end_date=iso_date("ended"),
    )
    return union_by_name(dfs).select(
        "type", "record_id", "year", PATIENT_ID, "procode_hes", *dates, *CODE_COLUMNS
    )


def harmonise_records(
    records: TablesByType, extras: TablesByType, only: YearsByType | None = None
) -> DataFrame:
    """Return deduplicated records with their era's raw codes, optionally filtered by ``only``."""
    typed = _build_typed_records(records)
    separate = select_separate_codes(extras, "record_id", *CODE_COLUMNS)
    if only is not None:
        partitions = [
            (year, activity_type)
            for activity_type in only
            for year in only[activity_type]
        ]
        for year, activity_type in partitions:
            if year not in study.ACTIVITY_YEARS.get(activity_type, ()):
                raise ValueError(
                    f"the study has no {activity_type} records of {year} to replace"
                )
        partition_filter = in_partitions(partitions)
        typed = typed.filter(partition_filter)
        separate = separate.filter(partition_filter)
    separate = separate.withColumnsRenamed(
        {code: f"separate_{code}" for code in CODE_COLUMNS}
    )
    is_inline = col("year").isin(*INLINE_ERA.years)
    codes = {
        c: when(is_inline, col(c)).otherwise(col(f"separate_{c}")) for c in CODE_COLUMNS
    }
    return (
        typed.dropDuplicates(RECORD_KEY)
        .join(separate.dropDuplicates(RECORD_KEY), RECORD_KEY, "left")
        .withColumns(codes)
        .select(*typed.columns)
    )
