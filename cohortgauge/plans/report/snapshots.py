"""Create and diff point-in-time snapshots of the death and patient extracts."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex, year

from cohortgauge import study
from cohortgauge.functions.dates import parse_compact_date
from cohortgauge.operators.changes import count_differences
from cohortgauge.operators.frames import alias_columns, union_by_name
from cohortgauge.plans.deaths import geography
from cohortgauge.plans.hospital import records
from cohortgauge.sources.inputs import Inputs
from cohortgauge.sources.schemas import require_columns
from cohortgauge.sources.workspace import Workspace
from cohortgauge.study import DateRange


def get_or_create_death_snapshot(
    inputs: Inputs, workspace: Workspace, as_of_date: date
) -> DataFrame:
    """Return the mortality snapshot for ``as_of_date``, saving it first if it does not exist."""
    table_name = geography.snapshot_name(f"{as_of_date:%Y%m%d}")
    if workspace.versions(table_name).exists:
        return workspace.open_table(table_name)
    loaded_deaths = _filter_loaded_as_of(
        as_of_date, inputs["death_records"], "death_records"
    )
    return workspace.save_table(
        geography.filter_by_period(loaded_deaths, study.MORTALITY_YEARS), table_name
    )


def get_or_create_patient_snapshot(
    inputs: Inputs, workspace: Workspace, as_of_date: date
) -> DataFrame:
    """Return the patient snapshot for ``as_of_date``, saving it first if it does not exist."""
    table_name = records.extract_name(f"{as_of_date:%Y%m%d}")
    if workspace.versions(table_name).exists:
        return workspace.open_table(table_name)
    tables = inputs.hospital().items()
    loaded_tables = {
        record_type: _filter_loaded_as_of(as_of_date, df, f"hes_{record_type}")
        for record_type, df in tables
    }
    return workspace.save_table(
        records.build_partitioned_extract(loaded_tables),
        table_name,
        records.PARTITION_COLUMNS,
    )


def diff_snapshots(
    inputs: Inputs, workspace: Workspace, snapshot_dates: DateRange
) -> DataFrame:
    """Count row differences between the snapshots for two dates, per ``source`` and ``year``.

    Deaths are compared on the columns common to both snapshots, excluding ``loaded_at``.
    """
    deaths = [
        get_or_create_death_snapshot(inputs, workspace, as_of_date)
        for as_of_date in snapshot_dates
    ]
    common_cols = sorted(
        (set(deaths[0].columns) & set(deaths[1].columns)) - {"loaded_at"}
    )
    # Hash each death record to avoid shuffling the free-text cause of death.
    death_key_cols = alias_columns(
        source=lit("deaths"),
        year=year(parse_compact_date("dod")),
        content=unhex(sha2(to_json(struct(*common_cols)), 256)),
    )
    deaths = [snapshot.select(*death_key_cols) for snapshot in deaths]

    patient_key_cols = [
        col("type").alias("source"),
        "year",
        records.PATIENT_ID,
        "dob_hes",
    ]
    patients = [
        get_or_create_patient_snapshot(inputs, workspace, as_of_date).select(
            *patient_key_cols
        )
        for as_of_date in snapshot_dates
    ]
    return union_by_name(
        count_differences(*pair, ["source", "year"]) for pair in (deaths, patients)
    )


def _filter_loaded_as_of(as_of_date: date, df: DataFrame, table_name: str) -> DataFrame:
    cutoff = datetime.combine(as_of_date, time.max, UTC)
    return require_columns(df, ["loaded_at"], table_name).filter(
        col("loaded_at") <= cutoff
    )
