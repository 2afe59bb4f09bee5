"""Save and consume the extracts in two decoupled stages that share only a directory and suffix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, year

from cohortgauge import study
from cohortgauge.functions.dates import parse_compact_date
from cohortgauge.operators.frames import alias_columns, union_by_name
from cohortgauge.operators.joins import flag_members
from cohortgauge.plans.cohort import filter_residents
from cohortgauge.plans.deaths import geography
from cohortgauge.plans.hospital import records
from cohortgauge.sources.inputs import Inputs
from cohortgauge.sources.workspace import Workspace


def save_extracts(
    inputs: Inputs, workspace: Workspace, suffix: str
) -> dict[str, DataFrame]:
    """Save the death and patient extracts with ``suffix`` and return them keyed by table name."""
    deaths = geography.filter_by_period(inputs["death_records"], study.MORTALITY_YEARS)
    patients = records.build_partitioned_extract(inputs.hospital())
    table_specs = {
        geography.snapshot_name(suffix): (deaths, ()),
        records.extract_name(suffix): (patients, records.PARTITION_COLUMNS),
    }
    return {
        name: workspace.save_table(df, name, partition_cols)
        for name, (df, partition_cols) in table_specs.items()
    }


def link_saved_extracts(
    workspace: Workspace, suffix: str, census: DataFrame
) -> DataFrame:
    """Count saved rows, distinct IDs and IDs matching a census resident, per source and year."""
    deaths = workspace.open_table(geography.snapshot_name(suffix)).select(
        lit("deaths"), year(parse_compact_date("dod")), "nhsno"
    )
    patients = workspace.open_table(records.extract_name(suffix))
    return union_by_name(
        [
            _count_membership(deaths, filter_residents(census).select("nhsno_deaths")),
            _count_membership(
                patients.select("type", "year", records.PATIENT_ID),
                filter_residents(census).select("final_nhs_number"),
            ),
        ]
    )


def _count_membership(df: DataFrame, resident_ids: DataFrame) -> DataFrame:
    key_cols = ["source", "year", "identifier"]
    identifiers = flag_members(
        df.toDF(*key_cols).groupBy(*key_cols).count(),
        resident_ids,
        "identifier",
        "known",
    )
    return identifiers.groupBy("source", "year").agg(
        *alias_columns(
            n_rows=F.sum("count"),
            n_identifiers=count("identifier"),
            n_members=count_if("known"),
        )
    )
