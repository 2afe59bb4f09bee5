"""Jobs for death register processing and cohort death coverage.

The ``period`` option filters deaths to an inclusive date range.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortgauge import study
from cohortgauge.functions.categories import if_else
from cohortgauge.plans.deaths import (
    breakdowns,
    coverage,
    delays,
    geography,
    quality,
    register,
    relinking,
)
from cohortgauge.sources.csv import import_csv
from cohortgauge.sources.inputs import Inputs, Source
from cohortgauge.sources.schemas import require_columns
from cohortgauge.sources.workspace import Workspace, read_saved_table
from cohortgauge.study import FOLLOW_UP, DateRange

DATE_BASES = ("dod", "dor")
SNAPSHOT_DAY = date.fromisoformat(study.SNAPSHOT_SUFFIX)
MID_2023 = datetime(2023, 7, 1, tzinfo=UTC)


def _load_linkage_inputs(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs(spark, source)
    return inputs["death_records"], inputs["postcode_lookup"], inputs["census_linked"]


def _cells(spark: SparkSession, source: Source, period: DateRange) -> DataFrame:
    return coverage.cells(*_load_linkage_inputs(spark, source), period)


def mortality_extract(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    period: DateRange = study.MORTALITY_YEARS,
    basis: str = "dod",
    suffix: str = study.SNAPSHOT_SUFFIX,
) -> DataFrame:
    """Save deaths in the study years as a dated snapshot table for reproducibility.

    ``basis`` is ``dod`` to filter by date of death or ``dor`` by date of registration. Rows are
    saved unmodified. A rerun overwrites only the snapshot with this ``suffix``.
    """
    if basis not in DATE_BASES:
        raise ValueError(f"basis must be one of {DATE_BASES}, not {basis!r}")
    deaths = require_columns(
        Inputs(spark, source)["death_records"], [basis], "death_records"
    )
    snapshot = geography.filter_by_period(deaths, period, basis)
    return Workspace(spark, output).save_table(
        snapshot, geography.snapshot_name(suffix, period)
    )


def deaths_with_geography(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Enrich follow-up deaths with country, region and urban-rural class by postcode."""
    inputs = Inputs(spark, source)
    return geography.with_geography(
        inputs["death_records"], inputs["postcode_lookup"], period
    )


def lookup_linkage_rate(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Compute the yearly share of deaths matched to a country; coverage excludes the rest."""
    inputs = Inputs(spark, source)
    return geography.compute_linkage_rate(
        inputs["death_records"], inputs["postcode_lookup"], period
    )


def death_coverage_cells(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    period: DateRange = FOLLOW_UP,
) -> DataFrame:
    """Export cohort coverage of English deaths by age, sex, year and month as CSV."""
    cells = _cells(spark, source, period)
    return Workspace(spark, output).save_csv(
        cells, "death_coverage_cells", coverage.CELLS_ORDER
    )


def death_coverage_summary(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    period: DateRange = FOLLOW_UP,
    cells_csv: str | None = None,
) -> DataFrame:
    """Export death coverage overall, by year, by sex, and by sex and age band as CSV.

    If ``cells_csv`` is set, read the output of ``death_coverage_cells`` instead of ``source``.
    In that case ``period`` is ignored and the cells keep the period they were computed for.
    """
    if cells_csv:
        cells = import_csv(spark, cells_csv, coverage.CELLS_SCHEMA)
    else:
        cells = _cells(spark, source, period)
    return Workspace(spark, output).save_csv(
        coverage.summarise_coverage(cells), "death_coverage_summary"
    )


def death_coverage_by_month(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    period: DateRange = FOLLOW_UP,
) -> DataFrame:
    """Export the monthly death coverage time series as CSV."""
    monthly = coverage.by_month(_cells(spark, source, period))
    return Workspace(spark, output).save_csv(monthly, "death_coverage_by_month")


def death_coverage_by_year(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Compute yearly death coverage to track its decline as the closed cohort ages."""
    return coverage.pooled(_cells(spark, source, period), "dodyr")


def death_coverage_by_year_sex(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Compute death coverage by year and raw sex code."""
    return coverage.pooled(_cells(spark, source, period), "sex", "dodyr")


def death_coverage_by_age_year_sex(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Compute death coverage by sex code, year and ten-year age band."""
    return coverage.pooled(_cells(spark, source, period), "sex", "dodyr", "age_grp")


def death_coverage_by_age_sex(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Compute coverage of male and female deaths by age band over the whole follow-up period."""
    return coverage.aggregate_by_age_and_sex(_cells(spark, source, period))


def death_chart_series(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Return labelled data points, as percentages, for the three death coverage charts."""
    return coverage.chart_series(_cells(spark, source, period), period)


def death_coverage_by_area(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Compute death coverage by region and urban-rural class."""
    return breakdowns.compute_coverage_by_area(
        *_load_linkage_inputs(spark, source), period
    )


def death_coverage_rolling(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Compute monthly death coverage with a rolling 12-month rate and a prior-year comparison."""
    return breakdowns.compute_rolling_coverage(
        *_load_linkage_inputs(spark, source), period
    )


def uncovered_death_reasons(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Count English deaths not covered by the cohort, by year and exclusion reason."""
    return breakdowns.count_uncovered_by_reason(
        *_load_linkage_inputs(spark, source), period
    )


def death_coverage_model(
    spark: SparkSession, source: Source, *, period: DateRange = FOLLOW_UP
) -> DataFrame:
    """Estimate the adjusted effects of age, sex and year on the odds that a death is covered."""
    return breakdowns.fit_coverage_model(*_load_linkage_inputs(spark, source), period)


def unidentified_death_linkage(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Link deaths without a usable identifier by date, age, sex and region; recompute coverage.

    The linkage result for each such death is saved to the ``unidentified_death_links`` table.
    Returns one row per year with counts of English ``deaths``, deaths ``covered`` by identifier,
    ``unidentified`` deaths, and deaths ``relinked`` with a probability of at least ``threshold``.
    ``relinked_residents`` counts the residents among those links, while ``expected_residents``
    estimates residents by summing all probabilities. Coverage is reported on all three bases.
    """
    deaths, postcodes, census = _load_linkage_inputs(spark, source)
    features = relinking.build_linkage_features(deaths, postcodes, census)
    links = relinking.link(
        features, relinking.find_unmatched_census_deaths(census, deaths), threshold
    )
    saved_links = Workspace(spark, output).save_table(links, "unidentified_death_links")
    return relinking.compute_coverage_by_year(features, saved_links)


def death_csv_hand_off(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Export the register as CSV for a downstream stage and return the data as read back."""
    deaths = Inputs(spark, source)["death_records"].select(
        "death_id", *register.VALUE_COLUMNS
    )
    return Workspace(spark, output).save_csv(deaths, "death_records")


def death_records_quarantine(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Split records into ``deaths_clean`` and ``deaths_quarantine`` and return their statuses."""
    inputs = Inputs(spark, source)
    validated = quality.validate_deaths(
        inputs["death_records"], inputs["postcode_lookup"]
    )
    tables = ["deaths_clean", "deaths_quarantine"]
    routed = validated.withColumn(
        "part", if_else(col("status") == quality.VALID_STATUS, *tables)
    )
    clean, quarantined = Workspace(spark, output).save_split(routed, "part", tables)
    return clean.unionByName(quarantined).select("death_id", "status", "copies")


def death_date_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List identifiers with death record discrepancies between the linked census and register."""
    inputs = Inputs(spark, source)
    return quality.reconcile_dates(inputs["census_linked"], inputs["death_records"])


def registration_delay_triangle(spark: SparkSession, source: Source) -> DataFrame:
    """Build the registration delay triangle, which indicates how incomplete recent years are."""
    return delays.build_delay_triangle(
        delays.count_by_delay(Inputs(spark, source)["death_records"])
    )


def death_registration_nowcast(
    spark: SparkSession, source: Source, *, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Estimate each month's final death count, adjusting for late registrations.

    For each month, ``completeness`` is the estimated share ``registered`` before the month of
    ``as_of``, and ``expected_deaths`` is the implied total.
    """
    return delays.nowcast_deaths(
        delays.count_by_delay(Inputs(spark, source)["death_records"]), as_of
    )


def death_register_upsert(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge late registrations, corrections and cancellations into the saved register.

    The first run in an ``output`` folder performs the initial load; later runs are incremental.
    """
    inputs = Inputs(spark, source)
    deaths = inputs["death_records"]
    updates = inputs["death_updates"]
    death_register = register.DeathRegister(Workspace(spark, output), deaths)
    death_register.merge(updates)
    return death_register.read()


def death_register_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Save the full version history of each death record to support point-in-time queries."""
    inputs = Inputs(spark, source)
    versions = register.build_version_history(
        inputs["death_records"], inputs["death_updates"]
    )
    return Workspace(spark, output).save_table(versions, "death_register_history")


def death_register_as_of(
    spark: SparkSession,
    source: Source,
    *,
    moment: datetime = MID_2023,
    history_table: str | None = None,
    saved_in: str | None = None,
) -> DataFrame:
    """Return a snapshot of the register as of ``moment``, for reproducing earlier analyses.

    If ``history_table`` is set, read the table saved by ``death_register_history`` instead of
    ``source``. It is read from the output folder ``saved_in`` if given, otherwise the catalog.
    """
    if history_table:
        return register.get_snapshot_as_of(
            read_saved_table(spark, saved_in, history_table), moment
        )
    inputs = Inputs(spark, source)
    versions = register.build_version_history(
        inputs["death_records"], inputs["death_updates"]
    )
    return register.get_snapshot_as_of(versions, moment)


def death_count_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the originally reported monthly death counts with the counts after updates."""
    inputs = Inputs(spark, source)
    return register.count_revisions(inputs["death_records"], inputs["death_updates"])
