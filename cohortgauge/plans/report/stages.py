"""The study's pipeline stages, grouped into five independent branches."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cohortgauge import study
from cohortgauge.plans.coding import eras, missingness
from cohortgauge.plans.deaths import coverage as death_coverage
from cohortgauge.plans.deaths import geography
from cohortgauge.plans.hospital import coverage as hospital_coverage
from cohortgauge.plans.hospital import records
from cohortgauge.plans.linkage import links, selection
from cohortgauge.plans.population import midyear
from cohortgauge.sources.inputs import Inputs, TablesByType
from cohortgauge.sources.resumable import ResumableOutputs, fingerprint_inputs
from cohortgauge.study import DateRange, Years


@dataclass(frozen=True)
class StudyTimeframe:
    """The death follow-up ``period``, mid-year ``years``, and years with population estimates."""

    period: DateRange
    years: Years
    benchmark_years: Years

    @property
    def mortality_years(self) -> DateRange:
        """The default years of the mortality extract, extended to cover ``period``."""
        years = [day.year for day in (*study.MORTALITY_YEARS, *self.period)]
        return DateRange(date(min(years), 1, 1), date(max(years), 12, 31))


@dataclass(frozen=True)
class Delivery:
    """All study inputs, with the date ``suffix`` for extract names and the study timeframe."""

    suffix: str
    times: StudyTimeframe
    census: DataFrame
    linkage: DataFrame
    deaths: DataFrame
    postcodes: DataFrame
    estimates: DataFrame
    hospital: TablesByType
    extras: TablesByType

    @classmethod
    def open(cls, inputs: Inputs, suffix: str, timeframe: StudyTimeframe) -> "Delivery":
        """Load every input and validate its columns, so that an invalid input fails fast."""
        coded_tables, coding_tables = inputs.coding()
        return cls(
            suffix,
            timeframe,
            census=inputs["census_linked"],
            linkage=inputs["linkage_info"],
            deaths=inputs["death_records"],
            postcodes=inputs["postcode_lookup"],
            estimates=inputs["pop_estimates"],
            hospital={**coded_tables, "ae": inputs["hes_ae"]},
            extras=coding_tables,
        )

    def name(self) -> str:
        """Return the fingerprint that identifies this delivery."""
        tables = [
            self.census,
            self.linkage,
            self.deaths,
            self.postcodes,
            self.estimates,
        ]
        return fingerprint_inputs(
            self.suffix, [*tables, *self.hospital.values(), *self.extras.values()]
        )


def death_strand(delivery: Delivery, outputs: ResumableOutputs) -> None:
    """Save the mortality extract, log its postcode linkage rates and publish death coverage."""
    period = delivery.times.period
    extract_period = delivery.times.mortality_years
    snapshot = geography.filter_by_period(delivery.deaths, extract_period)
    table_name = geography.snapshot_name(delivery.suffix, extract_period)
    deaths = outputs.table("mortality_extract", snapshot, table_name)
    geography.log_linkage_rates(deaths, delivery.postcodes, period)

    outputs = outputs.depending_on(period)
    cells = death_coverage.cells(deaths, delivery.postcodes, delivery.census, period)
    cells = outputs.csv("death_coverage_cells", cells, death_coverage.CELLS_ORDER)
    outputs.csv("death_coverage_summary", death_coverage.summarise_coverage(cells))
    outputs.csv("death_coverage_by_month", death_coverage.by_month(cells))


def hospital_strand(delivery: Delivery, outputs: ResumableOutputs) -> None:
    """Save the patient extract and publish hospital coverage from it."""
    df = records.build_partitioned_extract(delivery.hospital)
    table_name = records.extract_name(delivery.suffix)
    extract = outputs.table(
        "activity_extract", df, table_name, records.PARTITION_COLUMNS
    )
    outputs.csv(
        "hospital_coverage",
        hospital_coverage.compute_coverage_by_type(extract, delivery.census),
    )
    outputs.csv(
        "hospital_coverage_by_age",
        hospital_coverage.compute_coverage_by_age(extract, delivery.census),
    )


def selection_strand(delivery: Delivery, outputs: ResumableOutputs) -> None:
    """Publish the sample flow and the member counts by linkage priority and match key."""
    outputs.csv("sample_flow", selection.compute_cohort_flow(delivery.census))
    by_priority = links.count_english_members_by(
        delivery.census, delivery.linkage, "priority"
    )
    outputs.csv("linkage_by_priority", by_priority, order_by=["priority"])
    by_match_key = links.count_english_members_by(
        delivery.census, delivery.linkage, "key_seq"
    )
    outputs.csv("linkage_by_matchkey", by_match_key)


def population_strand(delivery: Delivery, outputs: ResumableOutputs) -> None:
    """Publish the mid-year counts, check their join to the estimates and publish coverage."""
    years = sorted(set(delivery.times.years))
    counts = midyear.counts(delivery.census, delivery.linkage, years)
    counts = outputs.depending_on(years).csv(
        "midyear_population", counts, midyear.CELL_KEY
    )
    midyear.log_headcounts(counts)

    benchmark_years = [year for year in years if year in delivery.times.benchmark_years]
    cells = midyear.build_benchmark_cells(counts, delivery.estimates, benchmark_years)
    midyear.log_join_checks(cells)
    outputs.depending_on(benchmark_years).csv(
        "population_coverage", midyear.coverage(cells)
    )


def coding_strand(delivery: Delivery, outputs: ResumableOutputs) -> None:
    """Publish the yearly rates of missing diagnosis and procedure codes."""
    coded_tables = {kind: delivery.hospital[kind] for kind in delivery.extras}
    coding_df = eras.union_coding_rows(coded_tables, delivery.extras)
    outputs.csv("coding_missingness", missingness.compute_yearly_rates(coding_df))


PIPELINE_BRANCHES = (
    death_strand,
    hospital_strand,
    selection_strand,
    population_strand,
    coding_strand,
)
