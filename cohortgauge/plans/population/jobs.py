"""Jobs for cohort population counts, mortality and coverage of the estimated population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cohortgauge.plans.cohort import get_distinct_member_demographics
from cohortgauge.plans.population import (
    benchmark,
    controls,
    emigration,
    leavers,
    midyear,
    mortality,
)
from cohortgauge.sources.csv import import_csv
from cohortgauge.sources.inputs import Inputs, Source
from cohortgauge.sources.schemas import SCHEMAS
from cohortgauge.sources.scratch import checkpoint_eagerly
from cohortgauge.sources.workspace import Workspace
from cohortgauge.study import BENCHMARK_YEARS, COHORT_YEARS, Years


def _load_benchmark_cells(
    spark: SparkSession,
    source: Source,
    estimates_csv: str | None = None,
    midyear_csv: str | None = None,
    years: Years = BENCHMARK_YEARS,
) -> DataFrame:
    inputs = Inputs(spark, source)
    if midyear_csv:
        counts = import_csv(spark, midyear_csv, midyear.COUNTS_SCHEMA)
    else:
        counts = midyear.counts(inputs["census_linked"], inputs["linkage_info"], years)
    if estimates_csv:
        estimates = import_csv(spark, estimates_csv, SCHEMAS["pop_estimates"])
    else:
        estimates = inputs["pop_estimates"]
    return midyear.build_benchmark_cells(counts, estimates, years)


def midyear_population(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    years: Years = COHORT_YEARS,
) -> DataFrame:
    """Write counts of members alive each 30 June by age, sex and country to CSV; log headcounts."""
    inputs = Inputs(spark, source)
    counts = midyear.counts(inputs["census_linked"], inputs["linkage_info"], years)
    saved = Workspace(spark, output).save_csv(
        counts, "midyear_population", midyear.CELL_KEY
    )
    midyear.log_headcounts(saved)
    return saved


def midyear_control_totals(
    spark: SparkSession, source: Source, *, years: Years = COHORT_YEARS
) -> DataFrame:
    """Compute yearly headcounts with control totals that show the inflation from duplicates."""
    inputs = Inputs(spark, source)
    return midyear.compute_control_totals(
        inputs["census_linked"], inputs["linkage_info"], years
    )


def population_benchmark_cells(
    spark: SparkSession,
    source: Source,
    *,
    estimates_csv: str | None = None,
    midyear_csv: str | None = None,
    years: Years = BENCHMARK_YEARS,
) -> DataFrame:
    """Join each mid-year cohort cell to its population estimate and log any mismatches.

    ``estimates_csv`` overrides the estimates in ``source``. ``midyear_csv`` supplies the output of
    ``midyear_population``, so the cohort counts are not recomputed.
    """
    cells = checkpoint_eagerly(
        _load_benchmark_cells(spark, source, estimates_csv, midyear_csv, years)
    )
    midyear.log_join_checks(cells)
    return cells


def benchmark_join_checks(
    spark: SparkSession, source: Source, *, years: Years = BENCHMARK_YEARS
) -> DataFrame:
    """Check that joining the estimates added no rows and gave every cohort cell a denominator."""
    return midyear.check_benchmark_join(
        _load_benchmark_cells(spark, source, years=years)
    )


def population_coverage(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    estimates_csv: str | None = None,
    midyear_csv: str | None = None,
    years: Years = BENCHMARK_YEARS,
) -> DataFrame:
    """Write England's living cohort as a percentage of the population, with subtotals, to CSV.

    See ``population_benchmark_cells`` for the CSV inputs.
    """
    cells = population_benchmark_cells(
        spark, source, estimates_csv=estimates_csv, midyear_csv=midyear_csv, years=years
    )
    return Workspace(spark, output).save_csv(
        midyear.coverage(cells), "population_coverage"
    )


def population_coverage_matched_cells(
    spark: SparkSession, source: Source, *, years: Years = BENCHMARK_YEARS
) -> DataFrame:
    """Compute population coverage over cells that have an estimate, so no subtotal is null."""
    cells = _load_benchmark_cells(spark, source, years=years)
    return midyear.coverage(cells.filter("population IS NOT NULL"))


def population_chart_series(
    spark: SparkSession, source: Source, *, years: Years = BENCHMARK_YEARS
) -> DataFrame:
    """Build the labelled data series for the four population coverage charts."""
    return midyear.chart_series(
        midyear.coverage(_load_benchmark_cells(spark, source, years=years))
    )


def population_coverage_full_benchmark(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Compute coverage of the full estimate, including ages with no members in the denominator."""
    inputs = Inputs(spark, source)
    cells = benchmark.aggregate_member_cells(
        get_distinct_member_demographics(inputs["census_linked"])
    )
    return benchmark.compute_full_benchmark_coverage(cells, inputs["pop_estimates"])


def emigration_adjusted_coverage(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Estimate emigration from England using the traced sample, and adjust coverage for it.

    Returns one row per living member and year, with the probability ``p_left`` and that year's
    coverage excluding expected emigrants. The probabilities are saved to the ``cohort_leavers``
    table. Yearly member and emigrant totals are written to CSV, along with unadjusted and adjusted
    coverage.
    """
    inputs = Inputs(spark, source)
    workspace = Workspace(spark, output)
    estimates = inputs["pop_estimates"]
    tracing = inputs["emigration_tracing"]
    member_years = leavers.build_member_years(
        inputs["census_linked"], inputs.hospital(), tracing
    )
    scored = workspace.save_table(
        leavers.with_emigration_probability(member_years), "cohort_leavers"
    )
    report = leavers.compute_yearly_coverage(scored, estimates)
    report = workspace.save_csv(report, "emigration_adjusted_coverage", ["year"])
    coverage_by_year = broadcast(report.select("year", "coverage"))
    return scored.join(coverage_by_year, "year").select(*scored.columns, "coverage")


def emigration_from_silence(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    use_tracing: bool = True,
) -> DataFrame:
    """Estimate emigration from inactivity in hospital records, without requiring a traced sample.

    Each member's probabilities are saved to the ``cohort_emigration`` table. The result extends
    ``population_coverage_full_benchmark`` with ``expected_emigrants`` (the sum of probabilities),
    ``probable_emigrants`` (members with probability above 0.5), and ``adjusted_census`` and
    ``adjusted_coverage``, which exclude expected emigrants. If ``use_tracing`` is set and ``source``
    has ``emigration_tracing``, the probabilities are calibrated on it; otherwise they tend to be
    too high.
    """
    inputs = Inputs(spark, source)
    estimates = inputs["pop_estimates"]
    tracing = inputs.optional("emigration_tracing") if use_tracing else None
    scored = emigration.score_members(
        inputs["census_linked"], inputs.hospital(), tracing
    )
    saved = Workspace(spark, output).save_table(scored, "cohort_emigration")
    return emigration.compute_adjusted_coverage(saved, estimates)


def raking_weights(
    spark: SparkSession, source: Source, *, sweeps: int = 50
) -> DataFrame:
    """Compute yearly weights that rake the cohort to the population by age, sex and country."""
    inputs = Inputs(spark, source)
    return benchmark.rake_cell_weights(
        inputs["census_linked"], inputs["pop_estimates"], sweeps
    )


def dual_system_population(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the census-day population, including people in neither census nor hospital data."""
    inputs = Inputs(spark, source)
    return benchmark.compute_dual_system_estimate(
        inputs["census_linked"], inputs.hospital()
    )


def person_years_mortality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute person-years of follow-up and mortality rates by year, sex and attained age band."""
    return mortality.compute_person_years(Inputs(spark, source)["census_linked"])


def cohort_life_table(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cohort's life expectancy by sex and age, for comparison with national tables."""
    return mortality.build_life_table(person_years_mortality(spark, source))


def standardised_mortality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute age-standardised mortality rates for comparison across years and regions."""
    inputs = Inputs(spark, source)
    return mortality.compute_standardised_rates(
        inputs["census_linked"], inputs["pop_estimates"]
    )


def mortality_rate_model(spark: SparkSession, source: Source) -> DataFrame:
    """Model expected deaths by age, sex, region and year to detect gaps in death linkage."""
    return mortality.expected_deaths(Inputs(spark, source)["census_linked"])


def matched_death_controls(
    spark: SparkSession, source: Source, *, n_controls: int = 5, seed: int = 0
) -> DataFrame:
    """Sample surviving controls for each deceased member, matched on birth year, sex and region.

    Each case is sampled independently, so a member may be a control for several cases and may
    later become a case.
    """
    return controls.sample_matched_controls(
        Inputs(spark, source)["census_linked"], n_controls, seed
    )
