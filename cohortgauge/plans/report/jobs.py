"""Jobs that span all subject areas of the study."""

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cohortgauge import study
from cohortgauge.functions.categories import Bands
from cohortgauge.operators.frames import create_literal_df, union_by_name
from cohortgauge.plans.deaths import coverage as death_coverage
from cohortgauge.plans.deaths import jobs as deaths
from cohortgauge.plans.population import jobs as population
from cohortgauge.plans.report import age_bands, follow_up, hand_over, release, snapshots
from cohortgauge.plans.report.stages import PIPELINE_BRANCHES, Delivery, StudyTimeframe
from cohortgauge.sources import filesystem
from cohortgauge.sources.inputs import Inputs, Source
from cohortgauge.sources.resumable import ResumableOutputs
from cohortgauge.sources.workspace import Workspace
from cohortgauge.study import DateRange, Years

LIFE_STAGES = Bands(
    (0, 1, 11, 25, 65, 85), ("infant", "child", "youth", "adult", "older", "oldest")
)
END_OF_2020 = date(2020, 12, 31)
# Placeholder secret for trial runs, which write only to the scratch directory.
_TRIAL_SECRET = "trial run, not for release"

logger = logging.getLogger(__name__)


def full_study_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    suffix: str = study.SNAPSHOT_SUFFIX,
    period: DateRange = study.FOLLOW_UP,
    years: Years = study.COHORT_YEARS,
    benchmark_years: Years = study.BENCHMARK_YEARS,
    resume: bool = True,
) -> DataFrame:
    """Run the full study, save two extracts and eleven CSV results, and return the manifest.

    Deaths are followed up over ``period``, and the mortality extract is extended to cover it. Living
    members are counted for ``years`` and compared with estimates for those in ``benchmark_years``.

    A rerun with the same ``output``, ``suffix`` and input files recomputes only the outputs that
    are incomplete or whose period or years have changed. A change to any input file's path, size or
    modification time invalidates all outputs. Failed postcode and benchmark checks are logged and
    do not stop the run.
    """
    timeframe = StudyTimeframe(period.checked(), years, benchmark_years)
    delivery = Delivery.open(Inputs(spark, source), suffix, timeframe)
    outputs = ResumableOutputs(Workspace(spark, output), delivery.name(), resume)
    # Run the branches concurrently to keep the cluster busy while one writes a small result.
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(branch), delivery, outputs)
            for branch in PIPELINE_BRANCHES
        ]
    for future in futures:
        future.result()
    schema = "output_name string, kind string, n_rows bigint"
    return create_literal_df(spark, sorted(outputs.manifest), schema)


def extended_follow_up(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    period: DateRange = study.EXTENDED_FOLLOW_UP,
    years: Years = study.EXTENDED_YEARS,
) -> DataFrame:
    """Extend death coverage and mid-year counts to the given period and years in a single run.

    Writes the postcode linkage rates, the three death coverage tables and the mid-year counts as
    CSVs named after their respective jobs, and returns a yearly summary.
    """
    workspace = Workspace(spark, output)
    linkage_rates = deaths.lookup_linkage_rate(spark, source, period=period)
    midyear_counts = population.midyear_population(
        spark, source, output=workspace.root, years=years
    )
    death_cells = deaths.death_coverage_cells(
        spark, source, output=workspace.root, period=period
    )
    workspace.save_csv(
        death_coverage.summarise_coverage(death_cells), "death_coverage_summary"
    )
    workspace.save_csv(death_coverage.by_month(death_cells), "death_coverage_by_month")
    linkage_rates = workspace.save_csv(linkage_rates, "lookup_linkage_rate")
    return follow_up.build_overview(linkage_rates, death_cells, midyear_counts, years)


def chart_series(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    period: DateRange = study.FOLLOW_UP,
    years: Years = study.BENCHMARK_YEARS,
) -> DataFrame:
    """Write the data points for all seven report charts to one CSV for use in any plotting tool."""
    series_by_subject = {
        "deaths": deaths.death_chart_series(spark, source, period=period),
        "population": population.population_chart_series(spark, source, years=years),
    }
    points = union_by_name(
        series.select(lit(subject).alias("subject"), "*")
        for subject, series in series_by_subject.items()
    )
    return Workspace(spark, output).save_csv(points, "chart_series")


def coverage_by_age_bands(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    bands: Bands = LIFE_STAGES,
) -> DataFrame:
    """Write yearly death, hospital and population coverage for the given age bands to one CSV."""
    report = age_bands.aggregate_by_age_band(
        age_bands.compute_coverage_by_age(Inputs(spark, source)), bands
    )
    sort_cols = ["source", "year", "lower_age"]
    return Workspace(spark, output).save_csv(report, "coverage_by_age_bands", sort_cols)


def study_extracts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    suffix: str = study.SNAPSHOT_SUFFIX,
) -> DataFrame:
    """Save the death and patient extracts for downstream runs and return their row counts."""
    extracts = hand_over.save_extracts(
        Inputs(spark, source), Workspace(spark, output), suffix
    )
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in extracts.items()
    )


def saved_extract_hand_over(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    suffix: str = study.SNAPSHOT_SUFFIX,
    save: bool = True,
) -> DataFrame:
    """Save both extracts, read them back and count the matched residents per year.

    If ``save`` is false, reuse the extracts that ``study_extracts`` wrote to ``output`` in any
    earlier process. In that case only the census is read from ``source``.
    """
    inputs = Inputs(spark, source)
    workspace = Workspace(spark, output)
    census = inputs["census_linked"]
    if save:
        hand_over.save_extracts(inputs, workspace, suffix)
    return hand_over.link_saved_extracts(workspace, suffix, census)


def extract_snapshot_changes(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    earlier: date = END_OF_2020,
    later: date = deaths.SNAPSHOT_DAY,
) -> DataFrame:
    """Diff the extract snapshots for two dates to identify which years need reprocessing.

    Snapshots already in ``output`` with a matching date suffix are read unchanged. A missing
    snapshot is first built from the ``source`` rows loaded by the end of that day (UTC) and saved.
    For each source and year, ``n_earlier + n_added - n_removed`` equals ``n_later``.
    """
    snapshot_dates = DateRange(earlier, later).checked()
    return snapshots.diff_snapshots(
        Inputs(spark, source), Workspace(spark, output), snapshot_dates
    )


def pseudonymised_cohort_release(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    secret: str | None = None,
    secret_file: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Release pseudonymised members and hospital records, suppressing rare quasi-identifiers.

    The tables ``released_members`` and ``released_records`` join on ``pseudonym`` and atomically
    replace any earlier release. Birth year, sex and region are retained only where at least ``k``
    members share the combination. Releases can be linked only if they use the same secret. Pass it
    as ``secret``, or use ``secret_file`` to keep it off the command line. It may be omitted only
    for a trial run (no ``output``).
    """
    if secret_file:
        secret = filesystem.read_text(spark, secret_file).strip()
    if secret is None:
        if output:
            raise ValueError("a release needs a secret or a secret file")
        logger.warning(
            "no secret was given, so anyone can recompute this trial's pseudonyms"
        )
        secret = _TRIAL_SECRET
    workspace = Workspace(spark, output)
    released_members = release.save_release(
        Inputs(spark, source), workspace, secret.encode(), k
    )
    logger.info(
        "the folder to hand over is %s", workspace.versions(release.RELEASE).current
    )
    return released_members
