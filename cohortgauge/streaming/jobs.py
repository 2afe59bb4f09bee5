"""Streaming jobs that incrementally update a saved table as input files arrive.

Each job processes new files in micro-batches of about ``batch_bytes`` and returns its table.
Rerun with the same ``output`` to resume from the checkpoint, including after a failure, or pass
``every`` to keep the job running with that trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortgauge.plans.coding import eras, missingness
from cohortgauge.plans.deaths import breakdowns
from cohortgauge.plans.deaths.register import DeathRegister
from cohortgauge.plans.hospital import coverage
from cohortgauge.sources.inputs import StreamingInputs, Inputs, Source
from cohortgauge.sources.workspace import Workspace
from cohortgauge.streaming import monitors
from cohortgauge.streaming.runner import StreamRunner, cached

BATCH_BYTES = 256 * 2**30


def stream_death_coverage(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update monthly death coverage, including registrations arriving years late."""
    inputs = Inputs(spark, source)
    streams = StreamingInputs(spark, source, batch_bytes)
    deaths = streams["death_records"]
    snapshot = streams.so_far("death_records")
    covered_ids = breakdowns.get_covered_identifiers(inputs["census_linked"])
    with cached(covered_ids):
        return StreamRunner(
            Workspace(spark, output), "live_death_coverage", every
        ).accumulate(
            monitors.deduplicate_english_deaths(
                deaths, snapshot, inputs["postcode_lookup"]
            ),
            count=lambda new_deaths: breakdowns.compute_monthly_coverage(
                new_deaths, covered_ids
            ),
            keys=["death_month"],
            sums=["deaths", "covered"],
            finish=breakdowns.COVERAGE.derive,
        )


def stream_death_updates(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Merge registrations, corrections and cancellations into the register in any arrival order."""
    workspace = Workspace(spark, output)
    name = "live_death_register"
    updates = StreamingInputs(spark, source, batch_bytes)["death_updates"]
    register = DeathRegister(workspace, Inputs(spark, source)["death_records"], name)
    runner = StreamRunner(workspace, name, every)
    # The merge is idempotent, so replayed batches need no special handling.
    runner.run(updates, "append", lambda batch_df, _: register.merge(batch_df))
    return register.read()


def stream_deaths_after_admission(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    days: int = 30,
    lanes: int = 8,
) -> DataFrame:
    """Join each death to admissions up to ``days`` days before it, regardless of arrival order.

    Each identifier's admissions are salted into ``lanes`` buckets: by date, or by record ID if the
    identifier is a hot key when the stream first starts. Each death is replicated to the buckets
    that could contain a match. Neither ``days`` nor ``lanes`` can change once the stream has run.
    """
    if days < 0 or lanes < 1:
        raise ValueError("days cannot be negative, and there must be at least one lane")
    streams = StreamingInputs(spark, source, batch_bytes)
    deaths = streams["death_records"]
    admissions = streams["hes_apc"]
    snapshot = streams.so_far("hes_apc")
    runner = StreamRunner(
        Workspace(spark, output), "live_deaths_after_admission", every
    )
    runner.pin(days=days, lanes=lanes)
    hot_keys = runner.settle(
        "shared_identifiers", lambda: monitors.shared_identifiers(snapshot)
    )
    joined = monitors.join_deaths_to_admissions(
        deaths, admissions, days, lanes, hot_keys
    )
    return runner.append(joined, "append")


def stream_activity_extract(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append deduplicated rows from the three hospital streams to the patient extract."""
    tables = StreamingInputs(spark, source, batch_bytes).hospital()
    runner = StreamRunner(Workspace(spark, output), "live_hospital_extract", every)
    return runner.append(monitors.deduplicate_extract_rows(tables), "update")


def stream_hospital_coverage(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update yearly coverage by age group, reclassifying patients when their minimum age drops."""
    covered_ids = coverage.covered_identifiers(Inputs(spark, source)["census_linked"])
    tables = StreamingInputs(spark, source, batch_bytes).hospital()
    with cached(covered_ids):
        return StreamRunner(
            Workspace(spark, output), "live_hospital_coverage", every
        ).accumulate(
            monitors.detect_age_transitions(tables),
            count=lambda transitions: monitors.compute_patient_count_deltas(
                transitions, covered_ids
            ),
            keys=["type", "year", "age_11"],
            sums=["hosp_in_census", "hosp"],
            finish=lambda totals: coverage.COVERAGE.derive(totals.filter("hosp > 0")),
        )


def stream_weekly_activity(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    late_after_days: int = 90,
) -> DataFrame:
    """Count hospital records by activity week, including how many were reported late."""
    tables = StreamingInputs(spark, source, batch_bytes).hospital()
    runner = StreamRunner(Workspace(spark, output), "live_weekly_activity", every)
    # Skip bucketing for frequent small batches, which would rewrite a whole bucket per record.
    n_buckets = runner.settle(
        "bundles", lambda: None if every else monitors.bundles_per_week(spark)
    )
    return runner.accumulate(
        monitors.deduplicate_activity(tables, late_after_days, n_buckets),
        count=monitors.weekly_counts,
        keys=["type", "week_start"],
        sums=["records", "unidentified", "late_records"],
    )


def stream_coding_missingness(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Monitor missing diagnosis and procedure codes as files from both eras arrive."""
    coding_rows = eras.union_coding_rows(
        *StreamingInputs(spark, source, batch_bytes).coding()
    )
    runner = StreamRunner(Workspace(spark, output), "live_coding_missingness", every)
    return runner.replace(missingness.compute_observed_rates(coding_rows))
