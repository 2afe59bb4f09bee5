"""Approximate hospital patient statistics from mergeable sketches and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from cohortgauge import study
from cohortgauge.operators.coverage import all_grains, margins
from cohortgauge.operators.frames import alias_columns
from cohortgauge.plans.hospital.coverage import COVERAGE, flag_covered
from cohortgauge.plans.hospital.records import (
    PATIENT_ID,
    age_in_days,
    select_patient_records,
    select_study_records,
)
from cohortgauge.sources.inputs import TablesByType

# Log2 sketch sizes, giving standard errors of about 0.8% (HLL) and 0.6% (Theta).
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 15
# Number of salt buckets used to spread each year's sketch merge across tasks.
_MERGE_FAN_IN = 64


def _patient_hash() -> Column:
    """Hash the patient ID, because sketches ignore empty strings, which are valid IDs here."""
    return xxhash64(PATIENT_ID)


def _list_type_years(tables: TablesByType) -> list[tuple[str, int]]:
    return [
        (activity_type, year)
        for activity_type in tables
        for year in study.ACTIVITY_YEARS[activity_type]
    ]


def _type_year_index_sql(tables: TablesByType) -> str:
    """Return SQL for the index of a record's type and year in ``_list_type_years``."""
    offsets = {
        activity_type: index - year
        for index, (activity_type, year) in enumerate(_list_type_years(tables))
    }
    cases = " ".join(
        f"WHEN '{activity_type}' THEN {offset}"
        for activity_type, offset in offsets.items()
    )
    return f"year + CASE type {cases} END"


def _explode_type_years(tables: TablesByType, *fields: str) -> Column:
    """Return a generator for ``select`` that emits one row per type and year.

    ``fields`` are SQL expressions in which ``{n}`` is replaced by the type-year index.
    """
    rows = (
        f"struct('{activity_type}' AS type, {year} AS year, {', '.join(fields).format(n=index)})"
        for index, (activity_type, year) in enumerate(_list_type_years(tables))
    )
    return expr(f"inline(array({', '.join(rows)}))")


def build_patient_sketches(tables: TablesByType, census: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of all ``patients`` and ``covered_patients`` per type and year.

    Each patient's types and years are packed into a bitmask, so a single shuffle by patient serves
    both deduplication and the census join.
    """
    type_year_mask = expr(
        f"bit_or(shiftleft(1L, {_type_year_index_sql(tables)})) AS seen"
    )
    patients = flag_covered(
        select_patient_records(tables).groupBy(PATIENT_ID).agg(type_year_mask), census
    )
    type_year_rows = _explode_type_years(tables, "getbit(seen, {n}) = 1 AS is_seen")
    flagged = patients.select(PATIENT_ID, "covered", type_year_rows).filter("is_seen")
    patient_hash = _patient_hash()
    return flagged.groupBy("type", "year").agg(
        *alias_columns(
            patients=hll_sketch_agg(patient_hash, _HLL_LG_CONFIG_K),
            covered_patients=hll_sketch_agg(
                when(col("covered"), patient_hash), _HLL_LG_CONFIG_K
            ),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate coverage by type and year, by each separately, and overall."""
    n_patients = hll_sketch_estimate(hll_union_agg("patients"))
    n_covered = hll_sketch_estimate(hll_union_agg("covered_patients"))
    grains = all_grains("type", "year")
    return COVERAGE.derive(
        margins(
            sketches,
            grains,
            hosp_in_census=least(n_covered, n_patients),
            hosp=n_patients,
        )
    )


def estimate_retention(tables: TablesByType) -> DataFrame:
    """Estimate each year's distinct patients and how many also appear in each later year."""
    salt = spark_partition_id() % _MERGE_FAN_IN
    sketches = (
        select_patient_records(tables)
        .withColumn("lane", salt)
        .groupBy("year", "lane")
        .agg(theta_sketch_agg(_patient_hash(), _THETA_LG_NOM_ENTRIES).alias("sketch"))
        .groupBy("year")
        .agg(theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).alias("sketch"))
    )
    year_pairs = (
        sketches.toDF("year_from", "sketch_from")
        .withColumn(
            "year_to", explode(sequence("year_from", lit(study.COHORT_YEARS[-1])))
        )
        .filter("year_to > year_from")
    )
    n_patients = theta_sketch_estimate("sketch_from")
    n_retained = theta_sketch_estimate(theta_intersection("sketch_from", "sketch_to"))
    return (
        year_pairs.join(sketches.toDF("year_to", "sketch_to"), "year_to")
        .select(
            "year_from",
            "year_to",
            *alias_columns(
                patients_from=n_patients, patients_both=least(n_retained, n_patients)
            ),
        )
        .withColumn("retention", try_divide("patients_both", "patients_from"))
    )


def compute_age_quantiles(
    tables: TablesByType,
    census: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute percentiles of age in days for covered and uncovered records, per type and year.

    Records are pre-aggregated by patient and birth date, with one count column per type and year,
    before the census join. The number of distinct dates then bounds both the rows per hot key and
    the final histogram, which is small enough to give exact percentiles.
    """
    count_columns = {
        f"n_{index}": index for index in range(len(_list_type_years(tables)))
    }
    birth_date_counts = (
        select_study_records(tables, PATIENT_ID, "birth_date")
        .filter(col("birth_date") != study.UNKNOWN_BIRTH_DATE)
        .withColumn("number", expr(_type_year_index_sql(tables)))
        .groupBy(PATIENT_ID, "birth_date")
        .agg(
            *(
                expr(f"count_if(number = {i}) AS {name}")
                for name, i in count_columns.items()
            )
        )
    )
    histogram = flag_covered(birth_date_counts, census).groupBy("covered", "birth_date")
    histogram = histogram.agg(
        *(expr(f"sum({name}) AS {name}") for name in count_columns)
    )
    cumulative = histogram.selectExpr(
        "covered",
        "birth_date",
        *(
            f"""try_divide(sum({name}) OVER (PARTITION BY covered ORDER BY birth_date DESC),
                           sum({name}) OVER (PARTITION BY covered)) AS share_{index}"""
            for name, index in count_columns.items()
        ),
    )
    age = age_in_days("birth_date")
    percentile_ages = [
        F.min(when(col("share") >= percentile / 100, age)) for percentile in percentiles
    ]
    return (
        cumulative.select(
            "covered", "birth_date", _explode_type_years(tables, "share_{n} AS share")
        )
        .filter("share > 0")
        .groupBy("type", "year", "covered")
        .agg(
            *alias_columns(
                percentile=lit(list(percentiles)), age_days=array(*percentile_ages)
            )
        )
        .select("type", "year", "covered", inline(arrays_zip("percentile", "age_days")))
    )
