"""Death, hospital and population coverage in a common set of age bands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortgauge.functions.categories import Bands
from cohortgauge.functions.measures import strict_sum, total
from cohortgauge.operators.coverage import Rate
from cohortgauge.operators.frames import alias_columns, union_by_name
from cohortgauge.plans.deaths import coverage as death_coverage
from cohortgauge.plans.hospital import records
from cohortgauge.plans.hospital.coverage import flag_covered
from cohortgauge.plans.population import midyear
from cohortgauge.sources.inputs import Inputs

COVERAGE = Rate("covered", "total")


def compute_coverage_by_age(inputs: Inputs) -> DataFrame:
    """Return additive ``covered`` and ``total`` counts with ``source``, ``year`` and ``age``."""
    census = inputs["census_linked"]
    deaths = death_coverage.cells(
        inputs["death_records"], inputs["postcode_lookup"], census
    )
    midyear_counts = midyear.counts(census, inputs["linkage_info"]).filter(
        "country = 'England'"
    )
    population = midyear.build_benchmark_cells(midyear_counts, inputs["pop_estimates"])
    patient_extract = records.select_extract_columns(
        records.select_patient_records(inputs.hospital(), "dob_hes")
    )
    patients = flag_covered(records.get_youngest_ages(patient_extract), census)
    sources = [
        deaths.selectExpr(
            "'deaths'", "dodyr", "ageinyrs", "deaths_in_census", "deaths"
        ),
        population.selectExpr("'population'", "year", "age", "census", "population"),
        patients.selectExpr("type", "year", "age", "int(covered)", "1"),
    ]
    return union_by_name(
        df.toDF("source", "year", "age", "covered", "total") for df in sources
    )


def aggregate_by_age_band(coverage_by_age: DataFrame, bands: Bands) -> DataFrame:
    """Aggregate coverage counts by age band. Any null population makes its band's total null."""
    age = col("age")
    band_cols = alias_columns(band=bands.label(age), lower_age=bands.lower(age))
    agg_exprs = alias_columns(covered=total("covered"), total=strict_sum("total"))
    return COVERAGE.derive(
        coverage_by_age.groupBy("source", "year", *band_cols).agg(*agg_exprs)
    )
