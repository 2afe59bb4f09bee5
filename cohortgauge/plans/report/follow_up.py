"""Yearly overview of a follow-up period, built from death coverage and mid-year counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgauge.functions.measures import total
from cohortgauge.operators.frames import create_literal_df, alias_columns, union_by_name
from cohortgauge.plans.deaths.coverage import COVERAGE
from cohortgauge.study import Years


def build_overview(
    linkage_rates: DataFrame,
    death_cells: DataFrame,
    midyear_counts: DataFrame,
    years: Years,
) -> DataFrame:
    """Summarise members ``alive``, postcode ``linkage_rate`` and death coverage by year.

    Returns one row for each year in ``years`` and each recorded year of death, including null.
    ``alive`` is null only for years that were not requested.
    """
    year_spine = create_literal_df(
        midyear_counts.sparkSession, [(year, 0) for year in years], "year int, n bigint"
    )
    death_metrics = union_by_name(
        [
            linkage_rates.select("dodyr", "linkage_rate"),
            death_cells.select("dodyr", "deaths", "deaths_in_census"),
        ]
    )
    combined = union_by_name(
        [
            year_spine,
            midyear_counts.select("year", "n"),
            death_metrics.withColumnRenamed("dodyr", "year"),
        ]
    )
    agg_exprs = alias_columns(
        alive=F.sum("n"),
        linkage_rate=F.max("linkage_rate"),
        deaths=total("deaths"),
        deaths_in_census=total("deaths_in_census"),
    )
    return COVERAGE.derive(combined.groupBy("year").agg(*agg_exprs))
