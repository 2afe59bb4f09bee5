"""Chart data as a single long-format table for use with any plotting tool."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from cohortgauge.functions.measures import percent, percent_label
from cohortgauge.operators.coverage import POOLED
from cohortgauge.operators.frames import explode_rows, alias_columns


@dataclass(frozen=True)
class Chart:
    """A chart definition: its row filter (``shows``), ``x`` axis value and ``series``."""

    name: str
    shows: Column
    x: Column
    series: Column | str = POOLED


def explode_chart_points(df: DataFrame, charts: Sequence[Chart]) -> DataFrame:
    """Explode each row into one per matching chart, adding ``chart``, ``x`` and ``series``."""
    points = [
        {
            "chart": when(chart.shows, chart.name),
            "x": chart.x.cast("string"),
            "series": lit(chart.series),
        }
        for chart in charts
    ]
    return df.select("*", explode_rows(*points)).filter("chart IS NOT NULL")


def label_points(
    points: DataFrame, numerator_col: str, denominator_col: str
) -> DataFrame:
    """Convert each point's counts to a percentage ``pct`` and a formatted ``label``."""
    values = alias_columns(
        pct=percent(numerator_col, denominator_col),
        label=percent_label(numerator_col, denominator_col),
    )
    return points.select("chart", "x", "series", *values)
