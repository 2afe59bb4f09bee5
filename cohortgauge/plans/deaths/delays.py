"""Death registration delays and nowcasts that adjust for late registrations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    months_between,
    sequence,
    trunc,
    try_divide,
    year,
)

from cohortgauge import study
from cohortgauge.functions.dates import parse_compact_date
from cohortgauge.functions.measures import sum_if
from cohortgauge.operators.frames import alias_columns
from cohortgauge.plans.deaths.geography import filter_by_period
from cohortgauge.study import DateRange


def count_by_delay(
    deaths: DataFrame, period: DateRange = study.MORTALITY_YEARS
) -> DataFrame:
    """Count deaths by ``death_month`` and ``delay_months`` (calendar months until registration).

    Registrations are deduplicated. Those with unparseable or inconsistent dates are excluded.
    """
    dates = filter_by_period(deaths, period).select(
        "death_id",
        *alias_columns(
            died=parse_compact_date("dod"), registered=parse_compact_date("dor")
        )
    )
    month = trunc("died", "month")
    delay = months_between(trunc("registered", "month"), month).cast("int")
    return (
        dates.filter("registered >= died")
        .distinct()
        .groupBy(*alias_columns(death_month=month, delay_months=delay))
        .agg(count("*").alias("deaths"))
    )


def build_delay_triangle(delay_counts: DataFrame) -> DataFrame:
    """Aggregate ``count_by_delay`` output by year and delay, with the cumulative share registered."""
    window = Window.partitionBy("death_year")
    cumulative_share = F.sum("deaths").over(window.orderBy("delay_months")) / F.sum(
        "deaths"
    ).over(window)
    return (
        delay_counts.groupBy(year("death_month").alias("death_year"), "delay_months")
        .agg(F.sum("deaths").alias("deaths"))
        .withColumn("share_registered", cumulative_share)
    )


def nowcast_deaths(delay_counts: DataFrame, as_of: date) -> DataFrame:
    """Estimate final monthly totals from the deaths ``registered`` before the month of ``as_of``.

    Uses the chain-ladder method: the development factor for each delay is estimated from months
    old enough to have reached that delay, and recent months are scaled by the remaining factors.
    """
    last_month = (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)
    months_elapsed = months_between(lit(last_month), "death_month").cast("int")
    observed_counts = delay_counts.withColumn("age", months_elapsed).filter(
        "delay_months <= age"
    )

    previous_total = sum_if(col("delay_months") < col("step"), "deaths")
    remaining_growth = (
        observed_counts.withColumn("step", explode(sequence("delay_months", "age")))
        .filter("step > 0")
        .groupBy("step")
        .agg(log(try_divide(F.sum("deaths"), previous_total)).alias("log_growth"))
        .withColumn("age", expr("explode(sequence(0, step - 1))"))
        .groupBy("age")
        .agg(F.sum("log_growth").alias("log_growth"))
    )
    # The growth table has one row per study month, so it is small enough to broadcast.
    return (
        observed_counts.groupBy("death_month", "age")
        .agg(F.sum("deaths").alias("registered"))
        .join(broadcast(remaining_growth), "age", "left")
        .selectExpr(
            "death_month", "registered", "exp(-coalesce(log_growth, 0)) AS completeness"
        )
        .withColumn("expected_deaths", col("registered") / col("completeness"))
    )
