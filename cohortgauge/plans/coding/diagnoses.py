"""Diagnosis code frequencies, distribution drift and coding depth per episode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    split,
    transform,
    trim,
)

from cohortgauge import study
from cohortgauge.operators.coverage import share_within_group
from cohortgauge.operators.frames import explode_rows, alias_columns
from cohortgauge.operators.joins import with_group_totals
from cohortgauge.operators.ranking import top_n_per_group


def compute_code_shares(coding_rows: DataFrame) -> DataFrame:
    """Return each raw diagnosis's count ``n`` and ``share`` of known codes, per type and year."""
    known = coding_rows.filter(col("diagnosis") != study.UNKNOWN_DIAGNOSIS_CODE)
    counts = known.groupBy("type", "year", "diagnosis").agg(count("*").alias("n"))
    with_totals = with_group_totals(counts, ["type", "year"], known=F.sum("n"))
    return with_totals.select(*counts.columns, expr("n / known AS share"))


def get_top_diagnoses(coding_rows: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent diagnoses per type and year, breaking ties by code."""
    order_by = [desc("n"), "diagnosis"]
    ranked = top_n_per_group(
        compute_code_shares(coding_rows), ["type", "year"], order_by, size, "rank"
    )
    return ranked.select("type", "year", "rank", "diagnosis", "n", "share")


def compute_diagnosis_drift(coding_rows: DataFrame) -> DataFrame:
    """Compute the total variation distance between consecutive years' diagnosis distributions."""
    year = col("year")
    share = col("share")
    zero = lit(0.0)
    both_years = explode_rows(
        {"year": year, "now": share, "before": zero},
        {"year": year + 1, "now": zero, "before": share},
    )
    return (
        compute_code_shares(coding_rows)
        .select("type", "diagnosis", both_years)
        .groupBy("type", "year", "diagnosis")
        .agg(*alias_columns(now=F.max("now"), before=F.max("before")))
        .groupBy("type", "year")
        .agg(
            expr("least(sum(abs(now - before)) / 2, 1d) AS distance"),
            expr("count_if(before = 0) AS new_codes"),
            expr("count_if(now = 0) AS dropped_codes"),
            expr("max(now) > 0 AND max(before) > 0 AS comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def compute_coding_depth(episodes: DataFrame) -> DataFrame:
    """Count episodes by year and number of distinct, known secondary diagnoses (``further``)."""
    codes = transform(split("further", ","), lambda code: trim(code))
    known_codes = array_except(codes, lit(["", study.UNKNOWN_DIAGNOSIS_CODE]))
    return (
        episodes.groupBy(
            "year", coalesce(array_size(known_codes), lit(0)).alias("depth")
        )
        .agg(count("*").alias("n"))
        .withColumn("share", share_within_group("n", ["year"]))
    )
