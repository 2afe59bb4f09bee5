"""Cohort attrition by inclusion rule, and selection bias between linked and unlinked residents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from cohortgauge import study
from cohortgauge.functions.categories import age_band, passes_all_rules
from cohortgauge.models import glm
from cohortgauge.operators.coverage import count_funnel_stages, share_within_group
from cohortgauge.operators.frames import explode_rows, alias_columns
from cohortgauge.operators.joins import with_group_totals
from cohortgauge.plans.cohort import country, filter_residents

# Output column names for the inclusion rules in the cohort flow and rule pattern reports.
FLOW_STAGES = ("n_census", "n_real_resp", "n_real_resp_ur", "n_linked")
RULE_FLAGS = ("in_census", "respondent", "usual_resident", "linked")


def _build_rule_conditions(names: tuple[str, ...]) -> dict[str, Column]:
    return {
        name: passes_all_rules([rule])
        for name, rule in zip(names, study.COHORT_RULES, strict=True)
    }


def compute_cohort_flow(census: DataFrame) -> DataFrame:
    """Count the census rows remaining after each successive inclusion rule, per country."""
    stages = _build_rule_conditions(FLOW_STAGES)
    return count_funnel_stages(
        census.filter(stages["n_census"]), stages, [country().alias("country")]
    )


def count_rule_patterns(census: DataFrame) -> DataFrame:
    """Count the rows with each combination of passed and failed rules, per country."""
    return (
        census.groupBy(
            *alias_columns(country=country(), **_build_rule_conditions(RULE_FLAGS))
        )
        .agg(count("*").alias("n"))
        .withColumn("share", share_within_group("n", ["country"]))
    )


def _covariate_exprs() -> dict[str, Column]:
    return {
        "sex": col("sex_census"),
        "region": col("region_code_census"),
        "age_grp": age_band(col("age_census")),
    }


def build_bias_profile(census: DataFrame) -> DataFrame:
    """Compare linked and unlinked residents at each level of sex, region and age band.

    ``std_diff`` is the standardised difference between the level's proportions in the two groups.
    """
    is_linked = passes_all_rules([study.LINKED_RULE])
    levels = [
        {"factor": lit(name), "level": c.cast("string")}
        for name, c in _covariate_exprs().items()
    ]
    counts = (
        filter_residents(census)
        .select(explode_rows(*levels), study.LINKED_RULE)
        .groupBy("factor", "level")
        .agg(
            *alias_columns(
                n_linked=count_if(is_linked), n_unlinked=count_if(~is_linked)
            )
        )
    )
    shares = (
        with_group_totals(
            counts, ["factor"], all_a=F.sum("n_linked"), all_b=F.sum("n_unlinked")
        )
        .withColumn("a", try_divide("n_linked", "all_a"))
        .withColumn("b", try_divide("n_unlinked", "all_b"))
    )
    return shares.selectExpr(
        *counts.columns,
        "n_linked / (n_linked + n_unlinked) AS link_rate",
        "try_divide(a - b, sqrt((a * (1 - a) + b * (1 - b)) / 2)) AS std_diff",
    )


def compute_propensity_weights(census: DataFrame) -> DataFrame:
    """Estimate linkage propensity and inverse probability weights by sex, region and age band."""
    covariates = _covariate_exprs()
    cells = filter_residents(census).groupBy(*alias_columns(**covariates))
    cells = cells.agg(
        *alias_columns(
            n=count("*"), n_linked=count_if(passes_all_rules([study.LINKED_RULE]))
        )
    )
    model = glm.fit(
        cells, list(covariates), events="n_linked", trials="n", family=glm.LOGISTIC
    )
    fitted = model.cells.withColumnRenamed("fitted_rate", "p_link")
    return fitted.withColumn("weight", try_divide(lit(1.0), "p_link"))
