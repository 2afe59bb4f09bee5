"""Predict missing diagnoses in the later era with a model trained on the earlier era.

A record's log odds are its provider's, adjusted for the yearly trend of its activity type. Each
provider's rate is shrunk towards the type's rate, more strongly when between-provider variance
is low (empirical Bayes). The shrinkage strength and trend weight are tuned by holdout validation:
predicting the earlier era's last years from the preceding ones. The model uses only Spark
aggregates, so it scales to any number of providers.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    least,
    lit,
    log,
    log1p,
    sign,
)

from cohortgauge.functions.measures import logistic, logit, total
from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import lookup_join
from cohortgauge.plans.coding import eras
from cohortgauge.sources.inputs import TablesByType

PROVIDER_KEY = ["provider", "type"]

# (prior_multiplier, trend_weight) pairs that scale the estimated prior weight and trend. Ties go
# to the first pair, for example when there are no validation years.
PARAM_GRID = list(product([1.0, 0.25, 4.0], [0.0, 0.5, 1.0]))
# Clip the log odds so that a probability never rounds to exactly 1.
_MAX_LOG_ODDS = 30.0


def _provider_join_key() -> Column:
    """Build a join key that treats records with a null provider code as one extra provider."""
    return coalesce(concat(lit("code "), "procode_hes"), lit("no code"))


def _years_since_study_start() -> Column:
    return (col("year") - eras.SEPARATE_ERA.years[0]).cast("double")


def count_by_provider_year(records: TablesByType, extras: TablesByType) -> DataFrame:
    """Count the earlier era's labelled records and missing diagnoses per provider and year."""
    labels = eras.select_separate_codes(extras, "record_id", "diagnosis").groupBy(
        *eras.RECORD_KEY
    )
    labels = labels.agg(bool_or(eras.diagnosis_is_missing()).alias("missing"))
    return (
        eras.get_separate_era_records(records, "procode_hes")
        .join(labels, eras.RECORD_KEY)
        .withColumn("provider", _provider_join_key())
        .groupBy(*PROVIDER_KEY, "year")
        .agg(*alias_columns(labelled=count("*"), lacking=count_if("missing")))
    )


def tune_hyperparameters(counts: DataFrame) -> tuple[float, float]:
    """Return the ``PARAM_GRID`` entry with the lowest log loss on the held-out years.

    The holdout period is as long as the later era.
    """
    is_held_out = col("year") > eras.SEPARATE_ERA.years[-1] - len(eras.INLINE_ERA.years)
    histories = _aggregate_provider_history(counts.filter(~is_held_out))
    held_out = counts.filter(is_held_out).join(histories, PROVIDER_KEY, "left")
    n_missing = col("lacking")
    n_complete = expr("labelled - lacking")
    losses = [
        total(-n_missing * log(p_missing) - n_complete * log1p(-p_missing))
        for p_missing in (
            _predict_missing_probability(*params) for params in PARAM_GRID
        )
    ]
    losses = _with_model_parameters(held_out, histories).agg(*losses).first()
    return PARAM_GRID[losses.index(min(losses))]


def score(records: TablesByType, counts: DataFrame) -> DataFrame:
    """Return later-era records with their ``missing`` label and predicted ``p_missing``."""
    inline_codes = eras.select_inline_codes(
        records, "record_id", "procode_hes", "diagnosis"
    )
    labelled = inline_codes.select(
        *eras.RECORD_KEY,
        *alias_columns(
            provider=_provider_join_key(), missing=eras.diagnosis_is_missing()
        ),
    )
    histories = _aggregate_provider_history(counts)
    joined = lookup_join(
        labelled.distinct(), histories, PROVIDER_KEY, skewed_like=labelled
    )
    predicted = _predict_missing_probability(*tune_hyperparameters(counts)).alias(
        "p_missing"
    )
    return _with_model_parameters(joined, histories).select(
        "type", "record_id", "missing", predicted
    )


def _aggregate_provider_history(counts: DataFrame) -> DataFrame:
    """Aggregate labelled count ``n``, missing count ``m`` and weighted time sums per provider."""
    time = _years_since_study_start()
    n = col("labelled").cast("double")
    m = col("lacking")
    return counts.groupBy(*PROVIDER_KEY).agg(
        *alias_columns(
            n=F.sum(n),
            m=F.sum(m).cast("double"),
            time=F.sum(n * time),
            time_squared=F.sum(n * time * time),
            time_missing=F.sum(m * time),
        )
    )


def _with_model_parameters(df: DataFrame, histories: DataFrame) -> DataFrame:
    """Add the type's overall ``rate`` at ``mean_time``, its ``slope`` and its ``prior_records``."""
    type_stats = histories.groupBy("type").agg(
        expr("count(*) AS providers"),
        expr("sum(n) AS records"),
        expr("(sum(m) + 1) / (sum(n) + 2) AS rate"),
        expr("sum(time) / sum(n) AS mean_time"),
        expr("sum(time_missing - m * time / n) AS covariation"),
        expr("sum(time_squared - time * time / n) AS time_variation"),
        expr("sum(m * m / n) - pow(sum(m), 2) / sum(n) AS provider_variation"),
    )
    # The slope is one Newton step of a within-provider logistic regression. The prior weight comes
    # from the between-provider share of variance (the ICC), as in a beta-binomial model.
    icc_expr = "(provider_variation / (rate * (1 - rate)) - (providers - 1)) / records"
    type_params = type_stats.selectExpr(
        "type",
        "rate",
        "mean_time",
        "covariation / (rate * (1 - rate) * time_variation + 1) AS slope",
        f"greatest(1 / greatest({icc_expr}, 1 / records) - 1, 1d) AS prior_records",
    )
    return df.join(broadcast(type_params), "type", "left").fillna(
        0.0, ["n", "m", "time"]
    )


def _predict_missing_probability(
    prior_multiplier: float, trend_weight: float
) -> Column:
    """Return the probability of a missing diagnosis, or 0.5 for a type with no history."""
    prior_weight = prior_multiplier * col("prior_records")

    def shrink_to_prior(sum_col: str, prior_mean_col: str) -> Column:
        return (col(sum_col) + prior_weight * col(prior_mean_col)) / (
            col("n") + prior_weight
        )

    years_ahead = _years_since_study_start() - shrink_to_prior("time", "mean_time")
    log_odds = (
        logit(shrink_to_prior("m", "rate")) + trend_weight * col("slope") * years_ahead
    )
    log_odds = coalesce(log_odds, lit(0.0))
    return logistic(sign(log_odds) * least(F.abs(log_odds), lit(_MAX_LOG_ODDS)))
