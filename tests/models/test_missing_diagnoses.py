"""Evaluate missing-diagnosis predictions on a later period that is held out from training."""

import os
from pathlib import Path

import numpy as np
import pytest

from cohortgauge.operators.frames import create_literal_df
from cohortgauge.plans.coding import expectation, jobs, sql
from tests import made_up
from tests.comparison import to_sorted_rows, run_sql


def compute_log_losses(predictions: list[tuple]) -> np.ndarray:
    return -np.log(
        [prob if is_missing else 1 - prob for *_, is_missing, prob in predictions]
    )


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1", "odd", "awkward"])
def delivery(request, awkward_tables) -> str:
    if request.param == "awkward":
        return awkward_tables
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / request.param
    if request.param == "odd" and not data_dir.exists():
        pytest.skip("the delivery with odd rows is not there")
    return str(data_dir)


def test_mean_log_loss_is_at_most_5_percent_above_provider_baseline(spark, delivery):
    baseline = to_sorted_rows(run_sql(sql.PLAIN_PROVIDER_PREDICTIONS, delivery))
    predictions = to_sorted_rows(jobs.missing_diagnosis_model(spark, delivery))
    assert [row[:3] for row in predictions] == [row[:3] for row in baseline]
    assert all(0 < row[3] < 1 for row in predictions)
    assert (
        compute_log_losses(predictions).mean()
        <= 1.05 * compute_log_losses(baseline).mean()
    )


def test_trend_adjusted_predictions_approximate_observed_missing_rate(
    spark, large_study_tables
):
    baseline = to_sorted_rows(
        run_sql(sql.PLAIN_PROVIDER_PREDICTIONS, large_study_tables)
    )
    predictions = to_sorted_rows(
        jobs.missing_diagnosis_model(spark, large_study_tables)
    )
    *_, labels, probabilities = zip(*predictions)
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.025)
    assert (
        compute_log_losses(predictions).mean()
        < 0.98 * compute_log_losses(baseline).mean()
    )


@pytest.mark.parametrize(
    ("last_rates", "trend_share"), [((73, 80), 1.0), ((40, 40), 0.0)]
)
def test_tuning_selects_trend_only_if_it_holds_in_recent_years(
    spark, last_rates, trend_share
):
    rates = enumerate([18, 24, 31, 40, 48, 57, 65, *last_rates], start=2011)
    schema = "provider string, type string, year int, labelled long, lacking long"
    counts_df = create_literal_df(
        spark, [("A", "op", year, 100, rate) for year, rate in rates], schema
    )
    assert expectation.tune_hyperparameters(counts_df)[1] == trend_share


def test_holdout_codes_do_not_leak_into_predictions(spark, deliver):
    tables = made_up.awkward_tables(seed=2)
    overrides = {
        "diag_4_01_hes": "A",
        "operstat_hes": 8,
        "diag_4_01": "A",
        "operstat": 8,
    }
    modified_tables = {
        name: [
            row | overrides if row.get("file_year", 0) >= 2020 else row for row in rows
        ]
        for name, rows in tables.items()
    }
    before, after = (
        to_sorted_rows(
            jobs.missing_diagnosis_model(spark, deliver(**rows)).drop("missing")
        )
        for rows in (tables, modified_tables)
    )
    assert before == after
