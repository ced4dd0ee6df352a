"""Tests that evaluate the models on held-out batches."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.operators.additive_models import (
    with_predicted_probability,
    with_regression_prediction,
)
from starwright.plans import estimates
from starwright.plans.reports_sql import VALID_BATCH_PREDICATE, YEARLY_STUDENTS_SQL
from starwright.plans.staging_sql import BATCHES_CTE, DESTINATION_BATCHES_CTE
from tests.support import assert_same_rows, make_df, collect_rows, fetch_sql_rows


def expected_splits(data_dir, has_label_predicate):
    return fetch_sql_rows(
        data_dir,
        f"""WITH {BATCHES_CTE} SELECT record_id, CASE WHEN ({has_label_predicate}) IS NOT TRUE THEN 'unlabelled'
            WHEN record_id % 5 = 0 THEN 'test' ELSE 'train' END FROM batches""",
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_batch_size_model_scores_all_rows_and_beats_mean_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    predictions = estimates.batch_size_model(spark, data_dir).toPandas()
    splits = expected_splits(data_dir, "isfinite(student_count) AND student_count > 0")
    assert_same_rows(
        zip(predictions.record_id.tolist(), predictions.data_split), splits
    )
    assert (
        np.isfinite(predictions.predicted_count).all()
        and (predictions.predicted_count > 0).all()
    )
    if tables == "small_dir":
        train, test = (
            predictions[predictions.data_split == split] for split in ("train", "test")
        )
        log_actual = np.log(test.student_count)
        rmse = np.sqrt(np.mean((log_actual - np.log(test.predicted_count)) ** 2))
        assert rmse < 0.65 * np.sqrt(
            np.mean((log_actual - np.log(train.student_count).mean()) ** 2)
        )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_missing_sex_model_scores_all_rows_and_meets_auc_and_calibration_thresholds(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    predictions = estimates.missing_sex_model(spark, data_dir).toPandas()
    splits = expected_splits(data_dir, "sex IN ('1', '2')")
    assert_same_rows(
        zip(predictions.record_id.tolist(), predictions.data_split), splits
    )
    assert predictions.female_probability.between(0, 1).all()
    if tables == "small_dir":
        test = predictions[predictions.data_split == "test"]
        is_female = test.sex == "2"
        ranks = test.female_probability.rank()
        roc_auc = (ranks[is_female].mean() - (is_female.sum() + 1) / 2) / (
            ~is_female
        ).sum()
        assert roc_auc > 0.67
        assert abs(test.female_probability.mean() - is_female.mean()) < 0.05


def test_unseen_category_falls_back_to_global_mean(spark):
    rows = (
        [("low", 1.0)] * 200 + [("high", 3.0)] * 200 + [("unseen", None), (None, None)]
    )
    df = make_df(spark, rows, "kind string, size double")
    predictions = (
        with_regression_prediction(df, [["kind"]], F.col("size"), "guess")
        .select("kind", "guess")
        .distinct()
    )
    assert dict(collect_rows(predictions)) == pytest.approx(
        {"low": 1, "high": 3, "unseen": 2, None: 2}, abs=0.05
    )


def test_single_class_labels_give_high_probability_below_one(spark):
    df = make_df(
        spark, [("a", True)] * 50 + [("unseen", None)], "kind string, known boolean"
    )
    predictions = with_predicted_probability(df, [["kind"]], F.col("known"), "chance")
    assert all(
        0.95 < probability < 1
        for (probability,) in collect_rows(predictions.select("chance"))
    )


def test_forecast_beats_naive_baseline_in_backtest(spark, sample_dir):
    forecast = estimates.next_year_forecast(spark, sample_dir).toPandas()
    [(naive_error,)] = fetch_sql_rows(
        sample_dir,
        f"""WITH {DESTINATION_BATCHES_CTE} SELECT sum(abs(students_2018 - students_2017)) FROM (
            SELECT country_name, educational_level, {YEARLY_STUDENTS_SQL} FROM sent WHERE {VALID_BATCH_PREDICATE} GROUP BY ALL
        )""",
    )
    assert (forecast.forecast_students >= 0).all()
    assert forecast.backtest_error.abs().sum() < naive_error
