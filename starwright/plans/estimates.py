"""Models that impute missing batch sizes and sex codes, and forecast next year's student counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import is_positive, sum_or_zero
from starwright.operators.additive_models import (
    with_predicted_probability,
    with_regression_prediction,
)
from starwright.operators.lookup import lookup
from starwright.plans.inputs import ACADEMIC_YEARS, FEMALE, MALE
from starwright.plans.reports import is_valid_batch, sum_students_for_year, yearly_slope
from starwright.plans.staging import (
    read_destination_batches,
    destinations,
    read_distinct_batches,
)
from starwright.sources.tables import materialize

TEST_ONE_IN = 5
SIZE_TERMS = (
    ("scholarship_type", "educational_level"),
    ("academic_year", "sex"),
    ("population", "gdp_per_capita"),
    ("country",),
    ("specialization",),
)
SEX_TERMS = (
    ("specialization",),
    ("scholarship_type", "educational_level"),
    ("academic_year", "student_count"),
    ("country",),
)
TREND_WEIGHTS = tuple(step / 10 for step in range(11))


def batch_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each batch's student count from its attributes and its destination's indicators.

    The effects are multiplicative, so the model is log-linear. It is fitted on the ``train`` split
    only; use ``test`` for evaluation and the ``unlabelled`` predictions for imputation.
    """
    student_count = F.col("student_count")
    countries = destinations(spark, data_dir, "population", "gdp_per_capita")
    batches = lookup(
        read_distinct_batches(spark, data_dir), countries, "country", "left"
    ).withColumns(
        {
            "data_split": _data_split(is_positive(student_count)),
            "population": _order_of_magnitude(F.col("population"), base=10),
            "gdp_per_capita": _order_of_magnitude(F.col("gdp_per_capita"), base=2),
        }
    )
    predictions = with_regression_prediction(
        batches, SIZE_TERMS, _training_label(F.log(student_count)), "log_size"
    )
    return predictions.select(
        "record_id",
        "data_split",
        "student_count",
        F.exp("log_size").alias("predicted_count"),
    )


def missing_sex_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each batch is female from its other columns.

    Sum the probabilities of the ``unlabelled`` batches to include them in totals by sex.
    """
    sex = F.col("sex")
    batches = read_distinct_batches(spark, data_dir).withColumns(
        {
            "data_split": _data_split(sex.isin(MALE, FEMALE)),
            "student_count": _order_of_magnitude(F.col("student_count"), base=4),
        }
    )
    predictions = with_predicted_probability(
        batches, SEX_TERMS, _training_label(sex == FEMALE), "female_probability"
    )
    return predictions.select("record_id", "data_split", "sex", "female_probability")


def next_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next academic year's student count for each destination and educational level.

    A trend fitted to four points is noisy, so the forecast is the series mean plus a shrunken trend.
    The shrinkage factor, ``trend_weight``, minimizes the total absolute error across all series when
    predicting the last known year from earlier years; ``backtest_error`` is each series' signed error.
    """
    batches = read_destination_batches(
        spark, data_dir, ["academic_year", "educational_level"]
    )
    yearly_totals = [F.col(f"students_{year}") for year in ACADEMIC_YEARS]

    def backtest_error(weight: float) -> Column:
        return _forecast(yearly_totals[:-1], weight) - yearly_totals[-1]

    series = materialize(
        batches.filter(is_valid_batch())
        .groupBy("country_name", "educational_level")
        .agg(
            *(
                sum_students_for_year(year).alias(f"students_{year}")
                for year in ACADEMIC_YEARS
            )
        ),
        errors=F.array(
            *(sum_or_zero(F.abs(backtest_error(weight))) for weight in TREND_WEIGHTS)
        ),
    )
    _, best_weight = min(
        zip((round(error, 6) for error in series.metrics["errors"]), TREND_WEIGHTS)
    )
    return series.df.select(
        "country_name",
        "educational_level",
        F.lit(str(int(ACADEMIC_YEARS[-1]) + 1)).alias("forecast_year"),
        yearly_totals[-1].alias("last_year_students"),
        _forecast(yearly_totals, best_weight).alias("forecast_students"),
        F.lit(best_weight).alias("trend_weight"),
        backtest_error(best_weight).alias("backtest_error"),
    )


def _forecast(values: Sequence[Column], trend_weight: float) -> Column:
    steps_from_midpoint = (len(values) + 1) / 2
    trend = trend_weight * steps_from_midpoint * yearly_slope(values)
    return F.greatest(sum(values) / len(values) + trend, F.lit(0.0))


def _data_split(has_label: Column) -> Column:
    is_holdout = F.col("record_id") % TEST_ONE_IN == 0
    return F.when(has_label, F.when(is_holdout, "test").otherwise("train")).otherwise(
        "unlabelled"
    )


def _training_label(label: Column) -> Column:
    return F.when(F.col("data_split") == "train", label)


def _order_of_magnitude(value: Column, base: int) -> Column:
    """Bucket a positive value by order of magnitude so that outliers cannot dominate the fit."""
    return F.when(is_positive(value), F.floor(F.log(float(base), value)))


JOBS = (batch_size_model, missing_sex_model, next_year_forecast)
