"""Additive models on categorical columns of any cardinality.

A model is a sum of lookup tables, one per *term*: a column or a combination of columns. Terms are
fitted sequentially, each with one aggregation over the residuals of the previous terms, so list
coarse terms before fine-grained ones. The tables stay distributed and may grow with the data.
Effects of rare categories are shrunk towards zero, and unseen categories have zero effect. Null is
its own category. Rows with a null ``label`` are scored but excluded from training.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import columns, sum_or_zero
from starwright.operators.lookup import fits_broadcast, lookup
from starwright.sources.tables import SizedTable, materialize

Terms = Sequence[Sequence[str]]

# Shrinkage strength: the approximate row count at which a category keeps half of its observed effect.
_REGRESSION_PRIOR_ROWS = 3
_CLASSIFICATION_PRIOR_ROWS = 6
# A Newton step on the log-odds overshoots when a class is rare, so the step size is clipped.
_MAX_STEP_SIZE = 2.0


def with_regression_prediction(
    df: DataFrame, terms: Terms, label: Column, name: str
) -> DataFrame:
    """Add column ``name`` with a least-squares prediction of the numeric ``label``."""
    labelled = _materialize_labelled(df, label)

    def estimate_effect(score: Column) -> Column:
        return F.sum(F.col("_label") - score) / (F.count("*") + _REGRESSION_PRIOR_ROWS)

    mean = (
        labelled.metrics["total"] / labelled.metrics["known"]
        if labelled.metrics["known"]
        else 0.0
    )
    scored_df = _fit_additive_model(labelled.df, terms, mean, estimate_effect)
    return scored_df.select(*columns(df.columns), F.col("_score").alias(name))


def with_predicted_probability(
    df: DataFrame, terms: Terms, label: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the probability that the boolean ``label`` is true, fitted on the log-odds."""
    labelled = _materialize_labelled(df, label)

    def estimate_effect(score: Column) -> Column:
        probability = _logistic(score)
        hessian = (
            F.sum(probability * (1 - probability)) + _CLASSIFICATION_PRIOR_ROWS / 4
        )
        step = F.sum(F.col("_label") - probability) / hessian
        return F.greatest(F.least(step, F.lit(_MAX_STEP_SIZE)), F.lit(-_MAX_STEP_SIZE))

    positive_count = labelled.metrics["total"]
    log_odds = math.log(
        (positive_count + 1) / (labelled.metrics["known"] - positive_count + 1)
    )
    scored_df = _fit_additive_model(labelled.df, terms, log_odds, estimate_effect)
    return scored_df.select(
        *columns(df.columns), _logistic(F.col("_score")).alias(name)
    )


def _materialize_labelled(df: DataFrame, label: Column) -> SizedTable:
    labelled_df = df.withColumn("_label", label.cast("double"))
    return materialize(
        labelled_df, known=F.count("_label"), total=sum_or_zero("_label")
    )


def _fit_additive_model(
    df: DataFrame,
    terms: Terms,
    intercept: float,
    estimate_effect: Callable[[Column], Column],
) -> DataFrame:
    """Add ``_score``: the intercept plus each term's fitted effect."""
    score = F.col("_score")
    scored_df = df.withColumn("_score", F.lit(intercept))
    for term_no, term in enumerate(terms, 1):
        train_df = scored_df.filter(F.col("_label").isNotNull())
        effects = materialize(
            train_df.groupBy(*columns(term)).agg(
                estimate_effect(score).alias("_effect")
            )
        )
        scored_df = lookup(
            scored_df,
            effects,
            term,
            "left",
            match_nulls=True,
            keys_from=df,
            unique=True,
        )
        scored_df = scored_df.withColumn(
            "_score", score + F.coalesce("_effect", F.lit(0))
        ).drop("_effect")
        if term_no < len(terms) and not fits_broadcast(effects):
            # Materialize so that later terms do not recompute this shuffle.
            scored_df = materialize(scored_df).df
    return scored_df


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
