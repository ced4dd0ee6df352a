"""Correlation, association, similarity and clustering jobs for country indicators and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import is_finite, sum_or_zero
from starwright.operators.lookup import lookup
from starwright.operators.segments import cluster_profiles
from starwright.operators.similarity import find_most_similar
from starwright.operators.statistics import (
    associations,
    correlation_matrix,
    rank_correlations,
)
from starwright.plans.figures import revision_indicators, with_numeric_indicators
from starwright.plans.inputs import BATCH_TEXT_COLUMNS, INDICATOR_COLUMNS
from starwright.plans.staging import (
    read_destination_batches,
    destinations,
    read_distinct_batches,
)
from starwright.sources.tables import materialize

SIMILAR_DESTINATIONS = 5
SEGMENTS = 6


def country_indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each country indicator with the total number of students per destination."""
    student_count = F.col("student_count")
    student_totals = (
        read_distinct_batches(spark, data_dir, ["country"])
        .groupBy("country")
        .agg(
            sum_or_zero(F.when(is_finite(student_count), student_count)).alias(
                "students"
            )
        )
    )
    countries = lookup(
        student_totals, destinations(spark, data_dir, *INDICATOR_COLUMNS), "country"
    )
    correlations = rank_correlations(
        with_numeric_indicators(countries), INDICATOR_COLUMNS, "students"
    )
    return correlations.withColumnsRenamed(
        {"column_name": "indicator_name", "observations": "countries"}
    )


def indicator_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of indicators over the revisions where both are non-null."""
    correlations = correlation_matrix(
        revision_indicators(spark, data_dir), INDICATOR_COLUMNS
    )
    return correlations.withColumnsRenamed(
        {"column_a": "indicator_a", "column_b": "indicator_b"}
    )


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association (chi-square, Cramer's V) between each pair of categorical batch columns."""
    association_stats = associations(
        read_distinct_batches(spark, data_dir), BATCH_TEXT_COLUMNS
    )
    return association_stats.withColumnRenamed("observations", "batches")


def similar_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's five nearest neighbors by cosine similarity of specialization counts."""
    return find_most_similar(
        _specialization_profiles(spark, data_dir), SIMILAR_DESTINATIONS
    ).toDF(
        "country_name",
        "similarity_rank",
        "other_country",
        "similarity",
        "shared_specializations",
    )


def destination_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the destinations into six segments by their specialization shares.

    Clusters are seeded with the six destinations that have the most batches, so results are deterministic.
    """
    counts = materialize(_specialization_profiles(spark, data_dir))
    batch_totals = materialize(
        counts.df.groupBy("member").agg(F.sum("weight").alias("batches"))
    )
    shares = lookup(counts.df, batch_totals, "member").withColumn(
        "weight", F.col("weight") / F.col("batches")
    )
    seed_rows = batch_totals.df.orderBy(F.desc("batches"), "member").take(SEGMENTS)
    segments = cluster_profiles(
        counts.derive(shares), batch_totals, [row.member for row in seed_rows]
    )
    return lookup(segments, batch_totals, "member").select(
        F.col("member").alias("country_name"), "batches", "segment", "squared_distance"
    )


def _specialization_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_destination_batches(spark, data_dir, ["specialization"])
        .dropna(subset=["specialization"])
        .groupBy(
            F.col("country_name").alias("member"),
            F.col("specialization").alias("feature"),
        )
        .agg(F.count("*").alias("weight"))
    )


JOBS = (
    country_indicator_correlations,
    indicator_correlation_matrix,
    category_association,
    similar_destinations,
    destination_segments,
)
