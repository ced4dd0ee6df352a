"""SCD Type 2 history of the country statistics, and point-in-time reporting against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import sum_or_zero
from starwright.operators.cleaning import deduplicate_rows
from starwright.operators.history import (
    VALID_FROM,
    VALID_TO,
    build_daily_versions,
    join_version_as_of,
)
from starwright.operators.lookup import flag_matches
from starwright.operators.recode import translate_values
from starwright.plans.inputs import (
    BATCH_COLUMNS,
    resolve_output_root,
    read_input,
    read_value_dictionary,
)
from starwright.plans.star import COUNTRY_DIM, to_country_members
from starwright.sources.tables import materialize, write_table

COUNTRY_HISTORY = "country_history"


def country_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each country's SCD Type 2 versions from the revision feed, with their validity date ranges.

    Duplicate revisions and revisions that change no dimension attribute do not create a new version.
    """
    versions = _build_country_versions(spark, data_dir)
    return write_table(
        versions, resolve_output_root(spark, output_root), COUNTRY_HISTORY
    ).df


def students_as_of_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batches and students by destination and the version valid when each batch first arrived.

    ``status`` is ``revised`` when a version matches. Otherwise the statistics are null and the status is
    ``not_yet_revised`` before the destination's first revision, or ``not_in_feed`` if it never appears
    in the feed. The loaded country list is undated, so it is not used as a version.
    """
    natural_key = COUNTRY_DIM.natural_key
    records = read_input(spark, data_dir, "scholarship_batches").filter(
        F.col("country").isNotNull()
    )
    batches = deduplicate_rows(records, BATCH_COLUMNS, lowest="received_at")
    daily_totals = (
        translate_values(batches, read_value_dictionary(spark, data_dir), ["country"])
        .groupBy(
            F.col("country").alias(natural_key),
            F.col("received_at").cast("date").alias("day"),
        )
        .agg(
            F.count("*").alias("batches"),
            sum_or_zero("student_count").alias("students"),
        )
    )
    versions = materialize(_build_country_versions(spark, data_dir))
    version_totals = (
        join_version_as_of(daily_totals, versions.df, natural_key, "day")
        .groupBy(natural_key, VALID_FROM, VALID_TO, "population", "gdp_per_capita")
        .agg(F.sum("batches").alias("batches"), F.sum("students").alias("students"))
    )
    status = (
        F.when(F.col(VALID_FROM).isNotNull(), "revised")
        .when(F.col("in_feed"), "not_yet_revised")
        .otherwise("not_in_feed")
    )
    flagged = flag_matches(
        version_totals, F.col(natural_key), versions, F.col(natural_key), "in_feed"
    )
    return flagged.withColumn("status", status).drop("in_feed")


def _build_country_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    revisions = to_country_members(read_input(spark, data_dir, "country_revisions"))
    return build_daily_versions(
        revisions,
        COUNTRY_DIM.natural_key,
        COUNTRY_DIM.attributes,
        "published_at",
        "revision_id",
    )


JOBS = (country_history, students_as_of_delivery)
