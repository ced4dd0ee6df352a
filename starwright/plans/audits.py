"""Data quality audits for batches that are dropped, double-counted or invalid in the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import (
    any_present,
    fold_name,
    is_blank,
    is_finite,
    sum_or_zero,
)
from starwright.operators.cleaning import SOURCE_ROWS_COLUMN, deduplicate_rows
from starwright.operators.lookup import flag_matches, lookup
from starwright.operators.quality import failed_rules
from starwright.operators.recode import translate_values
from starwright.plans.inputs import (
    ACADEMIC_YEARS,
    BATCH_COLUMNS,
    BATCH_TEXT_COLUMNS,
    COUNTRY_COLUMNS,
    FEMALE,
    MALE,
    resolve_output_root,
    read_input,
    read_value_dictionary,
)
from starwright.plans.staging import (
    read_distinct_batches,
    is_country_group,
    read_known_country_names,
    append_country_groups,
)
from starwright.sources.tables import write_table

UNMATCHED_BATCHES = "unmatched_batches"
CHECKED_BATCHES = "checked_batches"


def unmatched_batches(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the batches that match no known country, each with the likely ``reason``."""
    known_countries = read_known_country_names(spark, data_dir)
    country = F.col("country")
    unmatched_df = lookup(
        read_distinct_batches(spark, data_dir, ["country"]),
        known_countries,
        "country",
        "left_anti",
    )
    unmatched_df = flag_matches(
        unmatched_df, F.trim(country), known_countries, F.trim(country), "by_padding"
    )
    unmatched_df = flag_matches(
        unmatched_df, fold_name(country), known_countries, fold_name(country), "by_case"
    )
    reason = (
        F.when(is_blank(country), "missing")
        .when(F.col("by_padding"), "padding")
        .when(F.col("by_case"), "case")
        .otherwise("unknown")
    )
    report_df = unmatched_df.select(
        "record_id", "country", "student_count", reason.alias("reason")
    )
    return write_table(
        report_df, resolve_output_root(spark, output_root), UNMATCHED_BATCHES
    ).df


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records and students by year and outcome: empty, duplicate, group, reported or unmatched.

    Records are deduplicated first. One record in each set takes its outcome from the country lookup and
    the rest count as duplicates, which avoids a window over each set of duplicates.
    """
    records_df = read_input(spark, data_dir, "scholarship_batches")
    batches_df = deduplicate_rows(records_df, BATCH_COLUMNS)
    batches_df = batches_df.withColumn("filled", any_present(batches_df, BATCH_COLUMNS))
    batches_df = translate_values(
        batches_df, read_value_dictionary(spark, data_dir), ["country"]
    )
    country = F.col("country")
    batches_df = flag_matches(
        batches_df, country, read_known_country_names(spark, data_dir), country, "known"
    )
    first_outcome = (
        F.when(~F.col("filled"), "empty")
        .when(is_country_group(country), "group")
        .when(F.col("known"), "reported")
        .otherwise("unmatched")
    )
    duplicate_outcome = F.when(F.col("filled"), "duplicate").otherwise("empty")
    outcomes = F.stack(
        F.lit(2),
        first_outcome,
        F.lit(1).cast("bigint"),
        duplicate_outcome,
        F.col(SOURCE_ROWS_COLUMN) - 1,
    )
    return (
        batches_df.select(
            "academic_year", "student_count", outcomes.alias("outcome", "records")
        )
        .filter(F.col("records") > 0)
        .groupBy("academic_year", "outcome")
        .agg(
            F.sum("records").alias("row_count"),
            sum_or_zero(F.col("records") * F.col("student_count")).alias("students"),
        )
    )


def country_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each country name is a unique join key, and count the extra facts caused by duplicates."""
    countries_df = deduplicate_rows(
        read_input(spark, data_dir, "country_stats"), COUNTRY_COLUMNS
    )
    name_counts_df = (
        append_country_groups(countries_df.select("country").dropna())
        .groupBy("country")
        .agg(F.count("*").alias("name_rows"))
        .withColumn("folded", fold_name(F.col("country")))
    )
    variant_counts_df = name_counts_df.groupBy("folded").agg(
        (F.count("*") - 1).alias("lookalikes")
    )
    batch_counts_df = (
        read_distinct_batches(spark, data_dir, ["country"]).groupBy("country").count()
    )
    return (
        name_counts_df.join(variant_counts_df, "folded")
        .join(batch_counts_df, "country", "left")
        .withColumn("batches", F.coalesce("count", F.lit(0)))
        .select(
            F.col("country").alias("country_name"),
            "name_rows",
            "lookalikes",
            "batches",
            (F.col("batches") * (F.col("name_rows") - 1)).alias("extra_facts"),
            ((F.col("name_rows") == 1) & (F.col("lookalikes") == 0)).alias("passed"),
        )
    )


def batch_rules() -> dict[str, Column]:
    """Return the validation rules for a translated batch record, keyed by rule name."""
    student_count = F.col("student_count")
    return {
        "year": F.col("academic_year").isin(*ACADEMIC_YEARS),
        "sex": F.col("sex").isin(MALE, FEMALE),
        "count": is_finite(student_count)
        & (student_count >= 1)
        & (student_count == F.rint(student_count)),
        "country": ~is_blank(F.col("country")),
        "specialization": ~is_blank(F.col("specialization")),
    }


def batch_rule_violations(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate the translated records against :func:`batch_rules` and return one row per violation.

    A single write partitions all records into ``verdict=passed`` and ``verdict=failed``.
    """
    records_df = read_input(spark, data_dir, "scholarship_batches")
    validated_df = (
        translate_values(
            records_df, read_value_dictionary(spark, data_dir), BATCH_TEXT_COLUMNS
        )
        .withColumn("broken_rules", failed_rules(batch_rules()))
        .withColumn(
            "verdict", F.when(F.size("broken_rules") == 0, "passed").otherwise("failed")
        )
    )
    root = resolve_output_root(spark, output_root)
    written_df = write_table(
        validated_df, root, CHECKED_BATCHES, partition_by=["verdict"], open_files=3
    ).df
    return written_df.filter(F.col("verdict") == "failed").select(
        "record_id",
        F.explode("broken_rules").alias("rule_name"),
        F.size("broken_rules").alias("rules_broken"),
    )


def batch_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text column combinations shared by multiple batches, whose students may be double-counted.

    A ``distinct_sizes`` of 1 means the batches differed only by synonyms before translation.
    """
    counts_by_size_df = (
        read_distinct_batches(spark, data_dir)
        .groupBy(*BATCH_COLUMNS)
        .agg(F.count("*").alias("batches"), F.min("record_id").alias("first_record_id"))
    )
    return (
        counts_by_size_df.groupBy(*BATCH_TEXT_COLUMNS)
        .agg(
            F.sum("batches").alias("batches"),
            F.min("first_record_id").alias("first_record_id"),
            F.count("*").alias("distinct_sizes"),
            F.min("student_count").alias("min_size"),
            F.max("student_count").alias("max_size"),
        )
        .filter(F.col("batches") > 1)
    )


JOBS = (
    unmatched_batches,
    load_reconciliation,
    country_key_check,
    batch_rule_violations,
    batch_grain_check,
)
