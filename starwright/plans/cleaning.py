"""Standalone jobs for the individual cleaning steps, each reporting what it removes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import is_blank, nan_to_null, sum_or_zero
from starwright.functions.years import starting_year
from starwright.operators import cleaning
from starwright.operators.cleaning import SOURCE_ROWS_COLUMN
from starwright.operators.recode import translate_values
from starwright.operators.schema import create_literal_df
from starwright.plans.inputs import (
    ACADEMIC_YEARS,
    RAW_BATCH_COLUMNS,
    BATCH_COLUMNS,
    RAW_COUNTRY_COLUMNS,
    resolve_output_root,
    read_input,
    read_value_dictionary,
)
from starwright.sources.tables import write_table

log = logging.getLogger(__name__)

DENSE_REVISIONS = "dense_country_revisions"
DISTINCT_REVISIONS = "distinct_country_revisions"

_SPARSITY_SCHEMA = "column_name string, missing_count bigint, row_count bigint, dropped boolean, new_column_no int"


def clean_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse columns from the batch records, then drop any rows left empty.

    A dropped column remains in the schema as all nulls and is listed in ``dropped_columns``.
    """
    records_df = read_input(spark, data_dir, "scholarship_batches").select(
        "record_id", *RAW_BATCH_COLUMNS
    )
    cleaned_df, missing_stats = cleaning.drop_missing(records_df, RAW_BATCH_COLUMNS)
    return cleaned_df.withColumn(
        "dropped_columns", F.lit(missing_stats.sparse_columns()).cast("array<string>")
    )


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the country feed without its sparse columns, and report whether each column was dropped."""
    revisions_df = read_input(spark, data_dir, "country_revisions")
    dense_df, missing_stats = cleaning.drop_sparse_columns(
        revisions_df, RAW_COUNTRY_COLUMNS
    )
    written = write_table(
        dense_df, resolve_output_root(spark, output_root), DENSE_REVISIONS
    )
    retained_columns = [
        name for name in RAW_COUNTRY_COLUMNS if name in written.df.columns
    ]
    report_rows = [
        {
            "column_name": name,
            "missing_count": missing_count,
            "row_count": missing_stats.row_count,
            "dropped": name not in retained_columns,
            "new_column_no": (
                retained_columns.index(name) + 1 if name in retained_columns else None
            ),
        }
        for name, missing_count in missing_stats.missing.items()
    ]
    return create_literal_df(spark, report_rows, _SPARSITY_SCHEMA)


def dedup_rows(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the deduplicated country feed and log the number of duplicates dropped."""
    deduplicated_df = cleaning.deduplicate_rows(
        read_input(spark, data_dir, "country_revisions")
    )
    root = resolve_output_root(spark, output_root)
    written = write_table(
        deduplicated_df,
        root,
        DISTINCT_REVISIONS,
        metrics={SOURCE_ROWS_COLUMN: sum_or_zero(SOURCE_ROWS_COLUMN)},
    )
    log.info(
        "%s: %d repeats dropped",
        DISTINCT_REVISIONS,
        written.metrics[SOURCE_ROWS_COLUMN] - written.row_count,
    )
    return written.df.drop(SOURCE_ROWS_COLUMN)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each raw specialization, with the number of records sharing that key."""
    records_df = read_input(spark, data_dir, "scholarship_batches")
    selected_df = nan_to_null(
        records_df.select("record_id", "received_at", *BATCH_COLUMNS)
    )
    first_records_df = cleaning.first_per_key(
        selected_df, ["specialization"], ["record_id"]
    )
    return first_records_df.withColumnRenamed(SOURCE_ROWS_COLUMN, "key_rows")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate batch records by all raw columns, by the batch columns, and after translation.

    Each comparison is coarser than the previous one, so it rolls up the previous groups and carries
    their counters forward. The records are read only once.
    """
    dictionary = read_value_dictionary(spark, data_dir)
    records_df = read_input(spark, data_dir, "scholarship_batches")
    groups_df = _add_duplicate_counters(
        cleaning.deduplicate_rows(records_df, RAW_BATCH_COLUMNS), "all_cells"
    )
    groups_df = _add_duplicate_counters(_roll_up_counters(groups_df), "batch_columns")
    groups_df = _add_duplicate_counters(
        _roll_up_counters(translate_values(groups_df, dictionary)), "translated"
    )
    totals = [
        F.struct(
            F.lit(name).alias("comparison"),
            sum_or_zero(SOURCE_ROWS_COLUMN).alias("rows_before"),
            sum_or_zero(f"{name}_groups").alias("rows_after"),
            (sum_or_zero(SOURCE_ROWS_COLUMN) - sum_or_zero(f"{name}_groups")).alias(
                "rows_dropped"
            ),
            sum_or_zero(f"{name}_repeated").alias("repeated_groups"),
        )
        for name in ("all_cells", "batch_columns", "translated")
    ]
    return groups_df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def academic_year_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw academic year value to a documented year, with its record count.

    Yearly reports include only ``exact`` values. Adding the ``repaired`` ones to the value
    dictionary recovers their batches; the rest are ``missing``, ``unreadable`` or ``out_of_range``.
    """
    raw_year = F.col("academic_year")
    parsed_year = F.col("year")
    outcome = (
        F.when(is_blank(raw_year), "missing")
        .when(parsed_year.isNull(), "unreadable")
        .when(~parsed_year.isin(*ACADEMIC_YEARS), "out_of_range")
        .when(parsed_year == raw_year, "exact")
        .otherwise("repaired")
    )
    return (
        read_input(spark, data_dir, "scholarship_batches")
        .groupBy(raw_year)
        .agg(
            F.count("*").alias("row_count"),
            starting_year(raw_year).cast("string").alias("year"),
        )
        .select(
            raw_year,
            F.when(parsed_year.isin(*ACADEMIC_YEARS), parsed_year).alias(
                "repaired_year"
            ),
            outcome.alias("outcome"),
            "row_count",
        )
    )


def _add_duplicate_counters(groups_df: DataFrame, comparison: str) -> DataFrame:
    return groups_df.withColumns(
        {
            f"{comparison}_groups": F.lit(1),
            f"{comparison}_repeated": (F.col(SOURCE_ROWS_COLUMN) > 1).cast("int"),
        }
    )


def _roll_up_counters(groups_df: DataFrame) -> DataFrame:
    counter_columns = [
        name for name in groups_df.columns if name not in RAW_BATCH_COLUMNS
    ]
    return groups_df.groupBy(*BATCH_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in counter_columns)
    )


JOBS = (
    clean_missing,
    drop_sparse_columns,
    dedup_rows,
    dedup_by_key,
    duplicate_count,
    academic_year_repair,
)
