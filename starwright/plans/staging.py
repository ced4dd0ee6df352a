"""Stage the raw batch and country records. Every other job starts from this step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import nan_to_null
from starwright.operators.cleaning import (
    SOURCE_ROWS_COLUMN,
    CleanedTable,
    clean,
    deduplicate_rows,
    drop_empty_rows,
    first_per_key,
)
from starwright.operators.lookup import lookup
from starwright.operators.recode import translate_values
from starwright.operators.schema import append_rows, apply_schema
from starwright.plans.inputs import (
    RAW_BATCH_COLUMNS,
    BATCH_COLUMNS,
    BATCH_TEXT_COLUMNS,
    RAW_COUNTRY_COLUMNS,
    COUNTRY_COLUMNS,
    COUNTRY_GROUPS,
    STAGED_BATCH_SCHEMA,
    NUMERIC_INDICATOR_COLUMNS,
    STRING_INDICATOR_COLUMNS,
    resolve_output_root,
    read_input,
    read_value_dictionary,
)
from starwright.session import run_concurrently
from starwright.sources.tables import SizedTable, measure

STAGED_BATCHES_TABLE = "staged_scholarships"
STAGED_COUNTRIES_TABLE = "staged_countries"


def stage_scholarships(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean, deduplicate, translate, cast and write the batch records, logging what was dropped.

    Translation runs after deduplication, so records that differ only by synonyms are all retained.
    """
    cleaned = clean_batches(spark, data_dir)
    staged, _ = cleaned.store(
        resolve_output_root(spark, output_root), STAGED_BATCHES_TABLE
    )
    return staged.df.drop(SOURCE_ROWS_COLUMN)


def stage_countries(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the cleaned countries, log what was dropped, and return them with country groups appended."""
    cleaned = clean_countries(read_input(spark, data_dir, "country_stats"))
    staged, _ = cleaned.store(
        resolve_output_root(spark, output_root), STAGED_COUNTRIES_TABLE
    )
    return append_country_groups(staged.df.drop(SOURCE_ROWS_COLUMN))


def clean_batches(
    spark: SparkSession, data_dir: str, records: DataFrame | None = None
) -> CleanedTable:
    """Build the staging table from ``records`` (default: all input batch records) without writing it."""
    if records is None:
        records = read_input(spark, data_dir, "scholarship_batches")
    cleaned, value_dictionary = run_concurrently(
        spark,
        lambda: clean(records, RAW_BATCH_COLUMNS, "record_id"),
        lambda: read_value_dictionary(spark, data_dir),
    )
    translated_df = translate_values(
        cleaned.df.select("record_id", *BATCH_COLUMNS, SOURCE_ROWS_COLUMN),
        value_dictionary,
    )
    return cleaned.with_rows(apply_schema(translated_df, STAGED_BATCH_SCHEMA))


def clean_countries(country_stats: DataFrame) -> CleanedTable:
    """Remove sparse columns, empty rows and duplicate rows from the country table."""
    cleaned = clean(country_stats, RAW_COUNTRY_COLUMNS, "row_id")
    return cleaned.with_rows(
        cleaned.df.select("row_id", *COUNTRY_COLUMNS, SOURCE_ROWS_COLUMN)
    )


def append_country_groups(countries: DataFrame) -> DataFrame:
    """Append the country groups, with a null ``row_id`` and zero or empty statistics."""
    indicator_defaults = {
        **dict.fromkeys(NUMERIC_INDICATOR_COLUMNS, 0),
        **dict.fromkeys(STRING_INDICATOR_COLUMNS, ""),
    }
    group_rows = [
        {"country": name, "world_region": region, **indicator_defaults}
        for name, region in COUNTRY_GROUPS.items()
    ]
    return append_rows(countries, group_rows)


def is_country_group(name: Column) -> Column:
    """Return a predicate that is true when ``name`` is a country group rather than a single country."""
    return name.isin(*COUNTRY_GROUPS)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop empty rows and deduplicate on the raw batch columns, keeping the lowest ``record_id``."""
    non_empty_df = drop_empty_rows(records, BATCH_COLUMNS)
    return deduplicate_rows(non_empty_df, BATCH_COLUMNS, lowest="record_id").drop(
        SOURCE_ROWS_COLUMN
    )


def read_distinct_batches(
    spark: SparkSession, data_dir: str, text: Sequence[str] = BATCH_TEXT_COLUMNS
) -> DataFrame:
    """Read deduplicated batches for analysis: ``record_id``, translated ``text`` and ``student_count``.

    Unlike the staging table, this ignores remarks and needs no initial counting pass.
    """
    records = deduplicate_records(read_input(spark, data_dir, "scholarship_batches"))
    selected_df = records.select("record_id", *text, "student_count")
    return translate_values(selected_df, read_value_dictionary(spark, data_dir))


def deduplicate_countries(countries: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``row_id`` (nulls last) for each non-null country name."""
    named_df = nan_to_null(countries).filter(F.col("country").isNotNull())
    flagged_df = named_df.withColumn("_appended", F.col("row_id").isNull())
    return first_per_key(flagged_df, ["country"], ["_appended", "row_id"]).drop(
        "_appended", SOURCE_ROWS_COLUMN
    )


def destinations(spark: SparkSession, data_dir: str, *attributes: str) -> SizedTable:
    """Return a country lookup table with the given attributes, deduplicated by name."""
    countries_df = read_input(spark, data_dir, "country_stats").select(
        "row_id", "country", *attributes
    )
    return measure(countries_df).derive(
        deduplicate_countries(countries_df).drop("row_id")
    )


def read_destination_batches(
    spark: SparkSession,
    data_dir: str,
    text: Sequence[str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Inner-join :func:`read_distinct_batches` to the countries for ``country_name`` and ``attributes``."""
    batches_df, countries = run_concurrently(
        spark,
        lambda: read_distinct_batches(spark, data_dir, ["country", *text]),
        lambda: destinations(spark, data_dir, *attributes),
    )
    return lookup(batches_df, countries, "country").withColumnRenamed(
        "country", "country_name"
    )


def read_known_country_names(spark: SparkSession, data_dir: str) -> SizedTable:
    """Return the distinct country and country group names in a ``country`` column."""
    names_df = append_country_groups(
        read_input(spark, data_dir, "country_stats").select("country")
    )
    return measure(names_df).derive(names_df.dropna().distinct())


JOBS = (stage_scholarships, stage_countries)
