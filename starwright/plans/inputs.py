"""Schemas and readers for the warehouse input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starwright.operators.recode import as_dictionary
from starwright.sources.files import join_path
from starwright.sources.scratch import create_scratch_dir
from starwright.sources.tables import SizedTable

ACADEMIC_YEARS = ("2015", "2016", "2017", "2018")
MALE, FEMALE = "1", "2"

# Destinations that appear in batches but not in the country list, mapped to their regions as published.
COUNTRY_GROUPS = {
    "Arab Countries": "MIDLE EAST",
    "Asian Countries": "ASIA",
    "European Countries": "EUROPE",
}

BATCH_TEXT_COLUMNS = (
    "academic_year",
    "country",
    "scholarship_type",
    "educational_level",
    "specialization",
    "sex",
)
DESCRIPTIVE_COLUMNS = BATCH_TEXT_COLUMNS[1:]
BATCH_COLUMNS = (*BATCH_TEXT_COLUMNS, "student_count")
RAW_BATCH_COLUMNS = (*BATCH_COLUMNS, "remarks", "spare")

COUNTRY_COLUMNS = (
    "country",
    "world_region",
    "population",
    "area_sq_mi",
    "pop_density",
    "coastline_ratio",
    "net_migration",
    "infant_mortality",
    "gdp_per_capita",
    "literacy_pct",
    "phones_per_1000",
    "arable_pct",
    "crops_pct",
    "other_pct",
    "climate",
    "birthrate",
    "deathrate",
    "agriculture_share",
    "industry_share",
    "service_share",
)
RAW_COUNTRY_COLUMNS = (*COUNTRY_COLUMNS, "footnote")
INDICATOR_COLUMNS = COUNTRY_COLUMNS[2:]
NUMERIC_INDICATOR_COLUMNS = ("population", "area_sq_mi", "gdp_per_capita")
STRING_INDICATOR_COLUMNS = tuple(
    name for name in INDICATOR_COLUMNS if name not in NUMERIC_INDICATOR_COLUMNS
)

# Data types of the non-string input columns.
_INPUT_COLUMN_TYPES = {
    "record_id": LongType(),
    "row_id": LongType(),
    "revision_id": LongType(),
    "file_id": LongType(),
    "line_no": LongType(),
    "received_at": TimestampNTZType(),
    "published_at": TimestampNTZType(),
    "student_count": DoubleType(),
    "population": LongType(),
    "area_sq_mi": LongType(),
    "gdp_per_capita": DoubleType(),
}


def _build_schema(*names: str, **type_overrides: DataType) -> StructType:
    types = {**_INPUT_COLUMN_TYPES, **type_overrides}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


SCHEMAS = {
    "scholarship_batches": _build_schema(
        "record_id", "received_at", *RAW_BATCH_COLUMNS
    ),
    "country_stats": _build_schema("row_id", *RAW_COUNTRY_COLUMNS),
    "country_revisions": _build_schema(
        "revision_id", "published_at", *RAW_COUNTRY_COLUMNS
    ),
    "batch_csv_lines": _build_schema("file_id", "line_no", "line_text"),
    "country_csv_lines": _build_schema("line_no", "line_text"),
    "value_dictionary": _build_schema("term", "term_label"),
    "title_dictionary": _build_schema("term", "term_label"),
    "header_dictionary": _build_schema("header_text", "header_name"),
}

BATCH_FILE_SCHEMA = _build_schema(*BATCH_COLUMNS)
STAGED_BATCH_SCHEMA = _build_schema(*BATCH_COLUMNS, student_count=FloatType())
COUNTRY_FILE_SCHEMA = _build_schema(
    *COUNTRY_COLUMNS,
    population=IntegerType(),
    area_sq_mi=IntegerType(),
    gdp_per_capita=FloatType(),
)


def academic_year_start(year: str | int) -> Column:
    """Return the start timestamp of an academic year: 1 September at 00:00."""
    return F.lit(f"{year}-09-01").cast("timestamp_ntz")


def input_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name``, which may be a Parquet file or directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(input_path(data_dir, name))


def read_value_dictionary(spark: SparkSession, data_dir: str) -> SizedTable:
    """Read the lookup table used to translate values in all batch columns."""
    return as_dictionary(read_input(spark, data_dir, "value_dictionary"))


def read_header_dictionary(spark: SparkSession, data_dir: str) -> SizedTable:
    """Read the lookup table used to translate the headers of incoming batch files."""
    headers = read_input(spark, data_dir, "header_dictionary")
    return as_dictionary(headers, "header_text", "header_name")


def resolve_output_root(spark: SparkSession, output_root: str | None) -> str:
    """Return ``output_root``, defaulting to a scratch directory that lasts until the application ends."""
    return create_scratch_dir(spark) if output_root is None else output_root
