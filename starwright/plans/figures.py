"""Parse country indicators into numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import count_true, is_finite
from starwright.functions.numbers import parse_figure
from starwright.plans.inputs import (
    INDICATOR_COLUMNS,
    NUMERIC_INDICATOR_COLUMNS,
    STRING_INDICATOR_COLUMNS,
    read_input,
)


def country_figures_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated revisions with their decimal-comma indicators parsed as numbers.

    Values that fail to parse become null and are counted in ``unreadable_cells``.
    """
    revisions = read_input(spark, data_dir, "country_revisions")
    parsed = revisions.select(
        "revision_id",
        "country",
        *(parse_figure(F.col(name)).alias(name) for name in STRING_INDICATOR_COLUMNS),
        count_true(F.col(name).isNotNull() for name in STRING_INDICATOR_COLUMNS).alias(
            "written"
        ),
    )
    parsed_count = count_true(
        F.col(name).isNotNull() for name in STRING_INDICATOR_COLUMNS
    )
    with_error_count = parsed.withColumn(
        "unreadable_cells", F.col("written") - parsed_count
    )
    return with_error_count.drop("written").distinct()


def with_numeric_indicators(countries: DataFrame) -> DataFrame:
    """Convert each indicator column to double, replacing unparseable and non-finite values with null."""
    parsed = countries.withColumns(
        {
            **{name: F.col(name).cast("double") for name in NUMERIC_INDICATOR_COLUMNS},
            **{name: parse_figure(F.col(name)) for name in STRING_INDICATOR_COLUMNS},
        }
    )
    return parsed.withColumns(
        {
            name: F.when(is_finite(F.col(name)), F.col(name))
            for name in INDICATOR_COLUMNS
        }
    )


def revision_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric indicators of each revision in the feed, dropping duplicate revisions."""
    revisions = read_input(spark, data_dir, "country_revisions").select(
        "revision_id", *INDICATOR_COLUMNS
    )
    return with_numeric_indicators(revisions).distinct()


JOBS = (country_figures_parse,)
