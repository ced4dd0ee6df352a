"""Foreign key discovery across the raw tables, and consistency checks on the country revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.consensus import Consensus
from starwright.operators.inclusions import discover_inclusions
from starwright.plans.inputs import read_input

RAW_TABLES = (
    "scholarship_batches",
    "country_stats",
    "country_revisions",
    "value_dictionary",
    "title_dictionary",
)
ALLOWED_UNMATCHED_PCT = 20
# Unlike population or income, these attributes should be constant across a country's revisions.
STATIC_ATTRIBUTES = ("world_region", "area_sq_mi", "climate")


def column_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inclusion dependencies: raw columns where at least 80% of non-null values occur in another column.

    The result shows candidate join keys, which dictionary applies to which column, and how many rows
    each join would leave unmatched.
    """
    tables = {name: read_input(spark, data_dir, name) for name in RAW_TABLES}
    return discover_inclusions(tables, ALLOWED_UNMATCHED_PCT)


def country_trait_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the revisions whose region, area or climate differs from the mode for their country.

    Null is treated as a regular value. Duplicate revisions are counted and listed once, and
    revisions with a null country are excluded.
    """
    return _compute_country_modes(spark, data_dir, named_only=True).exceptions(
        keep=["revision_id"]
    )


def country_trait_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each revision's region, area and climate to the strict majority value for its country.

    Nulls are filled too, and no value is overwritten with null. Every distinct revision is returned, with
    its change count in ``mended_cells``. Values are unchanged if the country is null or has no majority.
    """
    return _compute_country_modes(spark, data_dir, named_only=False).mended(
        changes="mended_cells"
    )


def _compute_country_modes(
    spark: SparkSession, data_dir: str, *, named_only: bool
) -> Consensus:
    attributes = read_input(spark, data_dir, "country_revisions").select(
        "revision_id", "country", *STATIC_ATTRIBUTES
    )
    revisions = attributes.dropna(subset="country") if named_only else attributes
    return Consensus.of(revisions.distinct(), ["country"], STATIC_ATTRIBUTES)


JOBS = (column_references, country_trait_conflicts, country_trait_repair)
