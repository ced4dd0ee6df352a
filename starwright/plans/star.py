"""Jobs that build the scholarship star schema from the input tables and report on it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import is_finite, sum_or_zero
from starwright.operators.growing_star import GrowingStar
from starwright.operators.integrity import check_integrity
from starwright.operators.publishing import store_star
from starwright.operators.quality import check_has_rows
from starwright.operators.star import (
    Dimension,
    Star,
    StarModel,
    derive_members,
    open_star,
    write_dimension,
)
from starwright.plans.inputs import FEMALE, MALE, resolve_output_root, read_input
from starwright.plans.staging import (
    STAGED_BATCHES_TABLE,
    clean_batches,
    clean_countries,
    read_distinct_batches,
    is_country_group,
    deduplicate_countries,
    append_country_groups,
)
from starwright.session import run_concurrently
from starwright.sources.scratch import create_scratch_dir, scratch_scope
from starwright.sources.tables import SizedTable, materialize

PREVIEW_ROWS = 50

# Country groups have a null row_id, so they sort after the source countries, ordered by name.
COUNTRY_DIM = Dimension(
    table="countries",
    key="country_id",
    natural_key="country_name",
    source_column="country",
    attributes=(
        "world_region",
        "population",
        "coastline_ratio",
        "net_migration",
        "gdp_per_capita",
    ),
    order_by=("row_id", "country_name"),
)
SPECIALIZATION_DIM = Dimension(
    table="specializations",
    key="spec_id",
    natural_key="spec_desc",
    source_column="specialization",
    derived=True,
)
SCHOLARSHIP_STAR = StarModel(
    fact_table="scholarships",
    fact_key="scholarships_id",
    fact_order=("record_id", "country_id"),
    fact_columns=(
        "spec_id",
        "country_id",
        "academic_year",
        "educational_level",
        "sex",
        "student_count",
    ),
    dimensions=(COUNTRY_DIM, SPECIALIZATION_DIM),
)
# The same model, with the source record_id on each fact for lineage.
TRACEABLE_STAR = replace(
    SCHOLARSHIP_STAR, fact_columns=(*SCHOLARSHIP_STAR.fact_columns, "record_id")
)


def to_country_members(countries: DataFrame) -> DataFrame:
    """Rename the staged ``country`` column to the country dimension's natural key."""
    return countries.withColumnRenamed("country", COUNTRY_DIM.natural_key)


def stage_star_inputs(
    spark: SparkSession, data_dir: str, records: DataFrame | None = None
) -> tuple[SizedTable, dict[str, DataFrame]]:
    """Return the staged batches, materialized in scratch, and the non-derived dimensions' members."""
    staged_batches, countries = run_concurrently(
        spark,
        lambda: _materialize_staged_batches(spark, data_dir, records),
        lambda: _stage_country_members(spark, data_dir),
    )
    return staged_batches, {COUNTRY_DIM.table: countries}


def build_scholarship_star(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    records: DataFrame | None = None,
    *,
    publish: bool = False,
) -> Star:
    """Stage the inputs and write both dimensions and the fact table, replacing any existing star.

    ``records`` overrides the input batch records, for example to build the star as of a date.
    ``publish`` writes a new edition, which atomically replaces the previous one without affecting readers.
    """
    root = resolve_output_root(spark, output_root)
    with scratch_scope():
        staged_batches, dimension_members = stage_star_inputs(spark, data_dir, records)
        return store_star(
            SCHOLARSHIP_STAR, staged_batches, dimension_members, root, publish=publish
        )


def open_scholarship_star(spark: SparkSession, root: str) -> Star:
    """Open the star under ``root`` for reading, whether built in place, published or loaded incrementally."""
    incremental_star = GrowingStar(spark, SCHOLARSHIP_STAR, root)
    return (
        incremental_star.open()
        if incremental_star.finished_loads()
        else open_star(spark, SCHOLARSHIP_STAR, root)
    )


def country_dimension(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the country dimension: one row per staged country and country group, keyed in source order."""
    members_df = _stage_country_members(spark, data_dir)
    return write_dimension(
        members_df, COUNTRY_DIM, resolve_output_root(spark, output_root)
    ).df


def specialization_dimension(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the specialization dimension: one keyed row per distinct translated value, including null."""
    members_df = derive_members(clean_batches(spark, data_dir).df, SPECIALIZATION_DIM)
    return write_dimension(
        members_df, SPECIALIZATION_DIM, resolve_output_root(spark, output_root)
    ).df


def scholarship_fact(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the star and return its facts with the specialization description.

    Countries are joined on exact name: a batch with an unmatched name produces no fact, and one
    that matches two country rows produces two.
    """
    star = build_scholarship_star(spark, data_dir, output_root)
    return star.joined(SPECIALIZATION_DIM).select(
        "scholarships_id",
        "spec_id",
        "country_id",
        "spec_desc",
        "academic_year",
        "educational_level",
        "sex",
        "student_count",
    )


def fact_trimmed_keys(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build a star with trimmed join keys and a deduplicated country dimension.

    This recovers the batches that exact matching drops, without double-counting any.
    """
    root = resolve_output_root(spark, output_root)
    trimmed_countries_df = read_input(spark, data_dir, "country_stats").withColumn(
        "country", F.trim("country")
    )
    countries = to_country_members(
        deduplicate_countries(append_country_groups(trimmed_countries_df))
    )
    batches_df = read_distinct_batches(
        spark,
        data_dir,
        ["academic_year", "country", "educational_level", "specialization", "sex"],
    ).withColumns(
        {
            "country": F.trim("country"),
            "specialization": F.trim("specialization"),
            "student_count": F.col("student_count").cast("float"),
        }
    )
    with scratch_scope():
        star = store_star(
            TRACEABLE_STAR,
            materialize(batches_df),
            {COUNTRY_DIM.table: countries},
            root,
        )
    return star.joined().select(
        "scholarships_id",
        "record_id",
        "country_name",
        F.col("population").alias("country_population"),
        "spec_desc",
        "student_count",
    )


def star_quality_suite(
    spark: SparkSession, data_dir: str, star_root: str | None = None
) -> DataFrame:
    """Report the row count of each table in the star and whether it is non-empty."""
    tables = _open_or_build_star(spark, data_dir, star_root).tables()
    return check_has_rows(
        {
            "country": tables[COUNTRY_DIM.table],
            "specialization": tables[SPECIALIZATION_DIM.table],
            "scholarships": tables[SCHOLARSHIP_STAR.fact_table],
        }
    )


def star_integrity_check(
    spark: SparkSession, data_dir: str, star_root: str | None = None
) -> DataFrame:
    """Check that surrogate keys are dense, natural keys are unique and no facts are orphaned."""
    return check_integrity(_open_or_build_star(spark, data_dir, star_root))


def star_report(
    spark: SparkSession, data_dir: str, star_root: str | None = None
) -> DataFrame:
    """List the star's facts with their specialization, country and population."""
    return build_country_report(_open_or_build_star(spark, data_dir, star_root))


def report_preview(
    spark: SparkSession, data_dir: str, star_root: str | None = None
) -> DataFrame:
    """Return the 50 report rows with the lowest ids; each task emits only its local top 50."""
    return (
        star_report(spark, data_dir, star_root)
        .orderBy("scholarships_id")
        .limit(PREVIEW_ROWS)
    )


def fact_counts_by_sex(
    spark: SparkSession, data_dir: str, star_root: str | None = None
) -> DataFrame:
    """Count the star's male and female batches."""
    return count_batches_by_sex(
        _open_or_build_star(spark, data_dir, star_root),
        ids_may_repeat=star_root is not None,
    )


def ad_hoc_star_query(
    spark: SparkSession,
    data_dir: str,
    star_root: str | None = None,
    query: str | None = None,
) -> DataFrame:
    """Register the star's tables as views and run a SQL query (default: the regional overview)."""
    _open_or_build_star(spark, data_dir, star_root).create_views()
    return spark.sql(query or REGIONAL_OVERVIEW)


# Pre-aggregate the facts so that even the most frequent specialization does not skew the joins.
REGIONAL_OVERVIEW = """
    SELECT trim(c.world_region) AS world_region,
           f.academic_year,
           count(DISTINCT c.country_name) AS destinations,
           count(DISTINCT s.spec_desc) AS specializations,
           CAST(sum(f.batches) AS BIGINT) AS batches,
           coalesce(sum(f.students), 0) AS students
    FROM (
        SELECT country_id, spec_id, academic_year, count(*) AS batches, sum(student_count) AS students
        FROM scholarships GROUP BY country_id, spec_id, academic_year
    ) AS f
    JOIN countries AS c ON c.country_id = f.country_id
    JOIN specializations AS s ON s.spec_id = f.spec_id
    GROUP BY trim(c.world_region), f.academic_year
"""


def build_country_report(star: Star) -> DataFrame:
    """Return the facts with their specialization, country and population, excluding country groups."""
    return (
        star.joined()
        .filter(~is_country_group(F.col("country_name")))
        .select(
            "scholarships_id",
            F.col("spec_desc").alias("specialization_name"),
            "country_name",
            F.col("population").alias("country_population"),
            "sex",
            "educational_level",
            "academic_year",
            "student_count",
        )
    )


def count_batches_by_sex(star: Star, ids_may_repeat: bool = False) -> DataFrame:
    """Count male and female batches (0 if none). A freshly built star needs no deduplication."""
    facts_df = (
        star.facts.select("scholarships_id", "sex").distinct()
        if ids_may_repeat
        else star.facts
    )
    counts_df = facts_df.agg(
        *(F.count_if(F.col("sex") == code).alias(code) for code in (MALE, FEMALE))
    )
    return counts_df.unpivot([], [MALE, FEMALE], "sex", "batches")


def aggregate_by_member(star: Star) -> DataFrame:
    """Return fact and student totals for each country name and specialization pair that has facts."""
    return (
        star.joined()
        .groupBy("country_name", "spec_desc")
        .agg(
            F.count("*").alias("facts"), sum_or_zero("student_count").alias("students")
        )
    )


def sum_finite_students() -> Column:
    """Return an aggregate that sums the finite ``student_count`` values, or zero if there are none."""
    return sum_or_zero(
        F.when(is_finite(F.col("student_count")), F.col("student_count"))
    )


def aggregate_by_country(star: Star) -> DataFrame:
    """Count facts, distinct non-null specializations and students for each country name that has facts."""
    return (
        star.joined()
        .groupBy("country_name")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("spec_desc").alias("specializations"),
            sum_finite_students().alias("students"),
        )
    )


def _open_or_build_star(
    spark: SparkSession, data_dir: str, star_root: str | None
) -> Star:
    """Open the star under ``star_root`` read-only, or build one in scratch if no root is given."""
    if star_root is None:
        return build_scholarship_star(spark, data_dir)
    return open_scholarship_star(spark, star_root)


def _materialize_staged_batches(
    spark: SparkSession, data_dir: str, records: DataFrame | None
) -> SizedTable:
    cleaned = clean_batches(spark, data_dir, records)
    pruned = cleaned.with_rows(cleaned.df.drop("scholarship_type"))
    staged_batches, _ = pruned.store(create_scratch_dir(spark), STAGED_BATCHES_TABLE)
    return staged_batches


def _stage_country_members(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_countries(read_input(spark, data_dir, "country_stats"))
    return to_country_members(append_country_groups(cleaned.df))


JOBS = (
    country_dimension,
    specialization_dimension,
    scholarship_fact,
    fact_trimmed_keys,
    star_quality_suite,
    star_integrity_check,
    star_report,
    report_preview,
    fact_counts_by_sex,
    ad_hoc_star_query,
)
