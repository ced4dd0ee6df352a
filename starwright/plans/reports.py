"""Reporting jobs for totals, rankings and trends of students sent abroad."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.cells import count_true, is_positive, sum_or_zero
from starwright.operators.cleaning import deduplicate_rows, drop_empty_rows
from starwright.operators.numbering import with_rank
from starwright.operators.quality import report_row_checks
from starwright.plans.inputs import (
    ACADEMIC_YEARS,
    BATCH_COLUMNS,
    FEMALE,
    MALE,
    resolve_output_root,
    read_input,
)
from starwright.plans.staging import read_destination_batches, read_distinct_batches
from starwright.sources.tables import materialize, write_table

DASHBOARD_TABLE = "daily_dashboard"
REFRESH_HOUR = 7
TOP_SPECIALIZATIONS = 5
CUBE_COLUMNS = ("academic_year", "scholarship_type", "educational_level", "sex")
CUBE_SUMS_PER_TASK = 50_000


def daily_dashboard_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the increments and running totals per academic year for each daily 07:00 refresh.

    A batch is counted at the first refresh after its earliest delivery, so late-arriving batches do not
    change earlier rows. An empty result is logged as an error.
    """
    records = drop_empty_rows(
        read_input(spark, data_dir, "scholarship_batches"), BATCH_COLUMNS
    )
    shifted_received_at = F.col("received_at") + F.expr(
        f"INTERVAL {24 - REFRESH_HOUR} HOURS"
    )
    cumulative_window = Window.partitionBy("academic_year").orderBy("refresh_date")
    dashboard = (
        deduplicate_rows(records, BATCH_COLUMNS, lowest="received_at")
        .groupBy(
            shifted_received_at.cast("date").alias("refresh_date"), "academic_year"
        )
        .agg(
            F.count("*").alias("new_batches"),
            sum_or_zero("student_count").alias("new_students"),
        )
        .withColumn("total_batches", F.sum("new_batches").over(cumulative_window))
        .withColumn("total_students", F.sum("new_students").over(cumulative_window))
    )
    stored = write_table(
        dashboard, resolve_output_root(spark, output_root), DASHBOARD_TABLE
    ).df
    report_row_checks({DASHBOARD_TABLE: stored})
    return stored


def students_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students per destination and year, with year-over-year change and rate per million people."""
    batches = read_destination_batches(
        spark, data_dir, ["academic_year"], ["population"]
    )
    yearly = (
        batches.filter(in_known_year())
        .groupBy("country_name", "population")
        .agg(
            F.array(
                *(F.count_if(F.col("academic_year") == y) for y in ACADEMIC_YEARS)
            ).alias("counts"),
            F.array(*(sum_students_for_year(year) for year in ACADEMIC_YEARS)).alias(
                "totals"
            ),
        )
        .select(
            "*",
            F.posexplode(F.lit(list(ACADEMIC_YEARS))).alias("place", "academic_year"),
        )
    )
    students = F.get("totals", "place")
    previous = F.get("totals", F.col("place") - 1)
    population = F.col("population")
    return yearly.select(
        "country_name",
        "academic_year",
        F.get("counts", "place").alias("batches"),
        students.alias("students"),
        (students - previous).alias("student_change"),
        F.when(previous > 0, 100 * (students - previous) / previous).alias(
            "change_pct"
        ),
        F.when(population > 0, 1_000_000 * students / population).alias("per_million"),
    )


def students_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up batches and students by region, country and level; ``depth`` separates subtotals from null keys."""
    rollup_columns = ["world_region", "country_name", "educational_level"]
    batches = read_destination_batches(
        spark, data_dir, ["educational_level"], ["world_region"]
    )
    partial_totals = _aggregate_totals(
        batches.withColumn("world_region", F.trim("world_region")), rollup_columns
    )
    depth = (len(rollup_columns) - F.bit_count(F.grouping_id())).cast("int")
    return (
        partial_totals.rollup(*rollup_columns)
        .agg(depth.alias("depth"), *_sum_partial_totals())
        .select("depth", *rollup_columns, "batches", "students")
    )


def students_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of totals over year, type, level and sex, with exact distinct specialization counts.

    Batches are pre-aggregated at the finest grain and repartitioned by specialization, which has at most
    one row per cube cell. The rows are then exploded into the 16 grouping sets within each partition,
    whereas Spark's ``cube`` with a distinct count would shuffle all the exploded rows. Spark sizes tasks
    by input and ignores this fan-out, so the partition count is derived from the pre-aggregated row count.
    """
    grain = [*CUBE_COLUMNS, "specialization"]
    cube_keys = ["totalled_mask", *CUBE_COLUMNS]
    mask = F.col("totalled_mask")
    masked_columns = {
        name: F.when(F.getbit(mask, F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_COLUMNS))
    }
    partial_totals = materialize(
        _aggregate_totals(read_distinct_batches(spark, data_dir, grain), grain)
    )
    num_partitions = max(
        math.ceil(partial_totals.row_count / CUBE_SUMS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return (
        partial_totals.df.repartition(num_partitions, "specialization")
        .withColumn(
            "totalled_mask", F.explode(F.lit(list(range(2 ** len(CUBE_COLUMNS)))))
        )
        .withColumns(masked_columns)
        .groupBy(*cube_keys, "specialization")
        .agg(*_sum_partial_totals())
        .groupBy(*cube_keys)
        .agg(*_sum_partial_totals(), F.count("specialization").alias("specializations"))
    )


def level_by_year_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot students per destination and level into one column per known year and one for all others."""
    batches = read_destination_batches(
        spark, data_dir, ["academic_year", "educational_level"]
    )
    is_other_year = ~F.coalesce(in_known_year(), F.lit(False))
    aggregations = {
        f"students_{year}": sum_students_for_year(year) for year in ACADEMIC_YEARS
    }
    aggregations["students_other"] = sum_or_zero(
        F.when(is_other_year, F.col("student_count"))
    )
    return (
        batches.groupBy("country_name", "educational_level")
        .agg(*(total.alias(name) for name, total in aggregations.items()))
        .withColumn("students_total", sum(F.col(name) for name in aggregations))
    )


def female_share_by_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of female students per specialization and year, with the overall share for that year."""
    sex = F.col("sex")
    batches = read_distinct_batches(
        spark, data_dir, ["academic_year", "specialization", "sex"]
    )
    by_sex = materialize(
        batches.filter(is_valid_batch() & sex.isin(MALE, FEMALE))
        .groupBy("specialization", "academic_year")
        .agg(
            sum_or_zero(F.when(sex == MALE, F.col("student_count"))).alias(
                "male_students"
            ),
            sum_or_zero(F.when(sex == FEMALE, F.col("student_count"))).alias(
                "female_students"
            ),
        )
    ).df
    female = F.col("female_students")
    total = F.col("male_students") + F.col("female_students")
    share_per_known_year = by_sex.groupBy("academic_year").agg(
        (F.sum(female) / F.sum(total)).alias("year_female_share")
    )
    return by_sex.join(F.broadcast(share_per_known_year), "academic_year").select(
        *by_sex.columns, (female / total).alias("female_share"), "year_female_share"
    )


def top_specializations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five specializations per destination and year, with their share of its students.

    Spark keeps only five rows per group in each task before it shuffles for the ranking.
    """
    group_keys = ["country_name", "academic_year"]
    batches = read_destination_batches(
        spark, data_dir, ["academic_year", "specialization"]
    )
    totals = materialize(
        batches.filter(is_valid_batch() & F.col("specialization").isNotNull())
        .groupBy(*group_keys, "specialization")
        .agg(F.sum("student_count").alias("students"))
    ).df
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("students"), "specialization"
    )
    return (
        totals.withColumn("spec_rank", F.row_number().over(rank_window))
        .filter(F.col("spec_rank") <= TOP_SPECIALIZATIONS)
        .join(
            totals.groupBy(*group_keys).agg(F.sum("students").alias("all_students")),
            group_keys,
        )
        .select(
            *group_keys,
            "spec_rank",
            "specialization",
            "students",
            (F.col("students") / F.col("all_students")).alias("student_share"),
        )
    )


def specialization_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank specializations by the least-squares slope of their yearly student counts."""
    batches = read_distinct_batches(
        spark, data_dir, ["academic_year", "specialization"]
    )
    yearly_totals = [sum_students_for_year(year) for year in ACADEMIC_YEARS]
    trends = materialize(
        batches.filter(is_valid_batch() & F.col("specialization").isNotNull())
        .groupBy("specialization")
        .agg(
            sum(yearly_totals).alias("students"),
            count_true(students > 0 for students in yearly_totals).alias(
                "active_years"
            ),
            yearly_slope(yearly_totals).alias("slope"),
        )
    )
    return with_rank(trends.df, "growth_rank", F.round("slope", 6))


def in_known_year() -> Column:
    """Return a predicate that matches batches whose year is in ``ACADEMIC_YEARS``."""
    return F.col("academic_year").isin(*ACADEMIC_YEARS)


def is_valid_batch() -> Column:
    """Return a predicate that matches batches with a known year and a finite, positive student count."""
    return in_known_year() & is_positive(F.col("student_count"))


def sum_students_for_year(year: str) -> Column:
    """Return an aggregate that sums the students of the given academic year, or 0 if there are none."""
    return sum_or_zero(F.when(F.col("academic_year") == year, F.col("student_count")))


def yearly_slope(values: Sequence[Column]) -> Column:
    """Return the least-squares slope per step of two or more evenly spaced values."""
    weights = [2 * step - len(values) + 1 for step in range(len(values))]
    return sum(w * value for w, value in zip(weights, values)) / (
        sum(w * w for w in weights) // 2
    )


def _aggregate_totals(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return batches.groupBy(*keys).agg(
        F.count("*").alias("batches"), sum_or_zero("student_count").alias("students")
    )


def _sum_partial_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("batches", "students")]


JOBS = (
    daily_dashboard_refresh,
    students_by_country_year,
    students_region_rollup,
    students_cube,
    level_by_year_crosstab,
    female_share_by_specialization,
    top_specializations_per_country,
    specialization_trends,
)
