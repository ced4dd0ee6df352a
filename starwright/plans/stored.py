"""Jobs that report on, reload and repair a star schema written by an earlier load."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starwright.functions.cells import is_finite, nan_to_null, sum_or_zero
from starwright.operators.clustering import write_clustered
from starwright.operators.lookup import lookup
from starwright.operators.mart import Mart, MartSection, write_mart
from starwright.operators.publishing import PublishedStar
from starwright.operators.quality import report_row_checks
from starwright.operators.recode import translate_values
from starwright.operators.repair import old_key_name, repair_star
from starwright.operators.schema import apply_schema
from starwright.operators.star import Star, open_star
from starwright.operators.star_changes import CHANGE_TYPES, diff_facts
from starwright.operators.yearly_editions import YearPartitionedEditions
from starwright.operators.yearly_star import YearPartitionedStar
from starwright.plans.inputs import (
    ACADEMIC_YEARS,
    STAGED_BATCH_SCHEMA,
    resolve_output_root,
    read_input,
    read_value_dictionary,
)
from starwright.plans.staging import deduplicate_records
from starwright.plans.star import (
    COUNTRY_DIM,
    SCHOLARSHIP_STAR,
    SPECIALIZATION_DIM,
    TRACEABLE_STAR,
    count_batches_by_sex,
    build_scholarship_star,
    build_country_report,
    sum_finite_students,
    open_scholarship_star,
)
from starwright.sources.files import join_path, qualify_path, is_same_path
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import SizedTable, materialize

log = logging.getLogger(__name__)

CLUSTERED_FACTS_TABLE = "clustered_scholarships"
SPECIALIZATION_MART_TABLE = "specialization_mart"
FACT_FILE_COUNT = 20

_FACT_VALUE_COLUMNS = ("academic_year", "educational_level", "sex", "student_count")


def stored_star_report(
    spark: SparkSession, data_dir: str, star_root: str | None = None
) -> DataFrame:
    """Run row checks and report on an existing star without rebuilding or modifying it."""
    return build_star_report(resolve_star(spark, data_dir, star_root))


def build_star_report(star: Star) -> DataFrame:
    """Log the star's row checks and batch counts by sex, and return its report with NaN as null.

    Nothing is cleaned or written. Duplicate facts and keys multiply rows, and facts with a null or
    unmatched foreign key are dropped; :func:`star_repair` writes a copy without these defects.
    """
    report_row_checks(star.tables())
    for sex, batch_count in count_batches_by_sex(star, ids_may_repeat=True).collect():
        log.info("sex %s has %d batches", sex, batch_count)
    return nan_to_null(build_country_report(star))


def star_year_reload(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    star_root: str | None = None,
    year: str = ACADEMIC_YEARS[-1],
) -> DataFrame:
    """Overwrite one academic year of a stored star with its reissued batches, and return all facts.

    The job works on a copy under ``output_root``, which the first reload creates and later reloads
    reuse; reloading that copy from a different source star is rejected. Reissued facts carry their
    ``record_id``; all other facts are unchanged.
    """
    partitioned_star = YearPartitionedStar(
        spark,
        TRACEABLE_STAR,
        _resolve_separate_output_root(spark, star_root, output_root),
        "academic_year",
    )
    source_path = qualify_path(spark, data_dir if star_root is None else star_root)
    if partitioned_star.exists():
        partitioned_star.check_source(source_path)
    else:
        partitioned_star.copy_from(
            _with_record_id(resolve_star(spark, data_dir, star_root)), source_path
        )
    with scratch_scope():
        return _select_traceable_facts(
            partitioned_star.replace_year(
                year, _stage_reissued_batches(spark, data_dir, year)
            )
        )


def star_year_publish(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    star_root: str | None = None,
    year: str = ACADEMIC_YEARS[-1],
) -> DataFrame:
    """Publish one reissued academic year without affecting readers, and return both editions' facts.

    The target is the star published under ``output_root``; if there is none, the source star is published
    there first. The new edition reuses the previous edition's files for all other years. Facts with
    ``is_current`` false are the snapshot still seen by a reader that opened the star before the reissue.
    """
    published_star = PublishedStar(
        spark, TRACEABLE_STAR, resolve_output_root(spark, output_root)
    )
    editions = YearPartitionedEditions(published_star, "academic_year")
    if not published_star.exists():
        editions.publish_copy(resolve_star(spark, data_dir, star_root))
    elif star_root is not None and not is_same_path(
        spark, star_root, published_star.root
    ):
        raise FileExistsError(
            f"{published_star.root} already has editions; give no other star to reissue a year"
        )
    previous_star = _with_record_id(published_star.open())
    with scratch_scope():
        editions.replace_year(year, _stage_reissued_batches(spark, data_dir, year))
    previous_facts_df = _select_traceable_facts(previous_star).withColumn(
        "is_current", F.lit(False)
    )
    return previous_facts_df.union(
        _select_traceable_facts(published_star.open()).withColumn(
            "is_current", F.lit(True)
        )
    )


def star_repair(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    star_root: str | None = None,
) -> DataFrame:
    """Write a repaired copy of a star with invalid keys, and return its facts with their natural keys.

    Duplicate dimension members are merged and all surrogate keys are renumbered densely. Rows that
    cannot be resolved are quarantined under ``set_aside``. The source star is not modified.
    """
    root = _resolve_separate_output_root(spark, star_root, output_root)
    repaired_star = repair_star(resolve_star(spark, data_dir, star_root), root)
    key_columns = (
        "scholarships_id",
        old_key_name("scholarships_id"),
        "spec_id",
        "country_id",
    )
    return repaired_star.joined().select(
        *key_columns, "country_name", "spec_desc", *_FACT_VALUE_COLUMNS
    )


def star_rebuild_changes(
    spark: SparkSession, data_dir: str, star_root: str | None = None
) -> DataFrame:
    """Diff a stored star against a rebuild from the input tables, by country and year.

    Facts are matched on their dimensions' natural keys and their own values, ignoring surrogate keys.
    For each country and year in either star, returns the kept, removed and added fact counts and their
    finite student totals. The new star is built in scratch, and the stored star is not modified.
    """
    changes_df = diff_facts(
        resolve_star(spark, data_dir, star_root),
        build_scholarship_star(spark, data_dir),
    )
    finite_student_count = F.when(
        is_finite(F.col("student_count")), F.col("student_count").cast("double")
    )
    return changes_df.groupBy("country_name", "academic_year").agg(
        *(F.sum(change).alias(f"facts_{change}") for change in CHANGE_TYPES),
        *(
            sum_or_zero(finite_student_count * F.col(change)).alias(
                f"students_{change}"
            )
            for change in CHANGE_TYPES
        ),
    )


def fact_clustered_write(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    star_root: str | None = None,
    files: int = FACT_FILE_COUNT,
) -> DataFrame:
    """Write the facts to evenly sized files, clustered by country and specialization for data skipping.

    Returns every row as read back, with NaN as null and its file number. The source star is not
    modified; use ``ClusteredTable.open`` to read the copy.
    """
    facts_df = nan_to_null(resolve_star(spark, data_dir, star_root).facts)
    root = resolve_output_root(spark, output_root)
    cluster_columns = [COUNTRY_DIM.key, SPECIALIZATION_DIM.key]
    return write_clustered(
        facts_df, root, CLUSTERED_FACTS_TABLE, cluster_columns, files
    ).with_file_numbers()


def specialization_report_mart(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    star_root: str | None = None,
) -> DataFrame:
    """Write a star bucketed by specialization, and return each specialization's totals and top destination.

    Later reports by specialization can open the copy with ``open_mart`` and avoid shuffling the fact table.
    """
    root = join_path(resolve_output_root(spark, output_root), SPECIALIZATION_MART_TABLE)
    return specialization_summary(
        write_mart(resolve_star(spark, data_dir, star_root), SPECIALIZATION_DIM, root)
    )


def specialization_summary(mart: Mart) -> DataFrame:
    """Return the fact, student and destination counts and top destination of each distinct specialization.

    Specializations without facts are included. A fact's destination is the minimum country name for its
    ``country_id``, if any. The top destination has the most facts, with ties broken by ascending name.
    """
    countries = mart.dimensions[COUNTRY_DIM.table]
    destinations = countries.df.groupBy("country_id").agg(
        F.min("country_name").alias("destination")
    )
    return mart.by_member(partial(_summarize_section, countries.derive(destinations)))


def resolve_star(spark: SparkSession, data_dir: str, star_root: str | None) -> Star:
    """Open the star under ``star_root``, defaulting to the one stored with the input tables."""
    if star_root is not None:
        return open_scholarship_star(spark, star_root)
    return open_star(
        spark, SCHOLARSHIP_STAR, data_dir, folder_pattern="stored_{}.parquet"
    )


def _with_record_id(star: Star) -> Star:
    return replace(
        star, facts=apply_schema(star.facts, StructType().add("record_id", LongType()))
    )


def _select_traceable_facts(star: Star) -> DataFrame:
    key_columns = ("scholarships_id", "spec_id", "country_id", "record_id")
    return nan_to_null(star.facts).select(*key_columns, *_FACT_VALUE_COLUMNS)


def _stage_reissued_batches(
    spark: SparkSession, data_dir: str, year: str
) -> SizedTable:
    records = read_input(spark, data_dir, "scholarship_batches").filter(
        F.col("academic_year") == year
    )
    reissued_df = translate_values(
        deduplicate_records(records), read_value_dictionary(spark, data_dir)
    )
    return materialize(apply_schema(reissued_df, STAGED_BATCH_SCHEMA))


def _summarize_section(destinations: SizedTable, section: MartSection) -> DataFrame:
    sum_exprs = [sum_or_zero(name).alias(name) for name in ("facts", "students")]
    by_country_df = section.facts.groupBy(*section.on, "country_id").agg(
        F.count("*").alias("facts"), sum_finite_students().alias("students")
    )
    members_df = section.members.select(*section.on, "spec_desc").distinct()
    joined_df = members_df.join(by_country_df.hint("merge"), section.on, "left")
    with_destination_df = lookup(
        joined_df, destinations, "country_id", "left", keys_from=section.facts
    )
    by_destination_df = with_destination_df.groupBy(
        *section.per_key, "spec_desc", "destination"
    ).agg(*sum_exprs)
    sort_key = F.when(
        F.isnotnull("destination"),
        F.struct((-F.col("facts")).alias("lack"), "destination"),
    )
    return (
        by_destination_df.groupBy(*section.per_key, "spec_desc")
        .agg(
            *sum_exprs,
            F.count("destination").alias("destinations"),
            F.min(sort_key).alias("top"),
        )
        .select(
            "spec_id",
            "spec_desc",
            "facts",
            "students",
            "destinations",
            F.col("top.destination").alias("top_destination"),
            F.coalesce(-F.col("top.lack"), F.lit(0)).alias("top_destination_facts"),
        )
    )


def _resolve_separate_output_root(
    spark: SparkSession, star_root: str | None, output_root: str | None
) -> str:
    root = resolve_output_root(spark, output_root)
    if star_root is not None and is_same_path(spark, star_root, root):
        raise ValueError("the copy needs another folder than the given star")
    return root


JOBS = (
    stored_star_report,
    star_year_reload,
    star_year_publish,
    star_repair,
    star_rebuild_changes,
    fact_clustered_write,
    specialization_report_mart,
)
# These jobs read the input tables even when star_root is given.
RELOADING_JOBS = (star_year_reload, star_year_publish, star_rebuild_changes)
