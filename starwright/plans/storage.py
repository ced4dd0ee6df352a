"""Jobs that assign row ids, rebalance output files and compact small files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.numbering import (
    with_dense_key,
    with_file_numbers,
    with_unique_ids,
)
from starwright.plans.inputs import resolve_output_root, read_input
from starwright.sources.compaction import compact
from starwright.sources.tables import count_rows_per_file, measure, write_table
from starwright.sources.versions import (
    VERSION_COLUMN,
    list_committed_versions,
    read_increments,
    write_versions,
)

BATCH_FILE_COUNT = 20
WEEKLY_LOADS_TABLE = "weekly_loads"

_EPOCH_DATE = date(1970, 1, 1)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw batch record a dense surrogate key, ordered by country, specialization and record id."""
    sort_columns = ["country", "specialization", "record_id"]
    records = read_input(spark, data_dir, "scholarship_batches").select(*sort_columns)
    return with_dense_key(measure(records), "batch_key", sort_columns).select(
        "record_id", "country", "batch_key"
    )


def row_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique id to each row of the country feed so that redelivered rows can be distinguished."""
    revisions_df = read_input(spark, data_dir, "country_revisions").select(
        "revision_id", "country"
    )
    return with_unique_ids(revisions_df, "row_tag").df


def rebalance_write(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files: int = BATCH_FILE_COUNT,
) -> DataFrame:
    """Write the batch records to files of nearly equal row counts, and report the counts as read back."""
    records = read_input(spark, data_dir, "scholarship_batches")
    root = resolve_output_root(spark, output_root)
    written_table = write_table(records, root, "scholarship_batches", files=files)
    total_rows = F.lit(written_table.row_count).cast("bigint")
    return count_rows_per_file(written_table.df, files).withColumn(
        "total_rows", total_rows
    )


def load_compaction(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the batch records as weekly loads, then compact their small files without changing any rows.

    Weeks already written are skipped, and the files before and after compaction are logged. Returns
    the rows a new reader would see, each with its ``load_week`` and source file number.
    """
    root = resolve_output_root(spark, output_root)
    write_weekly_loads(read_input(spark, data_dir, "scholarship_batches"), root)
    compact(spark, root, WEEKLY_LOADS_TABLE)
    return with_file_numbers(read_weekly_loads(spark, root), "file_no")


def write_weekly_loads(records: DataFrame, root: str) -> None:
    """Write one load per new calendar week of ``received_at``, versioned by its Monday in epoch days."""
    week_start = F.trunc(F.col("received_at").cast("date"), "week")
    write_versions(
        records.withColumn(VERSION_COLUMN, F.unix_date(week_start)),
        root,
        WEEKLY_LOADS_TABLE,
    )


def read_weekly_loads(
    spark: SparkSession, root: str, weeks: Iterable[date] | None = None
) -> DataFrame:
    """Read all loads, or only the weeks containing the given dates, and add a ``load_week`` column."""
    versions = set(list_committed_versions(spark, root, WEEKLY_LOADS_TABLE))
    if weeks is not None:
        versions &= {(day - _EPOCH_DATE).days - day.weekday() for day in weeks}
    records = read_increments(spark, root, WEEKLY_LOADS_TABLE, sorted(versions))
    return records.withColumn("load_week", F.date_from_unix_date(VERSION_COLUMN)).drop(
        VERSION_COLUMN
    )


JOBS = (surrogate_key, row_tag, rebalance_write, load_compaction)
