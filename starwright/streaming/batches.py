"""Streaming jobs for scholarship batches: CSV ingestion, staging, and star schema loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.cells import fingerprint, sum_or_zero
from starwright.operators.cleaning import drop_empty_rows
from starwright.operators.csv_tables import parse_by_header
from starwright.operators.growing_star import GrowingStar
from starwright.operators.recode import translate_values
from starwright.operators.schema import apply_schema
from starwright.plans.increments import BatchLoader
from starwright.plans.inputs import (
    BATCH_COLUMNS,
    BATCH_FILE_SCHEMA,
    STAGED_BATCH_SCHEMA,
)
from starwright.plans.staging import STAGED_BATCHES_TABLE
from starwright.plans.star import SCHOLARSHIP_STAR
from starwright.session import clone_session
from starwright.sources.compaction import compact, is_compaction_due
from starwright.sources.files import get_listing_settings
from starwright.sources.scratch import create_scratch_dir
from starwright.sources.tables import SizedTable, materialize
from starwright.sources.text_files import add_line_numbers, scan_text
from starwright.sources.versions import (
    VERSION_COLUMN,
    list_committed_versions,
    read_increments,
    write_version,
)
from starwright.streaming.runner import Feed, deduplicate_stream

LOADED_ROWS_TABLE = "loaded_rows"
MALFORMED_LINES_TABLE = "malformed_lines"

_LOCATION_FIELDS = [
    StructField("file_id", StringType()),
    StructField("line_no", LongType()),
]
_LOADED_SCHEMA = StructType([*_LOCATION_FIELDS, *BATCH_FILE_SCHEMA])
_MALFORMED_SCHEMA = StructType(
    [*_LOCATION_FIELDS, StructField("line_text", StringType())]
)


def ingest_csv(
    spark: SparkSession, config: Feed, headers: SizedTable
) -> StreamingQuery:
    """Ingest incoming CSV files into ``loaded_rows``, routing unparseable lines to ``malformed_lines``.

    A stream lists files using the current settings of the session that created it, by default with one
    task per file. It is therefore created in a cloned session that limits listing to a few tasks per core.
    """

    def process_micro_batch(lines_df: DataFrame, batch_id: int) -> None:
        parsed = parse_by_header(add_line_numbers(lines_df), headers, BATCH_COLUMNS)
        parsed = parsed.store(create_scratch_dir(spark), "lines")
        write_version(
            parsed.malformed(), config.output_root, MALFORMED_LINES_TABLE, batch_id
        )
        typed_df = apply_schema(parsed.rows(), BATCH_FILE_SCHEMA)
        write_version(typed_df, config.output_root, LOADED_ROWS_TABLE, batch_id)
        _compact_if_due(
            spark, config, batch_id, MALFORMED_LINES_TABLE, LOADED_ROWS_TABLE
        )

    stream_session = clone_session(spark, get_listing_settings(spark))
    return config.start(
        scan_text(config.reader(stream_session), config.inbox),
        LOADED_ROWS_TABLE,
        process_micro_batch,
    )


def summarize_ingestion(spark: SparkSession, output_root: str) -> DataFrame:
    """Return per-file counts of loaded rows, malformed rows, rows with a country, and students."""
    committed_versions = list_committed_versions(spark, output_root, LOADED_ROWS_TABLE)
    loaded_df = read_increments(
        spark, output_root, LOADED_ROWS_TABLE, committed_versions, _LOADED_SCHEMA
    )
    malformed_df = read_increments(
        spark, output_root, MALFORMED_LINES_TABLE, committed_versions, _MALFORMED_SCHEMA
    )
    return (
        loaded_df.unionByName(malformed_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.count_if(F.isnull("line_text")).alias("loaded_rows"),
            F.count("line_text").alias("malformed_rows"),
            F.count("country").alias("rows_with_country"),
            sum_or_zero("student_count").alias("students"),
        )
    )


def stream_distinct_batches(spark: SparkSession, config: Feed) -> DataFrame:
    """Return a deduplicated stream of raw scholarship batches, with empty records dropped."""
    records_df = config.records(spark, "scholarship_batches").select(*BATCH_COLUMNS)
    return deduplicate_stream(drop_empty_rows(records_df), BATCH_COLUMNS)


def stage_batches(
    spark: SparkSession, config: Feed, dictionary: SizedTable
) -> StreamingQuery:
    """Translate new scholarship batches, cast them to the staging schema, and append them to the staging table."""

    def process_micro_batch(batches_df: DataFrame, batch_id: int) -> None:
        staged_df = apply_schema(
            translate_values(batches_df, dictionary), STAGED_BATCH_SCHEMA
        )
        write_version(staged_df, config.output_root, STAGED_BATCHES_TABLE, batch_id)
        _compact_if_due(spark, config, batch_id, STAGED_BATCHES_TABLE)

    return config.start(
        stream_distinct_batches(spark, config),
        STAGED_BATCHES_TABLE,
        process_micro_batch,
    )


def read_staged_batches(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the staging table rows committed so far by :func:`stage_batches`."""
    return read_increments(
        spark, output_root, STAGED_BATCHES_TABLE, schema=STAGED_BATCH_SCHEMA
    ).drop(VERSION_COLUMN)


def load_facts(
    spark: SparkSession, config: Feed, countries_df: DataFrame, dictionary: SizedTable
) -> StreamingQuery:
    """Incrementally load new scholarship batches into the star schema, inserting any new specializations."""
    loader = BatchLoader(
        GrowingStar(spark, SCHOLARSHIP_STAR, config.output_root),
        countries_df,
        dictionary,
    )

    def process_micro_batch(batches_df: DataFrame, batch_id: int) -> None:
        # Row order within a micro-batch is nondeterministic, so facts are ordered by a content hash.
        # Read the rows even if this load is already stored: only reading them commits the streaming state.
        materialized = materialize(
            batches_df.withColumn("record_id", fingerprint(BATCH_COLUMNS))
        )
        loader.load_new_batches(batch_id, materialized)

    return config.start(
        stream_distinct_batches(spark, config),
        SCHOLARSHIP_STAR.fact_table,
        process_micro_batch,
    )


def read_loaded_facts(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the facts committed so far by :func:`load_facts`, joined to their dimension attributes."""
    return (
        GrowingStar(spark, SCHOLARSHIP_STAR, output_root)
        .open()
        .joined()
        .select(
            "scholarships_id",
            "spec_id",
            "spec_desc",
            "country_name",
            "academic_year",
            "educational_level",
            "sex",
            "student_count",
        )
    )


def _compact_if_due(
    spark: SparkSession, config: Feed, batch_id: int, *table_names: str
) -> None:
    """Compact earlier micro-batches when due. The current one is excluded because it can still be replayed."""
    if is_compaction_due(batch_id + 1):
        for name in table_names:
            compact(spark, config.output_root, name, range(batch_id))
