"""Audit and load delivered CSV files, and build the star schema from them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.cells import fingerprint, sum_or_zero
from starwright.functions.code_pages import UTF_8
from starwright.operators import csv_tables
from starwright.operators.cleaning import (
    SOURCE_ROWS_COLUMN,
    CleaningReport,
    clean,
    drop_empty_rows,
)
from starwright.operators.csv_tables import ParsedLines
from starwright.operators.publishing import store_star
from starwright.operators.quality import report_row_checks
from starwright.operators.recode import rename_columns, translate_values
from starwright.operators.schema import apply_schema
from starwright.operators.star import Star
from starwright.operators.star_changes import PublishCheck
from starwright.plans.inputs import (
    RAW_BATCH_COLUMNS,
    BATCH_COLUMNS,
    BATCH_FILE_SCHEMA,
    BATCH_TEXT_COLUMNS,
    COUNTRY_COLUMNS,
    COUNTRY_FILE_SCHEMA,
    STAGED_BATCH_SCHEMA,
    read_header_dictionary,
    read_input,
)
from starwright.plans.staging import (
    STAGED_BATCHES_TABLE,
    STAGED_COUNTRIES_TABLE,
    deduplicate_countries,
    append_country_groups,
)
from starwright.plans.star import (
    COUNTRY_DIM,
    SCHOLARSHIP_STAR,
    TRACEABLE_STAR,
    to_country_members,
)
from starwright.session import run_concurrently
from starwright.sources.csv_files import read_lines, scan_csv
from starwright.sources.scratch import create_scratch_dir, scratch_scope
from starwright.sources.tables import (
    SizedTable,
    materialize,
    materialize_step,
    write_table,
)

log = logging.getLogger(__name__)

BATCH_LINES = "batch_lines"
COUNTRY_LINES = "country_lines"
MALFORMED_RECORDS = "malformed_records"
EXPORTED_INDEX = "Unnamed: 0"
EXPORTED_SPARE = "remarks.1"


@dataclass(frozen=True)
class CsvBuildResult:
    """The result of :func:`build_star_from_csv`."""

    star: Star
    row_counts: dict[str, int]
    batch_cleaning: CleaningReport
    country_cleaning: CleaningReport

    def named_facts(self) -> DataFrame:
        """Return the fact rows joined with their country and specialization names."""
        return self.star.joined().select(
            "scholarships_id",
            "spec_id",
            "country_id",
            "country_name",
            "spec_desc",
            "academic_year",
            "educational_level",
            "sex",
            "student_count",
        )


def build_star_from_csv(
    spark: SparkSession,
    batch_path: str,
    country_path: str,
    output_root: str,
    headers: SizedTable,
    values: SizedTable,
    *,
    strict: bool = False,
    multi_line: bool = False,
    publish: bool = False,
    gates: Sequence[PublishCheck] = (),
) -> CsvBuildResult:
    """Clean and translate raw batch and country CSV files, then write and validate the star schema.

    ``headers`` and ``values`` are the translation dictionaries. In addition to the three star tables,
    the parsed lines are written to ``batch_lines`` and ``country_lines``, with malformed lines quarantined.
    A rerun overwrites all of these tables. With ``strict``, an empty star table raises an error. With
    ``multi_line``, quoted fields in batch files may contain line breaks. With ``publish``, readers see
    the previous version until the new one is fully written and has passed validation and the ``gates``.
    """
    with scratch_scope():
        (batches, batch_report), (countries, country_report) = run_concurrently(
            spark,
            lambda: _stage_batch_files(
                spark, batch_path, output_root, headers, values, multi_line
            ),
            lambda: _stage_country_file(spark, country_path, output_root),
        )
        members = {
            COUNTRY_DIM.table: to_country_members(append_country_groups(countries.df))
        }
        star = store_star(
            SCHOLARSHIP_STAR,
            batches,
            members,
            output_root,
            publish=publish,
            strict=strict,
            gates=gates,
        )
    row_counts = report_row_checks(star.tables(), strict=strict)
    return CsvBuildResult(star, row_counts, batch_report, country_report)


def build_star_from_export(
    spark: SparkSession,
    export_path: str,
    countries: DataFrame,
    values: SizedTable,
    output_root: str,
    *,
    set_aside: bool = False,
    recover: bool = False,
    encoding: str = UTF_8,
    publish: bool = False,
    gates: Sequence[PublishCheck] = (),
) -> DataFrame:
    """Write the star schema for a dataframe's CSV export, and return the facts with their source remarks.

    The export's unnamed index column is the record id, and its last two columns share the header
    ``remarks``. Quoted fields may span lines, and a non-numeric student count becomes null. ``countries``
    is deduplicated to one dimension member per name. Remarks are returned uncleaned. A malformed record
    fails the build before any write; with ``set_aside``, it is quarantined in ``malformed_records``.
    With ``publish``, readers see the previous version until the new one is fully written, is non-empty
    and has passed the ``gates``. ``recover`` and ``encoding`` are passed to :func:`scan_csv`.
    """
    set_aside_root = output_root if set_aside else None
    read_records = partial(
        _read_exported_records,
        spark,
        export_path,
        set_aside_root,
        recover=recover,
        encoding=encoding,
    )
    records = materialize_step(spark, read_records, bad_cells=sum_or_zero("bad_cells"))
    log.info(
        "%d records, %d cells that are no numbers",
        records.row_count,
        records.metrics["bad_cells"],
    )

    members = {
        COUNTRY_DIM.table: to_country_members(
            deduplicate_countries(append_country_groups(countries))
        )
    }
    with scratch_scope():
        cleaned = clean(records.df, RAW_BATCH_COLUMNS, "record_id")
        translated = translate_values(
            cleaned.df.select("record_id", *BATCH_COLUMNS), values
        )
        staged = materialize(apply_schema(translated, STAGED_BATCH_SCHEMA))
        star = store_star(
            TRACEABLE_STAR,
            staged,
            members,
            output_root,
            publish=publish,
            strict=True,
            gates=gates,
        )
    report_row_checks(star.tables())
    remarks = drop_empty_rows(records.df, ["remarks", "spare"]).select(
        "record_id", "remarks", "spare"
    )
    return (
        star.joined()
        .join(remarks, "record_id", "left")
        .select(
            "scholarships_id",
            "record_id",
            "country_name",
            "spec_desc",
            "academic_year",
            "educational_level",
            "sex",
            "student_count",
            "remarks",
            "spare",
        )
    )


def load_batch_files(
    spark: SparkSession, path: str, headers: SizedTable, output_root: str
) -> DataFrame:
    """Load the well-formed lines of the batch files as typed rows, with their file id and line number.

    Columns are resolved from each file's own header. Malformed lines are quarantined in ``batch_lines``.
    """
    parsed = _store_batch_lines(spark, path, headers, output_root)
    return apply_schema(parsed.rows(), BATCH_FILE_SCHEMA)


def load_country_file(spark: SparkSession, path: str, output_root: str) -> DataFrame:
    """Load the well-formed lines of the country file, mapping fields to the schema by position.

    ``bad_cells`` counts the values in each row that failed to cast and became null. Malformed
    lines are quarantined in ``country_lines``.
    """
    parsed = _store_country_lines(spark, path, output_root)
    return apply_schema(
        parsed.rows().drop("file_id"), COUNTRY_FILE_SCHEMA, bad_cells="bad_cells"
    )


def translate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header field of each delivered file with its translated column name."""
    lines = read_input(spark, data_dir, "batch_csv_lines")
    return csv_tables.translate_header_cells(
        lines, read_header_dictionary(spark, data_dir)
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file passes validation, with its bad line counts and missing columns."""
    lines = read_input(spark, data_dir, "batch_csv_lines")
    return csv_tables.audit_files(
        lines, read_header_dictionary(spark, data_dir), BATCH_COLUMNS
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type that each column of each delivered file would have if loaded without a schema."""
    return csv_tables.infer_column_types(read_input(spark, data_dir, "batch_csv_lines"))


def _read_exported_records(
    spark: SparkSession, path: str, set_aside_root: str | None, **options
) -> DataFrame:
    column_types = dict.fromkeys(
        (*BATCH_TEXT_COLUMNS, "remarks", EXPORTED_SPARE), "string"
    )
    column_types |= {EXPORTED_INDEX: "bigint", "student_count": "double"}
    export = scan_csv(
        spark, path, column_types, multi_line=True, bad_cells="bad_cells", **options
    )
    if set_aside_root is not None:
        write_table(export.malformed, set_aside_root, MALFORMED_RECORDS)
        log.info("%s: %d set aside", MALFORMED_RECORDS, export.malformed_count)
    rows = export.all_rows() if set_aside_root is None else export.rows
    return rename_columns(rows, {EXPORTED_INDEX: "record_id", EXPORTED_SPARE: "spare"})


def _store_batch_lines(
    spark: SparkSession,
    path: str,
    headers: SizedTable,
    root: str,
    multi_line: bool = False,
) -> ParsedLines:
    with scratch_scope():
        lines = read_lines(spark, path, multi_line=multi_line)
        parsed = csv_tables.parse_by_header(lines, headers, BATCH_COLUMNS)
        return parsed.store(root, BATCH_LINES)


def _store_country_lines(spark: SparkSession, path: str, root: str) -> ParsedLines:
    with scratch_scope():
        parsed = csv_tables.parse_by_position(read_lines(spark, path), COUNTRY_COLUMNS)
        return parsed.store(root, COUNTRY_LINES)


def _stage_batch_files(
    spark: SparkSession,
    path: str,
    root: str,
    headers: SizedTable,
    values: SizedTable,
    multi_line: bool,
) -> tuple[SizedTable, CleaningReport]:
    rows = _store_batch_lines(spark, path, headers, root, multi_line).rows()
    # The files have no id column. Ordering facts by content keeps surrogate keys independent of file names.
    rows = rows.withColumn("record_id", fingerprint(BATCH_COLUMNS))
    cleaned = clean(rows, BATCH_COLUMNS, "record_id")
    translated = translate_values(cleaned.df, values, BATCH_COLUMNS)
    typed = cleaned.with_rows(apply_schema(translated, STAGED_BATCH_SCHEMA))
    return typed.store(create_scratch_dir(spark), STAGED_BATCHES_TABLE)


def _stage_country_file(
    spark: SparkSession, path: str, root: str
) -> tuple[SizedTable, CleaningReport]:
    rows = (
        _store_country_lines(spark, path, root)
        .rows()
        .withColumnRenamed("line_no", "row_id")
    )
    cleaned = clean(rows, COUNTRY_COLUMNS, "row_id")
    typed = apply_schema(
        cleaned.df.select("row_id", *COUNTRY_COLUMNS, SOURCE_ROWS_COLUMN),
        COUNTRY_FILE_SCHEMA,
    )
    return cleaned.with_rows(typed).store(
        create_scratch_dir(spark), STAGED_COUNTRIES_TABLE
    )


JOBS = (translate_headers, csv_file_audit, csv_type_inference)
