"""Read CSV files as a typed table when they share a header, or as numbered lines when they do not.

Files are split across tasks like any other text input, so a large file is still read in parallel.
Parsing is strict. A record is *malformed*, and never repaired, if it has one of these faults:

``unclosed_quote``    a quoted cell is still open at the end of the record
``text_after_quote``  a closing quote is followed by something other than a comma
``too_many_cells``    it has more cells than its file's header
``too_long``          it spans multiple lines and exceeds the size limit, e.g. after a stray quote
``bad_encoding``      it is not valid UTF-8, e.g. because a spreadsheet saved it in a code page
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from starwright.functions.cells import column, columns
from starwright.functions.code_pages import UTF_8
from starwright.functions.csv_cells import (
    parse_cell,
    parse_header,
    has_unclosed_quote,
    split_line,
    strip_carriage_return,
)
from starwright.functions.numbers import infer_column_type
from starwright.operators.lookup import lookup
from starwright.operators.schema import apply_schema
from starwright.sources.csv_records import MAX_RECORD_BYTES, read_records
from starwright.sources.tables import materialize
from starwright.sources.text_files import add_line_numbers, scan_in_fixed_splits

_BAD_CELLS, _IS_SOUND = "_bad_cells", "_is_sound"


class MalformedCsvError(ValueError):
    """Raised when CSV files have mismatched headers, malformed records or cells of the wrong type."""


@dataclass(frozen=True)
class CsvTable:
    """Valid records as typed ``rows``, and malformed ones in the format of :func:`malformed_records`."""

    rows: DataFrame
    malformed: DataFrame
    malformed_count: int

    def all_rows(self) -> DataFrame:
        """Return the rows, or raise an error identifying the first malformed record if there is one."""
        if self.malformed_count:
            first = self.malformed.drop("text").orderBy("file_id", "line_no").first()
            raise MalformedCsvError(
                f"{self.malformed_count} record(s) are malformed, "
                f"the first by {first.fault} from line {first.line_no} of {first.file_id}"
            )
        return self.rows


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None, **options
) -> DataFrame:
    """Read CSV files, raising on any malformed record. ``options`` are passed to :func:`scan_csv`."""
    return scan_csv(spark, path, types, **options).all_rows()


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    multi_line: bool = False,
    bad_cells: str | None = None,
    longest_bytes: int = MAX_RECORD_BYTES,
    line_end: str = "\n",
    encoding: str = UTF_8,
    recover: bool = False,
) -> CsvTable:
    """Read CSV files that share a header into a typed table, quarantining malformed records.

    Column names come from :func:`column_names`. Values are not trimmed. Null markers such as ``NA``
    and missing trailing cells become null. Column types are taken from ``types``, or else inferred
    from all values in the column. A cell that cannot be cast to its declared type raises
    :class:`MalformedCsvError`; if ``bad_cells`` is set, it becomes null and is counted in a column of that
    name. ``multi_line`` allows line breaks in quoted cells, for records of up to ``longest_bytes``.
    ``encoding`` must be UTF-8 or a single-byte code page.

    A stray quote merges all lines up to the next quote into one malformed record. With ``recover``, only
    the first line of that record is quarantined and parsing resumes at the second. This costs one extra
    pass, which writes no data. A stray quote that is validly closed by a later one is not detected.
    """
    read_options = {
        "multi_line": multi_line,
        "line_end": line_end,
        "encoding": encoding,
    }
    read = partial(
        read_records, spark, path, longest_bytes=longest_bytes, **read_options
    )
    num_columns = (
        _count_header_columns(spark, path, line_end, encoding)
        if recover and multi_line
        else None
    )
    records = read(most_cells=num_columns)
    names = column_names(_get_common_header(records))
    # The column count of a multi-line header is only known after a strict read.
    if (
        recover
        and num_columns is None
        and _has_multiline_malformed_records(records, len(names))
    ):
        records = read(most_cells=len(names))
    parsed_df = _parse_data_records(records, F.lit(len(names)))
    raw_columns = [
        F.get("cells", index).alias(name) for index, name in enumerate(names)
    ]
    cells_df = parsed_df.select(*raw_columns, _IS_SOUND).withColumns(
        {name: parse_cell(name) for name in names}
    )

    declared_types = {
        name: data_type for name, data_type in (types or {}).items() if name in names
    }
    undeclared_names = [name for name in names if name not in declared_types]
    agg_exprs = [
        F.count("*"),
        F.sum(_BAD_CELLS),
        *(infer_column_type(column(name)) for name in undeclared_names),
    ]
    stats_df = (
        apply_schema(cells_df, _build_schema(declared_types), bad_cells=_BAD_CELLS)
        .groupBy(_IS_SOUND)
        .agg(*agg_exprs)
    )
    stats_by_validity = {is_valid: stats for is_valid, *stats in stats_df.collect()}
    _, bad_cell_count, *inferred_types = stats_by_validity.get(
        True, [0, 0, *["string"] * len(undeclared_names)]
    )
    if bad_cell_count and not bad_cells:
        raise MalformedCsvError(
            f"{bad_cell_count} cell(s) under {path} do not fit their declared types"
        )

    schema = _build_schema(
        {**dict(zip(undeclared_names, inferred_types)), **(types or {})}
    )
    valid_df = apply_schema(
        cells_df.where(_IS_SOUND).select(*columns(names)), schema, bad_cells=bad_cells
    )
    return CsvTable(
        valid_df,
        _classify_malformed_records(parsed_df),
        stats_by_validity.get(False, [0])[0],
    )


def malformed_records(
    spark: SparkSession, path: str, *, multi_line: bool = True
) -> DataFrame:
    """Return ``file_id``, ``line_no``, ``line_count``, ``fault`` and ``text`` for each malformed record.

    Each file is validated against its own header. A header with invalid quoting is also reported,
    and the cell count check is then skipped for that file.
    """
    records = read_records(spark, path, multi_line=multi_line)
    headers = records.where("is_header").withColumn(
        "cells", parse_header(F.col("text"))
    )
    column_counts = materialize(
        headers.select("file_id", F.array_size("cells").alias("width"))
    )
    parsed_df = _parse_data_records(
        lookup(records, column_counts, "file_id"), F.col("width")
    )
    return _classify_malformed_records(parsed_df).union(
        _classify_malformed_records(headers.withColumn(_IS_SOUND, _is_parseable()))
    )


def column_names(header: Sequence[str | None]) -> list[str]:
    """Return unique column names for a header, following the pandas naming convention.

    A blank cell at zero-based index n becomes ``Unnamed: n``. A duplicate gets the first unused suffix
    of ``.1``, ``.2`` and so on. Spark is case-insensitive, so ``Id`` is a duplicate of ``id``.
    """
    base_names = [cell or f"Unnamed: {index}" for index, cell in enumerate(header)]
    reserved = {name.lower() for name in base_names}
    seen = set()
    names = []
    for name in base_names:
        if name.lower() in seen:
            name = next(
                f"{name}.{n}" for n in count(1) if f"{name}.{n}".lower() not in reserved
            )
        reserved.add(name.lower())
        seen.add(name.lower())
        names.append(name)
    return names


def read_lines(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read the UTF-8 files under ``path`` as ``file_id`` (the file's path), ``line_no`` and ``line_text``.

    With ``multi_line``, lines spanned by a quoted cell are merged and keep the first line's number.
    """
    if multi_line:
        return read_records(spark, path).select(
            "file_id", "line_no", F.col("text").alias("line_text")
        )
    return add_line_numbers(scan_in_fixed_splits(spark, path))


def _get_common_header(records: DataFrame) -> list[str]:
    """Validate and return the header shared by all files, or an empty list if the files are empty."""
    grouped_headers = records.where("is_header").groupBy(
        parse_header(F.col("text")).alias("cells")
    )
    has_unquoted_cr = F.regexp_replace("text", '"[^"]*+"', "").contains("\r")
    error_flags = (
        F.max(has_unquoted_cr).alias("ends_line"),
        F.max("bad_encoding").alias("bad_encoding"),
    )
    distinct_headers = grouped_headers.agg(
        F.min("file_id").alias("file_id"), *error_flags
    ).take(2)
    for header in distinct_headers:
        if header.bad_encoding:
            raise MalformedCsvError(
                f"the header of {header.file_id} is no UTF-8; give its encoding"
            )
        if header.ends_line:
            raise MalformedCsvError(
                f"lines of {header.file_id} end in lone carriage returns; give line_end"
            )
        if header.cells is None:
            raise MalformedCsvError(
                f"the header of {header.file_id} has broken quoting"
            )
    if len(distinct_headers) > 1:
        first_file, second_file = (header.file_id for header in distinct_headers)
        raise MalformedCsvError(
            f"the header does not conform between {first_file} and {second_file}"
        )
    return distinct_headers[0].cells if distinct_headers else []


def _count_header_columns(
    spark: SparkSession, path: str, line_end: str, encoding: str
) -> int | None:
    """Count the cells in an arbitrary file's first line, or return None if it is not a complete header."""
    lines = scan_in_fixed_splits(spark, path, line_end, encoding).where(
        F.col("split_start") == 0
    )
    text = strip_carriage_return(F.col("line"))
    first_row = lines.where(text != "").select(F.array_size(parse_header(text))).first()
    return first_row[0] if first_row else None


def _has_multiline_malformed_records(records: DataFrame, num_columns: int) -> bool:
    """Return whether any malformed record spans multiple lines."""
    multiline_df = _parse_data_records(
        records.where(F.col("line_count") > 1), F.lit(num_columns)
    )
    return not multiline_df.where(~F.col(_IS_SOUND)).isEmpty()


def _parse_data_records(records: DataFrame, num_columns: Column) -> DataFrame:
    """Split each data record into raw ``cells``, with quotes preserved, and add a validity flag."""
    data_df = records.where(~F.col("is_header") & (F.col("text") != ""))
    # The generator blocks predicate pushdown, so each record is split only once however many filters follow.
    parsed_df = data_df.withColumn(
        "cells", F.explode(F.array(split_line(F.col("text"))))
    )
    has_too_many_cells = F.coalesce(F.array_size("cells") > num_columns, F.lit(False))
    return parsed_df.withColumn(_IS_SOUND, _is_parseable() & ~has_too_many_cells)


def _is_parseable() -> Column:
    return F.isnotnull("cells") & ~F.col("bad_encoding")


def _classify_malformed_records(parsed_df: DataFrame) -> DataFrame:
    fault = (
        F.when(F.col("too_long"), "too_long")
        .when(F.col("bad_encoding"), "bad_encoding")
        .when(F.isnotnull("cells"), "too_many_cells")
        .when(has_unclosed_quote(F.col("text")), "unclosed_quote")
        .otherwise("text_after_quote")
    )
    malformed_df = parsed_df.where(~F.col(_IS_SOUND))
    return malformed_df.select(
        "file_id", "line_no", "line_count", fault.alias("fault"), "text"
    )


def _build_schema(types: Mapping[str, str]) -> StructType:
    return StructType(
        [
            StructField(name, DataType.fromDDL(data_type))
            for name, data_type in types.items()
        ]
    )
