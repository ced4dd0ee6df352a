"""Parse the numbered lines of many CSV files, each with its own header, into rows and columns.

All functions take lines as ``file_id``, ``line_no`` and ``line_text``. Empty lines are skipped and
a file's first non-empty line is its header. A data line is *malformed* if its quoting is invalid or
it has more cells than the header, and *short* if it has fewer. Per-file metadata is joined to the
lines, so no file has to be processed by a single task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.csv_cells import (
    all_cells_missing,
    parse_cell,
    parse_header,
    split_line,
)
from starwright.functions.numbers import infer_column_type
from starwright.operators.lookup import lookup
from starwright.sources.tables import SizedTable, materialize, write_table

log = logging.getLogger(__name__)

LOADED, MALFORMED = "loaded", "malformed"


@dataclass(frozen=True)
class ParsedLines:
    """Data lines with their ``status`` (loaded or malformed) and the requested columns as strings."""

    lines: DataFrame
    columns: tuple[str, ...]

    def rows(self) -> DataFrame:
        """Return ``file_id``, ``line_no`` and the parsed columns of the well-formed lines."""
        loaded_df = self.lines.filter(F.col("status") == LOADED)
        return loaded_df.select("file_id", "line_no", *self.columns)

    def malformed(self) -> DataFrame:
        """Return ``file_id``, ``line_no`` and ``line_text`` of the malformed lines."""
        malformed_df = self.lines.filter(F.col("status") == MALFORMED)
        return malformed_df.select("file_id", "line_no", "line_text")

    def store(self, root: str, name: str) -> ParsedLines:
        """Parse once and write a table, quarantining malformed lines in the ``status=malformed`` partition."""
        stored = write_table(
            self.lines,
            root,
            name,
            partition_by=["status"],
            open_files=3,
            metrics={MALFORMED: F.count_if(F.col("status") == MALFORMED)},
        )
        malformed_count = stored.metrics[MALFORMED]
        log.info(
            "%s: %d data lines, %d set aside as malformed",
            name,
            stored.row_count,
            malformed_count,
        )
        return ParsedLines(stored.df, self.columns)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with the header's line number (``header_line``) and unquoted cells (``header``).

    ``header`` is empty if it is malformed or the file has only empty lines. In the latter case,
    ``header_line`` is null.
    """
    non_empty_line_no = F.when(F.col("line_text") != "", F.col("line_no"))
    header_lines = materialize(
        lines.groupBy("file_id").agg(F.min(non_empty_line_no).alias("header_line"))
    )
    join_keys = {"file_id": "file_id", "line_no": "header_line"}
    header_text_df = lookup(lines, header_lines, join_keys, "left_semi").select(
        "file_id", F.col("line_text").alias("text")
    )
    headers_df = header_lines.df.join(header_text_df, "file_id", "left")
    cells = parse_header(F.col("text"))
    empty_array = F.array().cast("array<string>")
    return headers_df.select(
        "file_id", "header_line", F.coalesce(cells, empty_array).alias("header")
    )


def translate_header_cells(lines: DataFrame, dictionary: SizedTable) -> DataFrame:
    """Return one row per file and header cell: its 1-based position, text, name and whether it was translated."""
    return _map_header_cells(extract_file_headers(lines), dictionary).filter(
        F.col("column_no").isNotNull()
    )["file_id", "column_no", "header_text", "header_name", "translated"]


def parse_by_header(
    lines: DataFrame, dictionary: SizedTable, column_names: Sequence[str]
) -> ParsedLines:
    """Parse the requested columns, mapping each to the leftmost header cell that translates to its name.

    A column that is absent from a file is null in that file's rows.
    """
    layouts = _resolve_file_layouts(lines, dictionary, column_names)
    cell_exprs = {
        name: F.get("cells", F.col("places")[index] - 1)
        for index, name in enumerate(column_names)
    }
    return _build_parsed_lines(_split_data_lines(lines, layouts), cell_exprs)


def parse_by_position(lines: DataFrame, column_names: Sequence[str]) -> ParsedLines:
    """Map cells to ``column_names`` by position, ignoring the names in the header.

    A file whose header has a different column count is skipped, and both counts are logged.
    """
    widths_df = extract_file_headers(lines).select(
        "file_id", "header_line", F.size("header").alias("width")
    )
    width_mismatch = F.col("width") != len(column_names)
    layouts = materialize(
        widths_df,
        misfits=F.count_if(width_mismatch),
        example=F.min(F.when(width_mismatch, F.col("width"))),
    )
    if layouts.metrics["misfits"]:
        log.error(
            "%d file(s) not loaded: the header has %d cells, the schema %d columns",
            layouts.metrics["misfits"],
            layouts.metrics["example"],
            len(column_names),
        )
    split_df = _split_data_lines(
        lines, layouts.derive(layouts.df.filter(~width_mismatch))
    )
    return _build_parsed_lines(
        split_df,
        {name: F.get("cells", index) for index, name in enumerate(column_names)},
    )


def audit_files(
    lines: DataFrame, dictionary: SizedTable, required_columns: Sequence[str]
) -> DataFrame:
    """Count each file's data, malformed, short and all-missing lines, and list its absent columns.

    A file passes if it has every required column, no malformed lines and at least one value.
    """
    layouts = _resolve_file_layouts(lines, dictionary, required_columns)
    is_well_formed = ~F.col("malformed")
    counters = {
        "data_lines": F.count("*"),
        "malformed_lines": F.count_if("malformed"),
        "short_lines": F.count_if(is_well_formed & (F.size("cells") < F.col("width"))),
        "all_missing_lines": F.count_if(is_well_formed & all_cells_missing("cells")),
    }
    counts_df = (
        _split_data_lines(lines, layouts)
        .groupBy("file_id")
        .agg(*(counter.alias(name) for name, counter in counters.items()))
    )
    absent_columns = F.filter(
        F.lit(list(required_columns)), lambda _, index: F.col("places")[index].isNull()
    )
    audit_df = layouts.df.join(counts_df, "file_id", "left").fillna(0, list(counters))
    return audit_df.select(
        "file_id", *counters, absent_columns.alias("absent_columns")
    ).withColumn(
        "passed",
        (F.size("absent_columns") == 0)
        & (F.col("malformed_lines") == 0)
        & (F.col("data_lines") > F.col("all_missing_lines")),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """For each file and column, count the present and missing cells and infer a type that fits them all.

    Columns default to ``string`` in a file with no well-formed data lines.
    """
    headers = materialize(extract_file_headers(lines))
    widths_df = headers.df.select(
        "file_id", "header_line", F.size("header").alias("width")
    )
    split_df = _split_data_lines(lines, headers.derive(widths_df))
    padded_cells = F.concat(
        "cells", F.array_repeat(F.lit(""), F.col("width") - F.size("cells"))
    )
    column_stats_df = (
        split_df.select(
            "file_id",
            F.posexplode(F.when(~F.col("malformed"), padded_cells)).alias(
                "index", "cell"
            ),
        )
        .withColumn("value", parse_cell("cell"))
        .groupBy("file_id", "index")
        .agg(
            F.count("value").alias("present_cells"),
            F.count_if(F.isnull("value")).alias("missing_cells"),
            infer_column_type(F.col("value")).alias("inferred_type"),
        )
    )
    defaults = {"present_cells": 0, "missing_cells": 0, "inferred_type": "string"}
    return (
        headers.df.select(
            "file_id", F.posexplode("header").alias("index", "header_text")
        )
        .join(column_stats_df, ["file_id", "index"], "left")
        .fillna(defaults)
        .select(
            "file_id", (F.col("index") + 1).alias("column_no"), "header_text", *defaults
        )
    )


def _map_header_cells(headers_df: DataFrame, dictionary: SizedTable) -> DataFrame:
    """Explode and translate the header cells. A file with no header cells yields one row with nulls."""
    cells_df = headers_df.select(
        "file_id",
        "header_line",
        F.posexplode_outer("header").alias("index", "header_text"),
    )
    return lookup(cells_df, dictionary, {"header_text": "term"}, "left").withColumns(
        {
            "column_no": F.col("index") + 1,
            "header_name": F.coalesce("term_label", "header_text"),
            "translated": F.col("term_label").isNotNull(),
        }
    )


def _resolve_file_layouts(
    lines: DataFrame, dictionary: SizedTable, column_names: Sequence[str]
) -> SizedTable:
    """Return each file's ``header_line``, ``width`` and ``places`` (the 1-based positions of ``column_names``)."""
    positions = [
        F.min(F.when(F.col("header_name") == name, F.col("column_no")))
        for name in column_names
    ]
    return materialize(
        _map_header_cells(extract_file_headers(lines), dictionary)
        .groupBy("file_id", "header_line")
        .agg(
            F.count("column_no").cast("int").alias("width"),
            F.array(*positions).alias("places"),
        )
    )


def _split_data_lines(lines: DataFrame, layouts: SizedTable) -> DataFrame:
    """Join data lines to their file's layout, adding the still-quoted ``cells`` and a ``malformed`` flag."""
    return (
        lookup(lines.filter(F.col("line_text") != ""), layouts, "file_id")
        .filter(F.col("line_no") > F.col("header_line"))
        .withColumn("cells", split_line(F.col("line_text")))
        .withColumn(
            "malformed", F.col("cells").isNull() | (F.size("cells") > F.col("width"))
        )
    )


def _build_parsed_lines(split_df: DataFrame, cell_exprs: dict) -> ParsedLines:
    is_well_formed = ~F.col("malformed")
    selected_df = split_df.select(
        "file_id",
        "line_no",
        F.when(~is_well_formed, F.col("line_text")).alias("line_text"),
        *(
            F.when(is_well_formed, cell).alias(name)
            for name, cell in cell_exprs.items()
        ),
        F.when(is_well_formed, LOADED).otherwise(MALFORMED).alias("status"),
    )
    parsed_df = selected_df.withColumns({name: parse_cell(name) for name in cell_exprs})
    return ParsedLines(parsed_df, tuple(cell_exprs))
