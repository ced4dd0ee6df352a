"""Column expressions for splitting a CSV line into cells.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files. Ingestion
needs strict quoting and per-file headers, so lines are read as text and split here, in Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.cells import column, quoted

# Strings that spreadsheet and dataframe exports use to represent a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_RAW_MISSING_MARKERS_SQL = ", ".join(
    f"'{marker}', '\"{marker}\"'" for marker in MISSING_MARKERS
)
_BYTE_ORDER_MARK = "\ufeff"

# Matches a quoted, unquoted or empty cell. Possessive quantifiers prevent stack overflows on long cells.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'
_LINE_PATTERN = rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z"
_NEXT_CELL_PATTERN = rf"\G({_CELL_PATTERN}),"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_CELL_PATTERN}),)*+"(?:[^"]++|"")*+\z'


def split_line(line: Column) -> Column:
    """Split a line into raw cells, keeping quotes; null if a quote is unclosed or text follows a closing quote."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_CELL_PATTERN), 1),
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return true if the line is well-formed except for an unclosed quote in its last cell."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def continues_quoted_cell(line: Column) -> Column:
    """Return true if the line, assuming it starts inside a quoted cell, also ends inside one."""
    return ~line.contains('"') | F.concat(F.lit('"'), line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def parse_header(line: Column) -> Column:
    """Parse a header into unquoted names, stripping any byte order mark; null if its quoting is malformed."""
    return F.transform(
        split_line(F.regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", "")), unquote
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    content = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def parse_cell(name: str) -> Column:
    """Unquote the raw cells in column ``name``, replacing missing-value markers with null."""
    return F.when(
        F.expr(f"{quoted(name)} NOT IN ({_RAW_MISSING_MARKERS_SQL})"),
        unquote(column(name)),
    )


def missing_marker_to_null(name: str) -> Column:
    """Replace missing-value markers with null in the already unquoted column ``name``."""
    return F.when(
        F.expr(f"{quoted(name)} NOT IN ({_MISSING_MARKERS_SQL})"), column(name)
    )


def all_cells_missing(name: str) -> Column:
    """Return true if every raw (still quoted) cell in the array column ``name`` is a missing-value marker."""
    return F.expr(
        f"forall({quoted(name)}, cell -> cell IN ({_RAW_MISSING_MARKERS_SQL}))"
    )
