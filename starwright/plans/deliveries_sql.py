"""DuckDB reference queries for the CSV delivery jobs."""

from starwright.functions.csv_cells import MISSING_MARKERS
from starwright.plans.inputs import BATCH_COLUMNS
from starwright.plans.staging_sql import render_for_each

_CELL_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'
_MARKERS = render_for_each("'{0}'", MISSING_MARKERS)
NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
INTEGER = "' *[+-]?[0-9]+ *'"


def parsed_lines_ctes(source_table: str) -> str:
    """Build the CTEs that parse a table of numbered CSV lines into ``headers`` and ``data_lines``."""
    return f"""
    filled_lines AS (
        SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
               CASE WHEN is_header AND starts_with(line_text, chr(65279))
                    THEN line_text[2:] ELSE line_text END AS text
        FROM {source_table} WHERE line_text <> ''
    ),
    split_lines AS (
        SELECT *, CASE WHEN regexp_full_match(text, '(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*') THEN list_transform(
                      regexp_extract_all(text || ',', '({_CELL_PATTERN}),', 1),
                      lambda c: CASE WHEN starts_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE c END
                  ) END AS cells
        FROM filled_lines
    ),
    headers AS (SELECT file_id, coalesce(cells, []) AS header FROM split_lines WHERE is_header),
    data_lines AS (
        SELECT file_id, line_no, len(header) AS width, cells IS NULL OR len(cells) > width AS malformed,
               list_transform(cells, lambda c: CASE WHEN c NOT IN ({_MARKERS}) THEN c END) AS contents
        FROM split_lines JOIN headers USING (file_id) WHERE NOT is_header
    )"""


HEADER_CELLS = f"""{parsed_lines_ctes("batch_csv_lines")},
    header_cells AS (
        SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS header_text
        FROM headers
    )"""

NAMED_HEADERS = f"""{HEADER_CELLS},
    named_headers AS (
        SELECT file_id, column_no, header_text, coalesce(d.header_name, header_text) AS header_name,
               d.header_name IS NOT NULL AS translated
        FROM header_cells LEFT JOIN header_dictionary AS d USING (header_text)
    ),
    file_names AS (
        SELECT file_id, list(header_name ORDER BY column_no) AS names FROM named_headers GROUP BY file_id
    )"""

BATCH_ROWS = f"""{NAMED_HEADERS},
    batch_rows AS (
        SELECT file_id, line_no, {render_for_each("contents[list_position(names, '{0}')] AS {0}", BATCH_COLUMNS)}
        FROM data_lines JOIN file_names USING (file_id) WHERE NOT malformed
    )"""

COUNT_AS_NUMBER = f"CASE WHEN regexp_full_match(student_count, {NUMBER_PATTERN}) THEN TRY_CAST(student_count AS DOUBLE) END"

TRANSLATE_HEADERS = f"WITH {NAMED_HEADERS} SELECT * FROM named_headers"

CSV_FILE_AUDIT = f"""
    WITH {NAMED_HEADERS},
    counts AS (
        SELECT file_id, count(line_no) AS data_lines,
               count(*) FILTER (malformed) AS malformed_lines,
               count(*) FILTER (NOT malformed AND len(contents) < width) AS short_lines,
               count(*) FILTER (NOT malformed AND list_count(contents) = 0) AS all_missing_lines,
               count(*) FILTER (NOT malformed AND list_count(contents) > 0) AS filled_lines
        FROM (SELECT DISTINCT file_id FROM batch_csv_lines) LEFT JOIN data_lines USING (file_id)
        GROUP BY file_id
    )
    SELECT file_id, data_lines, malformed_lines, short_lines, all_missing_lines,
           list_filter([{render_for_each("'{0}'", BATCH_COLUMNS)}],
                       lambda name: NOT list_contains(coalesce(names, []), name)) AS absent_columns,
           len(absent_columns) = 0 AND malformed_lines = 0 AND filled_lines > 0 AS passed
    FROM counts LEFT JOIN file_names USING (file_id)
"""

CSV_TYPE_INFERENCE = f"""
    WITH {HEADER_CELLS},
    cells AS (
        SELECT file_id, column_no, header_text, line_no, contents[column_no] AS value
        FROM header_cells LEFT JOIN (SELECT * FROM data_lines WHERE NOT malformed) USING (file_id)
    )
    SELECT file_id, column_no, header_text, count(value) AS present_cells,
           count(line_no) - count(value) AS missing_cells,
           CASE WHEN count(line_no) = 0 OR bool_or(NOT regexp_full_match(value, {NUMBER_PATTERN})) THEN 'string'
                WHEN missing_cells = 0 AND bool_and(
                    regexp_full_match(value, {INTEGER}) AND TRY_CAST(value AS BIGINT) IS NOT NULL
                ) THEN 'bigint'
                ELSE 'double' END AS inferred_type
    FROM cells GROUP BY file_id, column_no, header_text
"""
