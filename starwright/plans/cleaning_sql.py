"""DuckDB reference queries for the cleaning jobs."""

from starwright.plans.inputs import RAW_BATCH_COLUMNS, RAW_COUNTRY_COLUMNS
from starwright.plans.staging_sql import (
    RECORDS_CTE,
    REVISIONS_CTE,
    BATCH_COLUMNS_SQL,
    render_for_each,
    translate_sql,
    drop_missing_sql,
)

_SPARSE_NAMES = render_for_each(
    "CASE WHEN 10 * count({0}) <= count(*) THEN '{0}' END", RAW_BATCH_COLUMNS
)

CLEAN_MISSING = f"""
    WITH {RECORDS_CTE}
    SELECT *, (SELECT list_filter([{_SPARSE_NAMES}], lambda name: name IS NOT NULL) FROM records)
                  AS dropped_columns
    FROM ({drop_missing_sql("records", "record_id", RAW_BATCH_COLUMNS)})
"""

_MISSING_COUNTS = " UNION ALL ".join(
    f"""SELECT {position} AS place, '{name}' AS column_name, count(*) - count({name}) AS missing_count,
               count(*) AS row_count FROM revisions"""
    for position, name in enumerate(RAW_COUNTRY_COLUMNS)
)

DROP_SPARSE_COLUMNS = f"""
    WITH {REVISIONS_CTE},
    counts AS (
        SELECT *, missing_count > 0 AND 10 * missing_count >= 9 * row_count AS dropped
        FROM ({_MISSING_COUNTS})
    )
    SELECT column_name, missing_count, row_count, dropped,
           CASE WHEN NOT dropped THEN row_number() OVER (PARTITION BY dropped ORDER BY place)::INT END
               AS new_column_no
    FROM counts
"""

DEDUP_ROWS = f"WITH {REVISIONS_CTE} SELECT DISTINCT * FROM revisions"

DEDUP_BY_KEY = f"""
    WITH {RECORDS_CTE}
    SELECT record_id, received_at, {BATCH_COLUMNS_SQL}, count(*) OVER (PARTITION BY specialization) AS key_rows
    FROM records QUALIFY row_number() OVER (PARTITION BY specialization ORDER BY record_id) = 1
"""

DUPLICATE_COUNT = (
    f"WITH {RECORDS_CTE}, translated AS ({translate_sql('records')}) "
    + " UNION ALL ".join(
        f"""SELECT '{comparison}' AS comparison, coalesce(sum(copies), 0)::BIGINT AS rows_before,
               count(*) AS rows_after, rows_before - rows_after AS rows_dropped,
               count(*) FILTER (copies > 1) AS repeated_groups
        FROM (SELECT count(*) AS copies FROM {source} GROUP BY {group_by_sql})"""
        for comparison, source, group_by_sql in [
            ("all_cells", "records", ", ".join(RAW_BATCH_COLUMNS)),
            ("batch_columns", "records", BATCH_COLUMNS_SQL),
            ("translated", "translated", BATCH_COLUMNS_SQL),
        ]
    )
)
