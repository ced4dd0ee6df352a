"""DuckDB reference queries for the exact profiling jobs."""

from collections.abc import Iterable

from starwright.plans.inputs import (
    RAW_BATCH_COLUMNS,
    RAW_COUNTRY_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    NUMERIC_INDICATOR_COLUMNS,
)
from starwright.plans.staging_sql import (
    BATCHES_CTE,
    RECORDS_CTE,
    REVISIONS_CTE,
    STAGED_BATCHES_CTE,
    render_for_each,
)

_UNION = " UNION ALL "
_REVISION_COLUMNS = ("revision_id", "published_at", *RAW_COUNTRY_COLUMNS)
_REVISION_TEXT_COLUMNS = [
    name for name in RAW_COUNTRY_COLUMNS if name not in NUMERIC_INDICATOR_COLUMNS
]


def _non_numeric_predicate(name: str) -> str:
    if name in ("student_count", *NUMERIC_INDICATOR_COLUMNS):
        return f"NOT (isfinite({name}::DOUBLE) AND {name} >= 0)"
    return rf"NOT regexp_full_match({name}, '\p{{Nd}}+\.?\p{{Nd}}*|\.\p{{Nd}}+')"


def unpivot_sql(source: str, columns: Iterable[str], id_columns: str) -> str:
    """Build a query that unpivots ``columns`` into ``column_name`` and ``cell_value``, keeping ``id_columns``."""
    return render_for_each(
        f"SELECT '{{0}}' AS column_name, {{0}} AS cell_value, {id_columns} FROM {source}",
        columns,
        _UNION,
    )


def _batch_column_profile_sql(name: str) -> str:
    sample_expr = (
        "NULL" if name == "student_count" else f"list({name} ORDER BY first_id)[1:10]"
    )
    return f"""
        SELECT '{name}' AS column_name, count(*) AS distinct_count,
               coalesce(sum(copies) FILTER ({name} IS NULL), 0)::BIGINT AS missing_count,
               100 * missing_count / sum(copies) AS missing_pct,
               CASE WHEN distinct_count > 10 THEN {sample_expr} END AS sample_values,
               coalesce(bool_or({_non_numeric_predicate(name)}), false) AS non_numeric
        FROM (SELECT {name}, count(*) AS copies, min(record_id) AS first_id
              FROM records GROUP BY ALL)"""


TABLE_INFO = """
    SELECT row_number() OVER ()::INT AS column_no, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS data_type,
           (SELECT count(*) FROM country_revisions) AS row_count,
           (SELECT count(*)::INT FROM (DESCRIBE country_revisions)) AS column_count
    FROM (DESCRIBE country_revisions)
"""

NULL_COUNTS = f"WITH {RECORDS_CTE} " + render_for_each(
    """SELECT '{0}' AS column_name, count(*) - count({0}) AS missing_count,
              count({0}) AS present_count, count(*) AS row_count FROM records""",
    ("record_id", "received_at", *RAW_BATCH_COLUMNS),
    _UNION,
)

MISSING_SHARE = f"WITH {REVISIONS_CTE} " + render_for_each(
    """SELECT '{0}' AS column_name, count(*) - count({0}) AS missing_count,
              100 * missing_count / count(*) AS missing_pct FROM revisions HAVING missing_count > 0""",
    _REVISION_COLUMNS,
    _UNION,
)

PROFILE_REPORT = f"WITH {RECORDS_CTE} " + _UNION.join(
    map(_batch_column_profile_sql, RAW_BATCH_COLUMNS)
)

DISTINCT_SAMPLE = f"""
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(revision_id))::INT
               AS sample_no,
           cell_value AS sample_value, count(*) OVER (PARTITION BY column_name) AS distinct_count
    FROM ({unpivot_sql("country_revisions", _REVISION_TEXT_COLUMNS, "revision_id")})
    GROUP BY column_name, cell_value
    QUALIFY distinct_count > 10 AND sample_no <= 10
"""

NON_NUMERIC_COLUMNS = f"WITH {REVISIONS_CTE} " + _UNION.join(
    f"""SELECT '{name}' AS column_name, count(*) > 0 AS non_numeric, count(*) AS failing_cells,
               count(DISTINCT {name}) AS failing_values FROM revisions WHERE {_non_numeric_predicate(name)}"""
    for name in RAW_COUNTRY_COLUMNS
)

VALUE_FREQUENCIES = """
    SELECT specialization, row_count, row_number() OVER by_frequency AS frequency_rank,
           100 * row_count / sum(row_count) OVER () AS share_pct,
           100 * sum(row_count) OVER by_frequency / sum(row_count) OVER () AS cumulative_pct
    FROM (SELECT specialization, count(*) AS row_count FROM scholarship_batches
          WHERE specialization IS NOT NULL GROUP BY ALL)
    WINDOW by_frequency AS (ORDER BY row_count DESC, specialization)
"""

EXPLORATION_SUMMARY = f"""
    WITH {STAGED_BATCHES_CTE},
    cells AS (
        {unpivot_sql("staged", ["sex", "scholarship_type", "country", "academic_year", "specialization"], "1")}
    )
    SELECT column_name, cell_value, count(*) AS batches,
           sum(batches) OVER (PARTITION BY column_name)::BIGINT AS present_rows,
           (10000 * batches // present_rows + (2 * (10000 * batches % present_rows) >= present_rows)::INT)
               / 100 AS share_pct
    FROM cells WHERE cell_value IS NOT NULL GROUP BY column_name, cell_value
"""

PROFILE_DRIFT_BY_YEAR = f"""
    WITH {BATCHES_CTE},
    cells AS ({unpivot_sql("batches", DESCRIPTIVE_COLUMNS, "academic_year")}),
    counts AS (
        SELECT column_name, later, cell_value,
               count(*) FILTER (academic_year = earlier) AS rows_before,
               count(*) FILTER (academic_year = later) AS rows_after,
               sum(rows_before) OVER step AS all_before, sum(rows_after) OVER step AS all_after
        FROM cells JOIN (VALUES ('2015', '2016'), ('2016', '2017'), ('2017', '2018')) AS y(earlier, later)
            ON academic_year IN (earlier, later)
        GROUP BY column_name, later, cell_value
        WINDOW step AS (PARTITION BY column_name, later)
    )
    SELECT column_name, later AS academic_year, count(*) FILTER (rows_before = 0) AS new_values,
           count(*) FILTER (rows_after = 0) AS gone_values,
           sum(abs(rows_after / all_after - rows_before / all_before)) / 2 AS drift
    FROM counts WHERE all_before > 0 AND all_after > 0 GROUP BY column_name, later
"""

BATCH_SIZE_SUMMARY = f"""
    WITH {BATCHES_CTE}
    SELECT country, count(*) AS batches, min(student_count) AS min_size,
           quantile_cont(student_count, 0.25) AS q1_size, quantile_cont(student_count, 0.5) AS median_size,
           quantile_cont(student_count, 0.75) AS q3_size, quantile_cont(student_count, 0.99) AS p99_size,
           max(student_count) AS max_size, avg(student_count) AS mean_size
    FROM batches WHERE isfinite(student_count) GROUP BY country
"""
