"""DuckDB reference queries for the foreign key discovery and consistency jobs."""

from pyspark.sql.types import LongType, StringType

from starwright.plans.constraints import STATIC_ATTRIBUTES, RAW_TABLES
from starwright.plans.inputs import SCHEMAS
from starwright.plans.staging_sql import render_for_each

_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, typeof({field.name}) AS kind,
               {field.name}::VARCHAR AS cell_value
        FROM {table} WHERE {field.name} IS NOT NULL"""
    for table in RAW_TABLES
    for field in SCHEMAS[table]
    if isinstance(field.dataType, (LongType, StringType))
)

COLUMN_REFERENCES = f"""
    WITH counted AS (SELECT *, count(*) AS copies FROM ({_CELLS}) GROUP BY ALL),
    sized AS (
        SELECT table_name, column_name, kind, count(*) AS size, max(copies) = 1 AS is_unique
        FROM counted GROUP BY ALL
    )
    SELECT d.table_name AS dependent_table, d.column_name AS dependent_column,
           r.table_name AS referenced_table, r.column_name AS referenced_column,
           count(*) AS distinct_values, count(*) FILTER (m.copies IS NULL) AS unmatched_values,
           coalesce(sum(d.copies) FILTER (m.copies IS NULL), 0)::BIGINT AS unmatched_rows,
           r.size AS referenced_values, r.is_unique AS referenced_is_unique
    FROM counted AS d
    JOIN sized AS r ON d.kind = r.kind AND (d.table_name, d.column_name) <> (r.table_name, r.column_name)
    LEFT JOIN counted AS m
        ON m.table_name = r.table_name AND m.column_name = r.column_name AND m.cell_value = d.cell_value
    GROUP BY ALL HAVING 100 * unmatched_rows <= 20 * sum(d.copies)
"""

_MODE_CTE = """usual_{0} AS (
        SELECT country, {0} AS usual, count(*) AS usual_rows,
               (sum(count(*)) OVER (PARTITION BY country))::BIGINT AS group_rows
        FROM traits GROUP BY country, {0}
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, {0} NULLS LAST) = 1
    )"""
_ATTRIBUTE_CTES = f"""
    traits AS (SELECT DISTINCT revision_id, country, {", ".join(STATIC_ATTRIBUTES)} FROM country_revisions),
    {render_for_each(_MODE_CTE, STATIC_ATTRIBUTES)}"""

_CONFLICTS = """
    SELECT revision_id, country, '{0}' AS column_name, {0}::VARCHAR AS cell_value,
           usual::VARCHAR AS usual_value, usual_rows, group_rows
    FROM traits JOIN usual_{0} USING (country) WHERE {0} IS DISTINCT FROM usual"""

COUNTRY_TRAIT_CONFLICTS = f"WITH {_ATTRIBUTE_CTES} {render_for_each(_CONFLICTS, STATIC_ATTRIBUTES, ' UNION ALL ')}"

_REPAIRED_VALUE = """coalesce(
        (SELECT usual FROM usual_{0} AS u WHERE u.country = t.country AND 2 * usual_rows > group_rows), t.{0}
    )"""

COUNTRY_TRAIT_REPAIR = f"""
    WITH {_ATTRIBUTE_CTES}
    SELECT revision_id, country, {render_for_each(_REPAIRED_VALUE + " AS {0}", STATIC_ATTRIBUTES)},
           {render_for_each("(" + _REPAIRED_VALUE + " IS DISTINCT FROM t.{0})::INTEGER", STATIC_ATTRIBUTES, " + ")} AS mended_cells
    FROM traits AS t
"""
