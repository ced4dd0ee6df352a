"""DuckDB reference queries for the staging jobs, and the CTEs shared by other queries.

The ``*_sql`` modules define each job's expected output independently of its Spark implementation.
The tests compare the two; no job uses these modules.
"""

from __future__ import annotations

from collections.abc import Iterable

from starwright.plans.inputs import (
    RAW_BATCH_COLUMNS,
    BATCH_COLUMNS,
    BATCH_TEXT_COLUMNS,
    RAW_COUNTRY_COLUMNS,
    COUNTRY_COLUMNS,
    STRING_INDICATOR_COLUMNS,
)


def render_for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def translate_sql(source: str, columns: Iterable[str] = BATCH_TEXT_COLUMNS) -> str:
    """Build a SELECT from ``source`` that maps ``columns`` through the value dictionary once."""
    label_template = "coalesce((SELECT term_label FROM value_dictionary WHERE term = s.{0}), s.{0}) AS {0}"
    return f"SELECT * REPLACE ({render_for_each(label_template, columns)}) FROM {source} AS s"


def drop_missing_sql(source: str, id_column: str, columns: Iterable[str]) -> str:
    """Build a SELECT from ``source`` that nulls out sparse columns and drops empty rows."""
    null_if_sparse = (
        "CASE WHEN 10 * count({0}) OVER () > count(*) OVER () THEN {0} END AS {0}"
    )
    return f"""
        SELECT * FROM (SELECT {id_column}, {render_for_each(null_if_sparse, columns)} FROM {source})
        WHERE {render_for_each("{0} IS NOT NULL", columns, " OR ")}"""


def clean_table_sql(source: str, id_column: str, columns: Iterable[str]) -> str:
    """Build a SELECT that deduplicates the result of :func:`drop_missing_sql`, keeping the lowest id."""
    return f"""
        SELECT min({id_column}) AS {id_column}, {", ".join(columns)}
        FROM ({drop_missing_sql(source, id_column, columns)}) GROUP BY ALL"""


def _nan_to_null_sql(table: str, name: str) -> str:
    return f"SELECT * REPLACE (CASE WHEN NOT isnan({name}) THEN {name} END AS {name}) FROM {table}"


BATCH_COLUMNS_SQL = ", ".join(BATCH_COLUMNS)
NON_EMPTY_PREDICATE = f"({render_for_each('{0} IS NOT NULL', BATCH_COLUMNS, ' OR ')})"
KNOWN_YEARS_SQL = "('2015', '2016', '2017', '2018')"
GROUP_NAMES_SQL = "('Arab Countries', 'Asian Countries', 'European Countries')"

RECORDS_CTE = f"records AS ({_nan_to_null_sql('scholarship_batches', 'student_count')})"
COUNTRY_LIST_CTE = f"listed AS ({_nan_to_null_sql('country_stats', 'gdp_per_capita')})"
REVISIONS_CTE = (
    f"revisions AS ({_nan_to_null_sql('country_revisions', 'gdp_per_capita')})"
)

COUNTRY_GROUPS_CTE = f"""
    country_groups AS (
        SELECT country, world_region, 0 AS population, 0 AS area_sq_mi, 0 AS gdp_per_capita,
               {render_for_each("'' AS {0}", STRING_INDICATOR_COLUMNS)}
        FROM (VALUES ('Arab Countries', 'MIDLE EAST'), ('Asian Countries', 'ASIA'),
                     ('European Countries', 'EUROPE')) AS g(country, world_region)
    )"""

KNOWN_COUNTRIES_CTE = f"""
    known AS (
        SELECT country FROM country_stats WHERE country IS NOT NULL
        UNION SELECT unnest(list_value{GROUP_NAMES_SQL})
    )"""

STAGED_BATCHES_CTE = f"""{RECORDS_CTE},
    cleaned_records AS ({clean_table_sql("records", "record_id", RAW_BATCH_COLUMNS)}),
    staged AS ({translate_sql("cleaned_records")})"""

STAGED_COUNTRIES_CTE = f"""{COUNTRY_LIST_CTE}, {COUNTRY_GROUPS_CTE},
    staged_countries AS (
        SELECT row_id, {", ".join(COUNTRY_COLUMNS)} FROM ({clean_table_sql("listed", "row_id", RAW_COUNTRY_COLUMNS)})
        UNION ALL BY NAME SELECT * FROM country_groups
    )"""

BATCHES_CTE = f"""{RECORDS_CTE},
    raw_batches AS (
        SELECT min(record_id) AS record_id, {BATCH_COLUMNS_SQL} FROM records WHERE {NON_EMPTY_PREDICATE} GROUP BY ALL
    ),
    batches AS ({translate_sql("raw_batches")})"""

DESTINATION_BATCHES_CTE = f"""{BATCHES_CTE}, {COUNTRY_LIST_CTE},
    destinations AS (
        SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY country ORDER BY row_id) = 1
    ),
    sent AS (SELECT country AS country_name, * FROM batches JOIN destinations USING (country))"""

STAGE_SCHOLARSHIPS = f"""
    WITH {STAGED_BATCHES_CTE}
    SELECT record_id, {", ".join(BATCH_TEXT_COLUMNS)}, student_count::FLOAT AS student_count FROM staged
"""

STAGE_COUNTRIES = f"WITH {STAGED_COUNTRIES_CTE} SELECT * FROM staged_countries"
