"""DuckDB reference queries for the jobs that run on a stored star schema."""

from starwright.plans.staging_sql import (
    GROUP_NAMES_SQL,
    RECORDS_CTE,
    BATCH_COLUMNS_SQL,
    render_for_each,
    translate_sql,
)
from starwright.plans.star_sql import STAR_CTE

_FACT_VALUE_COLUMNS_SQL = "academic_year, educational_level, sex, student_count"
_FACTS_CTE = """facts AS (
        SELECT * REPLACE (CASE WHEN NOT isnan(student_count) THEN student_count END AS student_count)
        FROM stored_scholarships
    )"""

STORED_STAR_REPORT = f"""
    WITH {_FACTS_CTE}
    SELECT scholarships_id, spec_desc AS specialization_name, country_name, population AS country_population,
           sex, educational_level, academic_year, student_count
    FROM facts JOIN stored_countries USING (country_id) JOIN stored_specializations USING (spec_id)
    WHERE country_name NOT IN {GROUP_NAMES_SQL}
"""

STAR_YEAR_RELOAD = f"""
    WITH {_FACTS_CTE}, {RECORDS_CTE},
    staying AS (SELECT * FROM facts WHERE academic_year IS DISTINCT FROM '2018'),
    reissue AS (
        SELECT min(record_id) AS record_id, {BATCH_COLUMNS_SQL} FROM records WHERE academic_year = '2018'
        GROUP BY {BATCH_COLUMNS_SQL}
    ),
    matched AS (
        SELECT * FROM ({translate_sql("reissue")})
        JOIN (SELECT country_name AS country, min(country_id) AS country_id FROM stored_countries GROUP BY 1)
        USING (country)
    ),
    members AS (
        SELECT spec_desc, min(spec_id) AS spec_id FROM stored_specializations GROUP BY 1
        UNION ALL
        SELECT specialization, (SELECT coalesce(max(spec_id), -1) FROM stored_specializations)
            + row_number() OVER (ORDER BY specialization NULLS LAST)
        FROM (SELECT specialization FROM matched EXCEPT SELECT spec_desc FROM stored_specializations)
    )
    SELECT scholarships_id, spec_id, country_id, NULL::BIGINT AS record_id, {_FACT_VALUE_COLUMNS_SQL} FROM staying
    UNION ALL
    SELECT (SELECT coalesce(max(scholarships_id), -1) FROM staying) + row_number() OVER (ORDER BY record_id),
           spec_id, country_id, record_id, {_FACT_VALUE_COLUMNS_SQL}::FLOAT
    FROM matched JOIN members ON specialization IS NOT DISTINCT FROM spec_desc
"""

STAR_YEAR_PUBLISH = f"""
    WITH {_FACTS_CTE}
    SELECT scholarships_id, spec_id, country_id, NULL::BIGINT AS record_id, {_FACT_VALUE_COLUMNS_SQL}, false AS is_current
    FROM facts
    UNION ALL
    SELECT *, true FROM ({STAR_YEAR_RELOAD})
"""


def _key_mapping_sql(source: str, key_column: str, name: str) -> str:
    return f"""
        SELECT {key_column} AS old_key, {name}, dense_rank() OVER (ORDER BY lowest) - 1 AS {key_column}
        FROM (
            SELECT *, min({key_column}) OVER (PARTITION BY {name}) AS lowest
            FROM (FROM (SELECT DISTINCT * FROM {source}) QUALIFY count(*) OVER (PARTITION BY {key_column}) = 1)
        )"""


_COUNTRIES_SUBQUERY = """(
    SELECT * REPLACE (CASE WHEN NOT isnan(gdp_per_capita) THEN gdp_per_capita END AS gdp_per_capita)
    FROM stored_countries)"""

# Facts that share an old key may be renumbered in any order, so the new key is omitted.
REPAIRED_FACTS_WITHOUT_IDS = f"""
    WITH {_FACTS_CTE}
    SELECT scholarships_id AS old_scholarships_id, s.spec_id, c.country_id, country_name, spec_desc, {_FACT_VALUE_COLUMNS_SQL}
    FROM (SELECT DISTINCT * FROM facts) AS f
    JOIN ({_key_mapping_sql(_COUNTRIES_SUBQUERY, "country_id", "country_name")}) AS c ON c.old_key = f.country_id
    JOIN ({_key_mapping_sql("stored_specializations", "spec_id", "spec_desc")}) AS s ON s.old_key = f.spec_id
"""

# The assignment of rows to files is unspecified, so the file number is omitted.
CLUSTERED_FACTS_WITHOUT_FILES = f"WITH {_FACTS_CTE} SELECT * FROM facts"

SPECIALIZATION_REPORT_MART = """
    WITH placed AS (
        SELECT spec_id, student_count,
               (SELECT min(country_name) FROM stored_countries WHERE country_id = f.country_id) AS destination
        FROM stored_scholarships AS f
    ),
    totals AS (
        SELECT spec_id, count(*) AS facts, sum(student_count) FILTER (isfinite(student_count)) AS students,
               count(DISTINCT destination) AS destinations
        FROM placed GROUP BY spec_id
    ),
    leaders AS (
        SELECT spec_id, destination, count(*) AS led FROM placed WHERE destination IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY spec_id ORDER BY led DESC, destination) = 1
    )
    SELECT spec_id, spec_desc, coalesce(facts, 0) AS facts, coalesce(students, 0) AS students,
           coalesce(destinations, 0) AS destinations, destination AS top_destination,
           coalesce(led, 0) AS top_destination_facts
    FROM (SELECT DISTINCT * FROM stored_specializations)
    LEFT JOIN totals USING (spec_id) LEFT JOIN leaders USING (spec_id)
"""

_CHANGE_TYPES = ("kept", "removed", "added")
_STUDENT_SUM_TEMPLATE = (
    "coalesce(sum(student_count) FILTER (fate = '{0}' AND isfinite(student_count)), 0)"
)

STAR_REBUILD_CHANGES = f"""
    WITH {_FACTS_CTE}, {STAR_CTE},
    earlier AS (
        SELECT country_name, spec_desc, {_FACT_VALUE_COLUMNS_SQL}
        FROM facts JOIN stored_countries USING (country_id) JOIN stored_specializations USING (spec_id)
    ),
    later AS (
        SELECT country_name, spec_desc, {_FACT_VALUE_COLUMNS_SQL}
        FROM scholarships JOIN countries USING (country_id) JOIN specializations USING (spec_id)
    ),
    fates AS (
        SELECT 'kept' AS fate, * FROM (FROM earlier INTERSECT ALL FROM later)
        UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM later)
        UNION ALL SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)
    )
    SELECT country_name, academic_year, {render_for_each("count(*) FILTER (fate = '{0}') AS facts_{0}", _CHANGE_TYPES)},
           {render_for_each(_STUDENT_SUM_TEMPLATE + " AS students_{0}", _CHANGE_TYPES)}
    FROM fates GROUP BY ALL
"""
