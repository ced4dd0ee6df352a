"""DuckDB reference queries for the audit jobs."""

from string import ascii_lowercase, ascii_uppercase

from starwright.plans.inputs import BATCH_TEXT_COLUMNS, COUNTRY_COLUMNS
from starwright.plans.staging_sql import (
    BATCHES_CTE,
    GROUP_NAMES_SQL,
    NON_EMPTY_PREDICATE,
    KNOWN_COUNTRIES_CTE,
    KNOWN_YEARS_SQL,
    COUNTRY_LIST_CTE,
    RECORDS_CTE,
    BATCH_COLUMNS_SQL,
    translate_sql,
)

_NORMALIZED_COUNTRY = (
    f"translate(trim(country, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
)

UNMATCHED_BATCHES = f"""
    WITH {BATCHES_CTE}, {KNOWN_COUNTRIES_CTE}
    SELECT record_id, country, student_count,
           CASE WHEN coalesce(trim(country, ' '), '') = '' THEN 'missing'
                WHEN trim(country, ' ') IN (SELECT trim(country, ' ') FROM known) THEN 'padding'
                WHEN {_NORMALIZED_COUNTRY} IN (SELECT {_NORMALIZED_COUNTRY} FROM known) THEN 'case'
                ELSE 'unknown' END AS reason
    FROM batches ANTI JOIN known USING (country)
"""

LOAD_RECONCILIATION = f"""
    WITH {RECORDS_CTE},
    marked AS (
        SELECT *, {NON_EMPTY_PREDICATE} AS filled,
               record_id > min(record_id) OVER (PARTITION BY {BATCH_COLUMNS_SQL}) AS repeated
        FROM records
    )
    SELECT academic_year,
           CASE WHEN NOT filled THEN 'empty' WHEN repeated THEN 'duplicate'
                WHEN country IN {GROUP_NAMES_SQL} THEN 'group'
                WHEN country IN (SELECT country FROM country_stats) THEN 'reported'
                ELSE 'unmatched' END AS outcome,
           count(*) AS row_count, coalesce(sum(student_count), 0) AS students
    FROM ({translate_sql("marked", ["country"])}) GROUP BY 1, 2
"""

COUNTRY_KEY_CHECK = f"""
    WITH {BATCHES_CTE}, {COUNTRY_LIST_CTE},
    members AS (
        SELECT country FROM (SELECT DISTINCT {", ".join(COUNTRY_COLUMNS)} FROM listed)
        WHERE country IS NOT NULL
        UNION ALL SELECT unnest(list_value{GROUP_NAMES_SQL})
    ),
    names AS (
        SELECT country AS country_name, count(*) AS name_rows,
               count(*) OVER (PARTITION BY {_NORMALIZED_COUNTRY}) - 1 AS lookalikes,
               (SELECT count(*) FROM batches WHERE batches.country = members.country) AS batches
        FROM members GROUP BY country
    )
    SELECT *, names.batches * (name_rows - 1) AS extra_facts, name_rows = 1 AND lookalikes = 0 AS passed
    FROM names
"""

BATCH_RULE_VIOLATIONS = f"""
    WITH {RECORDS_CTE},
    verdicts AS (
        SELECT record_id, unnest(['year', 'sex', 'count', 'country', 'specialization']) AS rule_name,
               unnest([academic_year IN {KNOWN_YEARS_SQL}, sex IN ('1', '2'),
                       isfinite(student_count) AND student_count >= 1
                           AND student_count = floor(student_count),
                       trim(country, ' ') <> '', trim(specialization, ' ') <> '']) AS holds
        FROM ({translate_sql("records")})
    )
    SELECT record_id, rule_name, count(*) OVER (PARTITION BY record_id)::INT AS rules_broken
    FROM verdicts WHERE holds IS NOT TRUE
"""

BATCH_GRAIN_CHECK = f"""
    WITH {BATCHES_CTE}
    SELECT {", ".join(BATCH_TEXT_COLUMNS)}, count(*) AS batches, min(record_id) AS first_record_id,
           count(DISTINCT student_count) + (count(student_count) < count(*))::INT AS distinct_sizes,
           min(student_count) AS min_size, max(student_count) AS max_size
    FROM batches GROUP BY ALL HAVING count(*) > 1
"""
