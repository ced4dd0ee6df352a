"""DuckDB reference queries for the history jobs."""

from starwright.plans.staging_sql import (
    RECORDS_CTE,
    REVISIONS_CTE,
    BATCH_COLUMNS_SQL,
    render_for_each,
    translate_sql,
)
from starwright.plans.star import COUNTRY_DIM

_VERSIONS = f"""{REVISIONS_CTE},
    closing_rows AS (
        SELECT *, published_at::DATE AS valid_from FROM revisions WHERE country IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY country, valid_from ORDER BY published_at DESC, revision_id DESC
        ) = 1
    ),
    changed_rows AS (
        SELECT * FROM closing_rows WINDOW by_day AS (PARTITION BY country ORDER BY valid_from)
        QUALIFY row_number() OVER by_day = 1
             OR {render_for_each("{0} IS DISTINCT FROM lag({0}) OVER by_day", COUNTRY_DIM.attributes, " OR ")}
    ),
    versions AS (
        SELECT country AS country_name, valid_from,
               lead(valid_from) OVER (PARTITION BY country ORDER BY valid_from) AS valid_to,
               revision_id, {", ".join(COUNTRY_DIM.attributes)}
        FROM changed_rows
    )"""

COUNTRY_HISTORY = f"WITH {_VERSIONS} SELECT * FROM versions"

STUDENTS_AS_OF_DELIVERY = f"""
    WITH {RECORDS_CTE}, {_VERSIONS},
    arrivals AS (
        SELECT min(received_at)::DATE AS arrival, {BATCH_COLUMNS_SQL} FROM records
        WHERE country IS NOT NULL GROUP BY {BATCH_COLUMNS_SQL}
    )
    SELECT country AS country_name, valid_from, valid_to, population, gdp_per_capita,
           count(*) AS batches, coalesce(sum(student_count), 0) AS students,
           CASE WHEN valid_from IS NOT NULL THEN 'revised' WHEN in_feed THEN 'not_yet_revised'
                ELSE 'not_in_feed' END AS status
    FROM (
        SELECT *, country IN (SELECT country_name FROM versions) AS in_feed
        FROM ({translate_sql("arrivals", ["country"])})
    ) AS a
    LEFT JOIN versions AS v
        ON a.country = v.country_name AND arrival >= valid_from AND arrival < coalesce(valid_to, 'infinity')
    GROUP BY ALL
"""
