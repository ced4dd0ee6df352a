"""DuckDB reference queries for the incremental jobs."""

from starwright.plans.staging_sql import (
    NON_EMPTY_PREDICATE,
    KNOWN_COUNTRIES_CTE,
    COUNTRY_LIST_CTE,
    RECORDS_CTE,
    REVISIONS_CTE,
    BATCH_COLUMNS_SQL,
    translate_sql,
)

STAR_INCREMENTAL_LOAD = f"""
    WITH {RECORDS_CTE}, {KNOWN_COUNTRIES_CTE},
    first_records AS (
        SELECT *, 1 + (received_at >= '2016-09-01')::INT + (received_at >= '2017-09-01')::INT
                    + (received_at >= '2018-09-01')::INT AS load_no
        FROM records WHERE {NON_EMPTY_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY {BATCH_COLUMNS_SQL} ORDER BY load_no, record_id) = 1
    ),
    facts AS (
        SELECT *, min(load_no) OVER (PARTITION BY specialization) AS spec_load_no
        FROM ({translate_sql("first_records")}) JOIN known USING (country)
    )
    SELECT row_number() OVER (ORDER BY load_no, record_id) - 1 AS scholarships_id, record_id, load_no,
           country AS country_name,
           dense_rank() OVER (ORDER BY spec_load_no, specialization NULLS LAST) - 1 AS spec_id,
           specialization AS spec_desc, spec_load_no, student_count::FLOAT AS student_count
    FROM facts
"""

_LOAD_NUMBER_TEMPLATE = "1 + ({0} >= '2016-09-01')::INT + ({0} >= '2017-09-01')::INT + ({0} >= '2018-09-01')::INT"

LATE_COUNTRY_REPLAY = f"""
    WITH {RECORDS_CTE}, {KNOWN_COUNTRIES_CTE},
    first_records AS (
        SELECT *, {_LOAD_NUMBER_TEMPLATE.format("received_at")} AS load_no FROM records WHERE {NON_EMPTY_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY {BATCH_COLUMNS_SQL} ORDER BY load_no, record_id) = 1
    ),
    arrivals AS (
        SELECT country, min(load_no) AS known_from FROM (
            SELECT country, 3 AS load_no FROM known
            UNION ALL SELECT country, {_LOAD_NUMBER_TEMPLATE.format("published_at")} FROM country_revisions
        ) GROUP BY country
    )
    SELECT record_id, country AS country_name, specialization AS spec_desc,
           student_count::FLOAT AS student_count, load_no,
           CASE WHEN known_from IS NOT NULL THEN greatest(load_no, known_from) END AS fact_load_no,
           if(known_from IS NULL, 'waiting', 'fact') AS status
    FROM ({translate_sql("first_records")}) LEFT JOIN arrivals USING (country)
"""

DELIVERY_REPEAT_CHECK = f"""
    WITH {RECORDS_CTE},
    loaded AS (
        SELECT *, greatest(4 - dense_rank() OVER (ORDER BY received_at DESC), 0)::INT AS load_no FROM records
    ),
    traced AS (
        SELECT record_id, load_no, first(record_id) OVER batch AS first_record_id,
               first(load_no) OVER batch AS first_load_no
        FROM loaded WHERE {NON_EMPTY_PREDICATE}
        WINDOW batch AS (PARTITION BY {BATCH_COLUMNS_SQL} ORDER BY load_no, record_id)
    )
    SELECT record_id, load_no,
           CASE WHEN record_id = first_record_id THEN 'new' WHEN load_no = first_load_no THEN 'same_load'
                ELSE 'earlier_load' END AS outcome,
           first_record_id, first_load_no
    FROM traced
"""

_UPSERT_ATTRIBUTES_SQL = ", ".join(
    f"CASE WHEN revision_id IS NULL THEN f.{name} ELSE l.{name} END AS {name}"
    for name in (
        "world_region",
        "population",
        "coastline_ratio",
        "net_migration",
        "gdp_per_capita",
    )
)

COUNTRY_DIMENSION_UPSERT = f"""
    WITH {COUNTRY_LIST_CTE}, {REVISIONS_CTE},
    first_rows AS (
        SELECT * FROM listed WHERE country IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY row_id) = 1
    ),
    latest AS (
        SELECT * FROM revisions WHERE country IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY published_at DESC, revision_id DESC) = 1
    )
    SELECT row_number() OVER (ORDER BY row_id NULLS LAST, country) - 1 AS country_id,
           country AS country_name, {_UPSERT_ATTRIBUTES_SQL}, revision_id,
           CASE WHEN row_id IS NULL THEN 'inserted' WHEN revision_id IS NULL THEN 'kept'
                ELSE 'updated' END AS origin
    FROM first_rows AS f FULL JOIN latest AS l USING (country)
"""
