"""DuckDB reference queries for the star schema jobs."""

from starwright.plans.staging_sql import (
    BATCHES_CTE,
    GROUP_NAMES_SQL,
    STAGED_BATCHES_CTE,
    STAGED_COUNTRIES_CTE,
)
from starwright.plans.star import REGIONAL_OVERVIEW

COUNTRIES_CTE = f"""{STAGED_COUNTRIES_CTE},
    countries AS (
        SELECT row_number() OVER (ORDER BY row_id NULLS LAST, country) - 1 AS country_id,
               country AS country_name, world_region, population, coastline_ratio, net_migration,
               gdp_per_capita
        FROM staged_countries
    )"""

SPECIALIZATIONS_CTE = f"""{STAGED_BATCHES_CTE},
    specializations AS (
        SELECT row_number() OVER (ORDER BY spec_desc NULLS LAST) - 1 AS spec_id, spec_desc
        FROM (SELECT DISTINCT specialization AS spec_desc FROM staged)
    )"""

STAR_CTE = f"""{COUNTRIES_CTE}, {SPECIALIZATIONS_CTE},
    scholarships AS (
        SELECT row_number() OVER (ORDER BY record_id, country_id) - 1 AS scholarships_id, spec_id,
               country_id, academic_year, educational_level, sex, student_count::FLOAT AS student_count
        FROM staged
        JOIN countries ON country = country_name
        JOIN specializations ON specialization IS NOT DISTINCT FROM spec_desc
    )"""

COUNTRY_DIMENSION = f"WITH {COUNTRIES_CTE} SELECT * FROM countries"

SPECIALIZATION_DIMENSION = f"WITH {SPECIALIZATIONS_CTE} SELECT * FROM specializations"

SCHOLARSHIP_FACT = f"""
    WITH {STAR_CTE}
    SELECT scholarships_id, spec_id, country_id, spec_desc, academic_year, educational_level, sex,
           student_count
    FROM scholarships JOIN specializations USING (spec_id)
"""

STAR_QUALITY_SUITE = f"""
    WITH {STAR_CTE}
    SELECT *, record_count > 0 AS passed FROM (
        SELECT 'country' AS table_name, count(*) AS record_count FROM countries
        UNION ALL SELECT 'specialization', count(*) FROM specializations
        UNION ALL SELECT 'scholarships', count(*) FROM scholarships
    )
"""

_KEY_CHECKS_SQL = " UNION ALL ".join(
    f"""
        SELECT '{table}' AS table_name, 'repeated_keys' AS check_name,
               count(*) - count(DISTINCT {key}) AS faults FROM {table}
        UNION ALL
        SELECT '{table}', 'key_gaps', coalesce(max({key}) + 1, 0) - count(DISTINCT {key}) FROM {table}"""
    for table, key in (
        ("scholarships", "scholarships_id"),
        ("countries", "country_id"),
        ("specializations", "spec_id"),
    )
)

STAR_INTEGRITY_CHECK = f"""
    WITH {STAR_CTE}
    SELECT *, faults = 0 AS passed FROM (
        {_KEY_CHECKS_SQL}
        UNION ALL SELECT 'countries', 'repeated_names', count(country_name) - count(DISTINCT country_name)
            FROM countries
        UNION ALL SELECT 'specializations', 'repeated_names', count(*) - count(DISTINCT [spec_desc])
            FROM specializations
        UNION ALL SELECT 'countries', 'orphan_facts', count(*)
            FROM scholarships ANTI JOIN countries USING (country_id)
        UNION ALL SELECT 'specializations', 'orphan_facts', count(*)
            FROM scholarships ANTI JOIN specializations USING (spec_id)
    )
"""

STAR_REPORT = f"""
    WITH {STAR_CTE}
    SELECT scholarships_id, spec_desc AS specialization_name, country_name,
           population AS country_population, sex, educational_level, academic_year, student_count
    FROM scholarships JOIN countries USING (country_id) JOIN specializations USING (spec_id)
    WHERE country_name NOT IN {GROUP_NAMES_SQL}
"""

REPORT_PREVIEW = f"{STAR_REPORT} ORDER BY scholarships_id LIMIT 50"

FACT_COUNTS_BY_SEX = f"""
    WITH {STAR_CTE}
    SELECT sex, count(DISTINCT scholarships_id) AS batches
    FROM (VALUES ('1'), ('2')) AS codes(sex) LEFT JOIN scholarships USING (sex)
    GROUP BY sex
"""

AD_HOC_STAR_QUERY = f"WITH {STAR_CTE} {REGIONAL_OVERVIEW}"

FACT_TRIMMED_KEYS = f"""
    WITH {BATCHES_CTE},
    first_rows AS (
        SELECT trim(country, ' ') AS country_name, population FROM country_stats
        QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY row_id) = 1
    ),
    members AS (
        SELECT * FROM first_rows
        UNION ALL SELECT *, 0 FROM (SELECT unnest(list_value{GROUP_NAMES_SQL}) AS country_name)
        ANTI JOIN first_rows USING (country_name)
    )
    SELECT row_number() OVER (ORDER BY record_id) - 1 AS scholarships_id, record_id, country_name,
           population AS country_population, trim(specialization, ' ') AS spec_desc,
           student_count::FLOAT AS student_count
    FROM batches JOIN members ON trim(country, ' ') = country_name
"""
