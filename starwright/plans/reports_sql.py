"""DuckDB reference queries for the reporting jobs."""

from starwright.plans.inputs import ACADEMIC_YEARS
from starwright.plans.staging_sql import (
    BATCHES_CTE,
    DESTINATION_BATCHES_CTE,
    NON_EMPTY_PREDICATE,
    KNOWN_YEARS_SQL,
    RECORDS_CTE,
    BATCH_COLUMNS_SQL,
    render_for_each,
)

VALID_BATCH_PREDICATE = f"academic_year IN {KNOWN_YEARS_SQL} AND isfinite(student_count) AND student_count > 0"
YEARLY_STUDENTS_SQL = render_for_each(
    "coalesce(sum(student_count) FILTER (academic_year = '{0}'), 0) AS students_{0}",
    ACADEMIC_YEARS,
)
_TOTALS_SQL = "count(*) AS batches, coalesce(sum(student_count), 0) AS students"

DAILY_DASHBOARD_REFRESH = f"""
    WITH {RECORDS_CTE},
    arrivals AS (
        SELECT {BATCH_COLUMNS_SQL}, min(received_at) AS arrival FROM records WHERE {NON_EMPTY_PREDICATE} GROUP BY ALL
    ),
    days AS (
        SELECT arrival::DATE + (hour(arrival) >= 7)::INT AS refresh_date, academic_year,
               count(*) AS new_batches, coalesce(sum(student_count), 0) AS new_students
        FROM arrivals GROUP BY ALL
    )
    SELECT *, (sum(new_batches) OVER so_far)::BIGINT AS total_batches,
           sum(new_students) OVER so_far AS total_students
    FROM days WINDOW so_far AS (PARTITION BY academic_year ORDER BY refresh_date)
"""

STUDENTS_BY_COUNTRY_YEAR = f"""
    WITH {DESTINATION_BATCHES_CTE},
    grid AS (
        SELECT *, unnest(list_value{KNOWN_YEARS_SQL}) AS academic_year
        FROM (SELECT DISTINCT country_name, population FROM sent WHERE academic_year IN {KNOWN_YEARS_SQL})
    ),
    yearly AS (
        SELECT country_name, academic_year, grid.population, count(record_id) AS batches,
               coalesce(sum(student_count), 0) AS students,
               lag(students) OVER (PARTITION BY country_name ORDER BY academic_year) AS previous
        FROM grid LEFT JOIN sent USING (country_name, academic_year)
        GROUP BY country_name, academic_year, grid.population
    )
    SELECT country_name, academic_year, yearly.batches, students, students - previous AS student_change,
           CASE WHEN previous > 0 THEN 100 * student_change / previous END AS change_pct,
           CASE WHEN population > 0 THEN 1000000 * students / population END AS per_million
    FROM yearly
"""

STUDENTS_REGION_ROLLUP = f"""
    WITH {DESTINATION_BATCHES_CTE}
    SELECT (3 - grouping(world_region) - grouping(country_name) - grouping(educational_level))::INT AS depth,
           world_region, country_name, educational_level, {_TOTALS_SQL}
    FROM (SELECT * REPLACE (trim(world_region, ' ') AS world_region) FROM sent)
    GROUP BY ROLLUP (world_region, country_name, educational_level) HAVING count(*) > 0
"""

STUDENTS_CUBE = f"""
    WITH {BATCHES_CTE}
    SELECT grouping(academic_year, scholarship_type, educational_level, sex)::INT AS totalled_mask,
           academic_year, scholarship_type, educational_level, sex, {_TOTALS_SQL},
           count(DISTINCT specialization) AS specializations
    FROM batches GROUP BY CUBE (academic_year, scholarship_type, educational_level, sex)
    HAVING count(*) > 0
"""

LEVEL_BY_YEAR_CROSSTAB = f"""
    WITH {DESTINATION_BATCHES_CTE}
    SELECT country_name, educational_level, {YEARLY_STUDENTS_SQL},
           coalesce(sum(student_count) FILTER ((academic_year IN {KNOWN_YEARS_SQL}) IS NOT TRUE), 0)
               AS students_other,
           coalesce(sum(student_count), 0) AS students_total
    FROM sent GROUP BY ALL
"""

FEMALE_SHARE_BY_SPECIALIZATION = f"""
    WITH {BATCHES_CTE},
    by_sex AS (
        SELECT specialization, academic_year,
               coalesce(sum(student_count) FILTER (sex = '1'), 0) AS male_students,
               coalesce(sum(student_count) FILTER (sex = '2'), 0) AS female_students
        FROM batches WHERE {VALID_BATCH_PREDICATE} AND sex IN ('1', '2') GROUP BY ALL
    )
    SELECT *, female_students / (male_students + female_students) AS female_share,
           sum(female_students) OVER same_year / sum(male_students + female_students) OVER same_year
               AS year_female_share
    FROM by_sex WINDOW same_year AS (PARTITION BY academic_year)
"""

TOP_SPECIALIZATIONS_PER_COUNTRY = f"""
    WITH {DESTINATION_BATCHES_CTE},
    sums AS (
        SELECT country_name, academic_year, specialization, sum(student_count) AS students
        FROM sent WHERE {VALID_BATCH_PREDICATE} AND specialization IS NOT NULL GROUP BY ALL
    )
    SELECT country_name, academic_year,
           row_number() OVER (PARTITION BY country_name, academic_year
                              ORDER BY students DESC, specialization)::INT AS spec_rank,
           specialization, students,
           students / sum(students) OVER (PARTITION BY country_name, academic_year) AS student_share
    FROM sums QUALIFY spec_rank <= 5
"""

SPECIALIZATION_TRENDS = f"""
    WITH {BATCHES_CTE},
    yearly AS (
        SELECT specialization, sum(student_count) AS students,
               count(DISTINCT academic_year)::INT AS active_years, {YEARLY_STUDENTS_SQL},
               (3 * (students_2018 - students_2015) + students_2017 - students_2016) / 10 AS slope
        FROM batches WHERE {VALID_BATCH_PREDICATE} AND specialization IS NOT NULL GROUP BY specialization
    )
    SELECT specialization, students, active_years, slope,
           rank() OVER (ORDER BY round(slope, 6) DESC) AS growth_rank
    FROM yearly
"""
