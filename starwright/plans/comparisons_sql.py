"""DuckDB reference queries for the comparison jobs."""

from itertools import combinations

from starwright.plans.figures_sql import REVISION_VALUES, indicator_values_sql
from starwright.plans.inputs import BATCH_TEXT_COLUMNS, INDICATOR_COLUMNS
from starwright.plans.staging_sql import (
    BATCHES_CTE,
    DESTINATION_BATCHES_CTE,
    render_for_each,
)


def _pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _average_rank(name: str) -> str:
    return f"""rank() OVER (PARTITION BY indicator_name ORDER BY {name})
               + (count(*) OVER (PARTITION BY indicator_name, {name}) - 1) / 2"""


def _association(col_a: str, col_b: str) -> str:
    return f"""(
        WITH pairs AS (SELECT {col_a} AS x, {col_b} AS y FROM batches WHERE {col_a} IS NOT NULL AND {col_b} IS NOT NULL),
        grid AS (
            SELECT x, y, x_total * y_total / (SELECT count(*) FROM pairs) AS expected
            FROM (SELECT x, count(*) AS x_total FROM pairs GROUP BY x),
                 (SELECT y, count(*) AS y_total FROM pairs GROUP BY y)
        )
        SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, coalesce(sum(seen), 0)::BIGINT AS batches,
               count(DISTINCT x) AS values_a, count(DISTINCT y) AS values_b,
               CASE WHEN least(values_a, values_b) > 1
                    THEN fsum(pow(coalesce(seen, 0) - expected, 2) / expected) END AS chi_square,
               sqrt(chi_square / (sum(seen) * (least(values_a, values_b) - 1))) AS cramers_v
        FROM grid LEFT JOIN (SELECT x, y, count(*) AS seen FROM pairs GROUP BY ALL) USING (x, y)
    )"""


COUNTRY_INDICATOR_CORRELATIONS = f"""
    WITH {DESTINATION_BATCHES_CTE},
    totals AS (
        SELECT country, coalesce(sum(student_count) FILTER (isfinite(student_count)), 0) AS students
        FROM sent GROUP BY country
    ),
    ranked AS (
        SELECT *, {_average_rank("value")} AS value_rank, {_average_rank("students")} AS students_rank
        FROM ({indicator_values_sql("destinations", "country")}) JOIN totals USING (country)
    )
    SELECT indicator_name, count(value) AS countries, {_pearson("value", "students")} AS pearson,
           {_pearson("value_rank", "students_rank")} AS spearman
    FROM (VALUES {render_for_each("('{0}')", INDICATOR_COLUMNS)}) AS names(indicator_name)
    LEFT JOIN ranked USING (indicator_name) GROUP BY indicator_name
"""

INDICATOR_CORRELATION_MATRIX = f"""
    WITH {REVISION_VALUES},
    pairs AS (
        SELECT a.indicator_name AS indicator_a, b.indicator_name AS indicator_b, a.value AS x, b.value AS y
        FROM revision_values AS a JOIN revision_values AS b USING (revision_id) WHERE a.place < b.place
    )
    SELECT indicator_a, indicator_b, count(x) AS observations, {_pearson("x", "y")} AS pearson
    FROM (VALUES {", ".join(map(str, combinations(INDICATOR_COLUMNS, 2)))}) AS names(indicator_a, indicator_b)
    LEFT JOIN pairs USING (indicator_a, indicator_b) GROUP BY indicator_a, indicator_b
"""

CATEGORY_ASSOCIATION = f"WITH {BATCHES_CTE} " + " UNION ALL ".join(
    _association(col_a, col_b) for col_a, col_b in combinations(BATCH_TEXT_COLUMNS, 2)
)

PROFILES = f"""{DESTINATION_BATCHES_CTE},
    profiles AS (
        SELECT country_name, specialization, count(*) AS weight
        FROM sent WHERE specialization IS NOT NULL GROUP BY ALL
    )"""

SIMILAR_DESTINATIONS = f"""
    WITH {PROFILES},
    normed AS (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY country_name)) AS norm FROM profiles),
    pairs AS (
        SELECT a.country_name, b.country_name AS other_country,
               sum(a.weight * b.weight) / (a.norm * b.norm) AS similarity,
               count(*) AS shared_specializations
        FROM normed AS a JOIN normed AS b USING (specialization) WHERE a.country_name <> b.country_name
        GROUP BY a.country_name, b.country_name, a.norm, b.norm
    )
    SELECT country_name,
           row_number() OVER (PARTITION BY country_name
                              ORDER BY round(similarity, 9) DESC, other_country)::INT AS similarity_rank,
           other_country, similarity, shared_specializations
    FROM pairs QUALIFY similarity_rank <= 5
"""
