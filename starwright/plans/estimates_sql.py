"""DuckDB reference query for the forecast job."""

from starwright.plans.reports_sql import VALID_BATCH_PREDICATE, YEARLY_STUDENTS_SQL
from starwright.plans.staging_sql import DESTINATION_BATCHES_CTE

NEXT_YEAR_FORECAST = f"""
    WITH {DESTINATION_BATCHES_CTE},
    series(country_name, educational_level, a, b, c, d) AS (
        SELECT country_name, educational_level, {YEARLY_STUDENTS_SQL} FROM sent WHERE {VALID_BATCH_PREDICATE} GROUP BY ALL
    ),
    trials AS (
        SELECT *, greatest((a + b + c) / 3 + trend_weight * (c - a), 0) - d AS backtest_error
        FROM (SELECT *, unnest(range(11)) / 10 AS trend_weight FROM series)
    )
    SELECT country_name, educational_level, '2019' AS forecast_year, d AS last_year_students,
           greatest((a + b + c + d) / 4 + trend_weight * 2.5 * ((3 * (d - a) + c - b) / 10), 0)
               AS forecast_students,
           trend_weight, backtest_error
    FROM trials
    WHERE trend_weight = (SELECT trend_weight FROM trials GROUP BY trend_weight
                          ORDER BY round(sum(abs(backtest_error)), 6), trend_weight LIMIT 1)
"""
