"""DuckDB reference queries for the expected output of the translation jobs."""

from starwright.plans.inputs import BATCH_TEXT_COLUMNS, DESCRIPTIVE_COLUMNS
from starwright.plans.profiles_sql import unpivot_sql
from starwright.plans.staging_sql import render_for_each, translate_sql

_RAW_TEXT_COLUMNS = (*BATCH_TEXT_COLUMNS, "remarks", "spare")
_IS_TERM_TEMPLATE = "coalesce({0} IN (SELECT term FROM value_dictionary), false)::INT"

RECODE_VALUES = f"""
    WITH counted AS (
        SELECT record_id, {", ".join(_RAW_TEXT_COLUMNS)}, {render_for_each(_IS_TERM_TEMPLATE, _RAW_TEXT_COLUMNS, " + ")} AS replaced_cells
        FROM scholarship_batches
    )
    {translate_sql("counted", _RAW_TEXT_COLUMNS)}
"""

RECODE_LARGE_DICTIONARY = """
    SELECT record_id, coalesce(v.term_label, t.term_label, specialization) AS spec_desc,
           CASE WHEN v.term IS NOT NULL THEN 'value' WHEN t.term IS NOT NULL THEN 'title' ELSE 'none' END
               AS label_source
    FROM scholarship_batches
    LEFT JOIN value_dictionary AS v ON v.term = specialization
    LEFT JOIN (SELECT DISTINCT * FROM title_dictionary) AS t ON t.term = specialization
"""

DICTIONARY_COVERAGE = f"""
    SELECT *, CASE WHEN trim(cell_value, ' ') = '' THEN 'blank'
                   WHEN cell_value IN (SELECT term_label FROM value_dictionary) THEN 'already_label'
                   WHEN trim(cell_value, ' ') IN (SELECT trim(term, ' ') FROM value_dictionary)
                       THEN 'padding'
                   ELSE 'unknown' END AS reason
    FROM (
        SELECT column_name, cell_value, count(*) AS row_count, min(record_id) AS first_record_id
        FROM ({unpivot_sql("scholarship_batches", DESCRIPTIVE_COLUMNS, "record_id")})
        WHERE cell_value IS NOT NULL AND cell_value NOT IN (SELECT term FROM value_dictionary)
        GROUP BY ALL
    )
"""

DICTIONARY_AUDIT = f"""
    WITH entries AS (
        SELECT 'value' AS dictionary_name, * FROM value_dictionary
        UNION SELECT 'title', * FROM title_dictionary
    ),
    cells AS ({unpivot_sql("scholarship_batches", BATCH_TEXT_COLUMNS, "1")})
    SELECT *, (SELECT count(*) FROM cells WHERE cell_value = e.term) AS uses,
           count(*) OVER (PARTITION BY dictionary_name, term_label) - 1 AS synonyms,
           starts_with(term_label, ' ') OR ends_with(term_label, ' ') AS padded,
           EXISTS (SELECT 1 FROM entries AS other
                   WHERE other.dictionary_name = e.dictionary_name AND other.term = e.term_label) AS chained
    FROM entries AS e
"""
