"""DuckDB reference queries for the surrogate key and compaction jobs."""

SURROGATE_KEY = """
    SELECT record_id, country,
           row_number() OVER (ORDER BY country NULLS LAST, specialization NULLS LAST, record_id) - 1
               AS batch_key
    FROM scholarship_batches
"""

# The assignment of rows to files is unspecified, so the file number is omitted.
COMPACTED_LOADS_WITHOUT_FILES = """
    SELECT *, date_trunc('week', received_at)::DATE AS load_week FROM scholarship_batches
"""
