"""Column expressions built from Spark's built-in functions; nothing here triggers a Spark job."""
