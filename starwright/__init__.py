"""Profile, clean and translate raw tables, store them as a star schema and query it on Spark."""

__version__ = "0.1.0"
