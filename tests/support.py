"""Test helpers for building small DataFrames and comparing results with reference SQL."""

import math
import re
import uuid
from contextlib import contextmanager, suppress
from functools import cache, partial
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.session import run_concurrently

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "FLOAT": "float",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples and a Spark schema, preserving NaN values."""
    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [[] for _ in schema]
    arrays = [
        pa.array(values, field.type) for values, field in zip(columns, arrow_schema)
    ]
    return pa.table(arrays, schema=arrow_schema)


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples and a DDL schema string."""
    parsed_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, parsed_schema), parsed_schema)


def write_file(path, text):
    """Write a UTF-8 file without translating line endings, and return its path."""
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def snapshot_files(directory):
    """Return the contents and modification time of every file under the directory, keyed by path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in files}


def collect_rows(df):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows):
    """Sort rows by their non-float values first, so floating-point error cannot change the order."""

    def sort_key(row):
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [
            f"{value + 0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


@cache
def database(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir, sql):
    return database(data_dir).sql(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected = database(data_dir).sql(sql)
    expected_dtypes = [
        (name, SPARK_TYPES[str(sql_type)])
        for name, sql_type in zip(expected.columns, expected.types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_rows(df), expected.fetchall())


def run_check_per_data_dir(spark, data_dirs, check):
    """Call ``check(session, data_dir)`` for all directories concurrently, each in its own session."""

    def run_check(data_dir):
        try:
            check(spark.newSession(), data_dir)
        except AssertionError as error:
            raise AssertionError(f"on {data_dir}: {error}") from error

    run_concurrently(spark, *(partial(run_check, data_dir) for data_dir in data_dirs))


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)(?<!Reused)Exchange ", plan))


def stop(*_, **__):
    """Simulate a process interruption when patched in place of a step."""
    raise InterruptedError


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs that ``action`` triggers."""
    return len(_job_ids(spark, action))


def collect_stage_metrics(spark, action):
    """Run ``action`` and return its I/O, shuffle and memory totals and its maximum task count per stage."""
    completed = (
        stage
        for job_id in _job_ids(spark, action)
        for stage in _completed_stages(spark, job_id)
    )
    stages = {stage.stageId(): stage for stage in completed}.values()
    return SimpleNamespace(
        rows_read=sum(stage.inputRecords() for stage in stages),
        bytes_read=sum(stage.inputBytes() for stage in stages),
        rows_written=sum(stage.outputRecords() for stage in stages),
        shuffled_bytes=sum(stage.shuffleWriteBytes() for stage in stages),
        working_memory=sum(stage.peakExecutionMemory() for stage in stages),
        most_tasks=max((stage.numCompleteTasks() for stage in stages), default=0),
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def _job_ids(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def _completed_stages(spark, job_id):
    """Return the job's completed stages. In long sessions, Spark soon evicts skipped stages from the status store."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stages = []
    for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds:
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    completed = [stage for stage in stages if stage.status().name() == "COMPLETE"]
    assert len(completed) >= status_store.job(job_id).numCompletedStages()
    return completed


def _cells_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
