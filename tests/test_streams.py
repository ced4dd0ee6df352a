"""Tests that streaming output matches batch output despite out-of-order arrival and mid-batch crashes."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starwright.plans.deliveries_sql import BATCH_ROWS
from starwright.plans.inputs import (
    BATCH_COLUMNS,
    input_path,
    read_header_dictionary,
    read_input,
    read_value_dictionary,
)
from starwright.plans.staging_sql import BATCHES_CTE, KNOWN_COUNTRIES_CTE, REVISIONS_CTE
from starwright.sources.versions import read_increments
from starwright.streaming import batches, monitors
from starwright.streaming.runner import Feed
from tests.awkward_tables import CSV_FILES
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


class CrashingFeed(Feed):
    """Stream config that fails the second micro-batch after its tables are written but before Spark commits it."""

    def start(self, stream_df, name, write_batch):
        def write_batch_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("simulated crash")

        return super().start(stream_df, name, write_batch_and_crash)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def deliver(data_dir, name, inbox, files=3):
    """Split the table's randomly ordered rows round-robin into ``files`` Parquet files in ``inbox``."""
    table = pq.read_table(input_path(data_dir, name))
    for part in range(files):
        pq.write_table(
            table.take(list(range(part, len(table), files))), inbox / f"{part}.parquet"
        )


def run_with_crash_and_restart(start_query, inbox, root, files_per_trigger=1):
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        start_query(
            CrashingFeed(str(inbox), root, max_files_per_trigger=files_per_trigger)
        ).awaitTermination()
    start_query(
        Feed(str(inbox), root, max_files_per_trigger=files_per_trigger)
    ).awaitTermination()


def test_csv_files_are_loaded_exactly_once(spark, awkward_dir, inbox, root):
    for file_id, lines in CSV_FILES.items():
        (inbox / f"{file_id}.csv").write_bytes("\n".join([*lines, ""]).encode())
    headers = read_header_dictionary(spark, awkward_dir)
    run_with_crash_and_restart(
        lambda config: batches.ingest_csv(spark, config, headers), inbox, root, 3
    )
    loaded_df = read_increments(spark, root, batches.LOADED_ROWS_TABLE).select(
        "line_no", *BATCH_COLUMNS[:-1]
    )
    expected_sql = (
        f"WITH {BATCH_ROWS} SELECT * EXCLUDE (file_id, student_count) FROM batch_rows"
    )
    assert_same_rows(collect_rows(loaded_df), fetch_sql_rows(awkward_dir, expected_sql))
    assert (
        batches.summarize_ingestion(spark, root).agg(F.sum("malformed_rows")).first()[0]
        == 4
    )


def test_each_batch_is_staged_exactly_once(spark, awkward_dir, inbox, root):
    deliver(awkward_dir, "scholarship_batches", inbox)
    dictionary = read_value_dictionary(spark, awkward_dir)
    run_with_crash_and_restart(
        lambda config: batches.stage_batches(spark, config, dictionary), inbox, root
    )
    expected = fetch_sql_rows(
        awkward_dir, f"WITH {BATCHES_CTE} SELECT * EXCLUDE (record_id) FROM batches"
    )
    assert_same_rows(collect_rows(batches.read_staged_batches(spark, root)), expected)


def test_loads_one_fact_per_batch_and_one_dimension_row_per_specialization(
    spark, awkward_dir, inbox, root
):
    deliver(awkward_dir, "scholarship_batches", inbox)
    countries_df = read_input(spark, awkward_dir, "country_stats")
    dictionary = read_value_dictionary(spark, awkward_dir)
    run_with_crash_and_restart(
        lambda config: batches.load_facts(spark, config, countries_df, dictionary),
        inbox,
        root,
    )
    facts_df = batches.read_loaded_facts(spark, root)
    expected_sql = f"""WITH {BATCHES_CTE}, {KNOWN_COUNTRIES_CTE}
        SELECT specialization, country, student_count FROM batches JOIN known USING (country)"""
    actual = collect_rows(facts_df.select("spec_desc", "country_name", "student_count"))
    assert_same_rows(actual, fetch_sql_rows(awkward_dir, expected_sql))
    assert sorted(row[0] for row in facts_df.collect()) == list(range(len(actual)))
    assert facts_df.select("spec_id").distinct().count() == len(
        {row[0] for row in actual}
    )


def test_totals_deduplicate_late_arriving_records(spark, awkward_dir, inbox, root):
    deliver(awkward_dir, "scholarship_batches", inbox)
    dictionary = read_value_dictionary(spark, awkward_dir)
    run_with_crash_and_restart(
        lambda config: monitors.track_dashboard_totals(spark, config, dictionary),
        inbox,
        root,
    )
    expected_sql = f"""WITH {BATCHES_CTE} SELECT academic_year, country, sex, count(*),
        coalesce(sum(student_count), 0) FROM batches GROUP BY ALL"""
    assert_same_rows(
        collect_rows(monitors.read_dashboard_totals(spark, root)),
        fetch_sql_rows(awkward_dir, expected_sql),
    )


def test_daily_quality_is_updated_when_late_rows_arrive(
    spark, awkward_dir, inbox, root
):
    deliver(awkward_dir, "scholarship_batches", inbox, files=9)
    dictionary = read_value_dictionary(spark, awkward_dir)
    run_with_crash_and_restart(
        lambda config: monitors.track_daily_quality(spark, config, dictionary),
        inbox,
        root,
    )
    assert len(os.listdir(f"{root}/{monitors.DAILY_QUALITY_TABLE}")) == 3
    daily_df = monitors.read_daily_quality(spark, root).select(
        "received_date", "row_count"
    )
    expected_sql = (
        "SELECT received_at::DATE, count(*) FROM scholarship_batches GROUP BY ALL"
    )
    assert_same_rows(collect_rows(daily_df), fetch_sql_rows(awkward_dir, expected_sql))


def test_older_revision_does_not_overwrite_newer_value(spark, awkward_dir, inbox, root):
    deliver(awkward_dir, "country_revisions", inbox)
    run_with_crash_and_restart(
        lambda config: monitors.track_country_latest(spark, config), inbox, root
    )
    latest_df = monitors.read_country_latest(spark, root).select(
        "country_name", "revisions", "gdp_per_capita"
    )
    expected_sql = f"""WITH {REVISIONS_CTE} SELECT country, count(DISTINCT revision_id),
        last(gdp_per_capita ORDER BY published_at, revision_id) FILTER (gdp_per_capita IS NOT NULL)
        FROM revisions WHERE country IS NOT NULL GROUP BY country"""
    assert_same_rows(collect_rows(latest_df), fetch_sql_rows(awkward_dir, expected_sql))


def test_state_store_config_does_not_leak_into_session(spark, inbox, root):
    conf_before = spark.conf.getAll
    monitors.track_country_latest(spark, Feed(str(inbox), root)).awaitTermination()
    assert spark.conf.getAll == conf_before


def test_listing_many_csv_files_uses_few_tasks(spark, awkward_dir, inbox, root):
    for i in range(60):
        (inbox / f"{i}.csv").write_text("header\ncell\n")
    query = batches.ingest_csv(
        spark, Feed(str(inbox), root), read_header_dictionary(spark, awkward_dir)
    )
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < 30
    assert batches.summarize_ingestion(spark, root).count() == 60
