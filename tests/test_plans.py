"""Tests for the physical plan properties that operators and jobs rely on at scale."""

import re

import pytest

from starwright.operators import profiling
from starwright.operators.cleaning import first_per_key
from starwright.operators.recode import translate_values
from starwright.plans import cleaning, reports, star, storage
from starwright.plans.inputs import (
    RAW_BATCH_COLUMNS,
    BATCH_TEXT_COLUMNS,
    read_input,
    read_value_dictionary,
)
from tests.support import executed_plan, count_shuffles, collect_stage_metrics


@pytest.fixture
def records(spark, small_dir):
    return read_input(spark, small_dir, "scholarship_batches")


def test_multi_column_profiling_uses_single_scan(records):
    for profile_df in (
        profiling.missing_counts(records),
        profiling.column_summary(records, RAW_BATCH_COLUMNS),
    ):
        assert executed_plan(profile_df).count("FileScan") == 1


def test_multi_column_translation_reuses_broadcast_without_shuffling_records(
    spark, small_dir, records
):
    translated_df = translate_values(
        records, read_value_dictionary(spark, small_dir), BATCH_TEXT_COLUMNS
    )
    plan = executed_plan(translated_df)
    assert plan.count("BroadcastHashJoin") == len(BATCH_TEXT_COLUMNS)
    assert plan.count("ReusedExchange") == len(BATCH_TEXT_COLUMNS) - 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["term"]


def test_first_per_key_uses_partial_aggregation_instead_of_window(records):
    plan = executed_plan(first_per_key(records, ["country"], ["record_id"]))
    assert "partial_min_by" in plan and "Window" not in plan


def test_cube_shuffles_once_after_explode(spark, small_dir):
    plan = executed_plan(reports.students_cube(spark, small_dir))
    plan_above_explode = plan[: plan.index("Generate explode")]
    assert count_shuffles(plan_above_explode) == 1


def test_cube_task_count_scales_with_aggregate_count(spark, small_dir, monkeypatch):
    monkeypatch.setattr(reports, "CUBE_SUMS_PER_TASK", 50)
    assert (
        collect_stage_metrics(
            spark, reports.students_cube(spark, small_dir).collect
        ).most_tasks
        > 15
    )


def test_star_report_pushes_down_country_filter_and_joins_without_shuffle(
    spark, small_dir
):
    plan = executed_plan(star.star_report(spark, small_dir))
    assert "PushedFilters: [Not(In(country_name" in plan
    assert count_shuffles(plan) == 0 and "EvalPython" not in plan


@pytest.mark.parametrize(
    ("job", "read"),
    [
        (cleaning.academic_year_repair, "academic_year:string"),
        (
            storage.surrogate_key,
            "record_id:bigint,country:string,specialization:string",
        ),
    ],
    ids=["academic_year_repair", "surrogate_key"],
)
def test_jobs_prune_unused_columns(spark, small_dir, job, read):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", executed_plan(job(spark, small_dir))
    ) == [read]
