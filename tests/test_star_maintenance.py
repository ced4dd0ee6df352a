"""Tests for reporting on, reloading and repairing a stored star schema."""

import logging

import pytest

from starwright import cli
from starwright.operators import yearly_star
from starwright.operators.integrity import check_integrity
from starwright.operators.star import IncompleteStarError
from starwright.plans import stored, stored_sql
from starwright.plans.star import build_scholarship_star, open_scholarship_star
from starwright.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    snapshot_files,
    run_check_per_data_dir,
    collect_rows,
    fetch_sql_rows,
)


def test_report_logs_row_counts_and_distinct_batches_by_sex(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "starwright"):
        stored.stored_star_report(spark, awkward_dir)
    counts_sql = "SELECT sex, count(DISTINCT scholarships_id) FROM stored_scholarships WHERE sex IN ('1', '2')"
    for sex, batch_count in fetch_sql_rows(awkward_dir, f"{counts_sql} GROUP BY sex"):
        assert f"sex {sex} has {batch_count} batches" in caplog.text
    assert "scholarships has 231 rows" in caplog.text


def test_repaired_facts_match_sql_and_are_renumbered_in_old_key_order(
    spark, small_dir, awkward_dir, empty_dir
):
    def check(session, data_dir):
        facts_df = stored.star_repair(session, data_dir)
        assert_matches_sql(
            facts_df.drop("scholarships_id"),
            data_dir,
            stored_sql.REPAIRED_FACTS_WITHOUT_IDS,
        )
        key_pairs = sorted(
            collect_rows(facts_df["scholarships_id", "old_scholarships_id"])
        )
        assert key_pairs == list(enumerate(sorted(old_key for _, old_key in key_pairs)))

    run_check_per_data_dir(spark, [small_dir, awkward_dir, empty_dir], check)


def test_repair_quarantines_unresolvable_rows(
    spark, awkward_dir, root, nothing_is_small
):
    files_before = snapshot_files(awkward_dir)
    repaired_count = stored.star_repair(spark, awkward_dir, root).count()
    assert snapshot_files(awkward_dir) == files_before
    assert all(
        check.passed
        for check in check_integrity(open_scholarship_star(spark, root)).collect()
    )

    def read_quarantined(table_name):
        return read_table(spark, f"{root}/set_aside", table_name)

    countries_df = read_quarantined("countries")["country_id", "country_name"]
    assert collect_rows(countries_df) == [(2, "Contested"), (2, "Twinland")]
    assert collect_rows(read_quarantined("specializations")) == [
        (3, "Contested"),
        (3, "lab"),
    ]
    student_count_expr = "nullif(student_count, 'nan') AS student_count"
    distinct_sql = (
        f"SELECT DISTINCT * REPLACE ({student_count_expr}) FROM stored_scholarships"
    )
    assert repaired_count + read_quarantined("scholarships").count() == len(
        fetch_sql_rows(awkward_dir, distinct_sql)
    )
    with pytest.raises(ValueError, match="another folder"):
        stored.star_repair(spark, awkward_dir, root, f"file:{root}/")


def test_reload_overwrites_one_year_partition_and_is_idempotent(
    spark, awkward_dir, root, monkeypatch
):
    def snapshot_other_years():
        files = snapshot_files(f"{root}/scholarships")
        return {path: file for path, file in files.items() if "=2016" not in str(path)}

    def collect_tables():
        return [
            collect_rows(table)
            for table in open_scholarship_star(spark, root).tables().values()
        ]

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(yearly_star, "key_facts", interrupt)
        stored.star_year_reload(spark, awkward_dir, root, year="2016")
    with pytest.raises(IncompleteStarError):
        open_scholarship_star(spark, root)
    other_years_before = snapshot_other_years()

    facts_df = stored.star_year_reload(spark, awkward_dir, root, year="2016")
    assert_matches_sql(
        facts_df, awkward_dir, stored_sql.STAR_YEAR_RELOAD.replace("'2018'", "'2016'")
    )
    tables_before = collect_tables()
    cli.main(
        [
            "run",
            "star_year_reload",
            "--data",
            awkward_dir,
            "--output",
            root,
            "--year",
            "2016",
        ]
    )
    assert (
        repr(collect_tables()) == repr(tables_before)
        and snapshot_other_years() == other_years_before
    )


def test_reload_does_not_overwrite_built_star(spark, awkward_dir, root):
    build_scholarship_star(spark, awkward_dir, root)
    with pytest.raises(FileExistsError):
        stored.star_year_reload(spark, awkward_dir, root)


def test_reload_rejects_output_copied_from_another_star(
    spark, awkward_dir, small_dir, root
):
    stored.star_year_reload(spark, awkward_dir, root)
    with pytest.raises(FileExistsError, match="holds a copy of"):
        stored.star_year_reload(spark, small_dir, root)
