"""Tests for dropping sparse columns, empty rows and duplicates, and for the cleaning reports."""

import logging

from starwright.operators.cleaning import (
    CleaningReport,
    clean,
    deduplicate_rows,
    drop_empty_rows,
    drop_sparse_columns,
    first_per_key,
)
from starwright.plans import cleaning
from starwright.sources.tables import read_table
from tests.support import make_df, collect_rows, fetch_sql_rows

NAN = float("nan")


def test_drops_columns_at_least_90_percent_missing(spark):
    rows = [
        tuple("x" if row >= null_count else None for null_count in (89, 90, 100))
        for row in range(100)
    ]
    dense_df, null_stats = drop_sparse_columns(
        make_df(spark, rows, "a string, b string, c string")
    )
    assert dense_df.columns == ["a"]
    assert null_stats.missing == {"a": 89, "b": 90, "c": 100}


def test_empty_input_keeps_all_columns(spark):
    dense_df, _ = drop_sparse_columns(make_df(spark, [], "a string, b double"))
    assert dense_df.columns == ["a", "b"]


def test_drops_only_rows_that_are_entirely_null_or_nan(spark):
    df = make_df(
        spark,
        [(None, NAN), ("", None), (None, 0.0), (None, None)],
        "a string, b double",
    )
    assert collect_rows(drop_empty_rows(df)) == [("", None), (None, 0.0)]


def test_report_covers_sparse_columns_empty_rows_and_duplicates(spark, root):
    rows = [(n, "same", NAN if n % 2 else None, None) for n in range(3, 12)]
    rows += [
        (1, None, None, "only in a sparse column"),
        (2, "same", 1.0, None),
        (0, "Same", 2.0, None),
    ]
    df = make_df(
        spark, rows, "id long, `Area (sq. mi.)` string, `GDP ($` double, `a.b` string"
    )
    stored, report = clean(df, df.columns[1:], "id").store(root, "cleaned")
    assert report == CleaningReport(
        12, ("a.b",), empty_rows=1, repeated_rows=8, kept_rows=3
    )
    assert collect_rows(stored.df) == [
        ("Same", 2.0, None, 0, 1),
        ("same", 1.0, None, 2, 1),
        ("same", None, None, 3, 9),
    ]


def test_deduplication_is_idempotent(spark):
    df = make_df(
        spark,
        [("a", NAN), ("a", None), ("a ", None), (None, None)] * 3,
        "a string, b double",
    )
    deduplicated_df = deduplicate_rows(df).select("a", "b")
    assert collect_rows(deduplicated_df) == [("a ", None), ("a", None), (None, None)]
    assert collect_rows(
        deduplicate_rows(deduplicated_df).select("a", "b")
    ) == collect_rows(deduplicated_df)


def test_first_per_key_takes_all_values_from_the_same_row(spark):
    rows = [("a", 2, "later"), ("a", 1, None), (None, 5, "x"), (None, 9, "y")]
    df = make_df(spark, rows, "key string, id long, note string").repartition(3)
    assert collect_rows(first_per_key(df, ["key"], ["id"])) == [
        ("a", 1, None, 2),
        (None, 5, "x", 2),
    ]
    last_df = first_per_key(df, ["key"], ["id"], last=True)
    assert collect_rows(last_df) == [("a", 2, "later", 2), (None, 9, "y", 2)]


def test_feed_is_written_with_all_rows_and_no_sparse_columns(spark, awkward_dir, root):
    decisions_df = cleaning.drop_sparse_columns(spark, awkward_dir, root)
    assert collect_rows(decisions_df.filter("dropped").select("column_name")) == [
        ("footnote",),
        ("other_pct",),
    ]
    dense_df = read_table(spark, root, cleaning.DENSE_REVISIONS)
    assert (dense_df.count(), len(dense_df.columns)) == (120, 21)


def test_logs_dropped_duplicate_count(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "starwright"):
        cleaning.dedup_rows(spark, awkward_dir)
    assert "39 repeats dropped" in caplog.text


def test_academic_year_repair_reports_outcome_for_each_raw_value(spark, awkward_dir):
    repairs = collect_rows(cleaning.academic_year_repair(spark, awkward_dir))
    counts = fetch_sql_rows(
        awkward_dir,
        "SELECT academic_year, count(*) FROM scholarship_batches GROUP BY ALL",
    )
    assert {raw_year: row_count for raw_year, _, _, row_count in repairs} == dict(
        counts
    )
    assert {raw_year: (year, outcome) for raw_year, year, outcome, _ in repairs} == {
        **{year: (year, "exact") for year in ("2015", "2016", "2017", "2018")},
        "2018 ": ("2018", "repaired"),
        "٢٠١٧": ("2017", "repaired"),
        "2081": (None, "out_of_range"),
        "y15": (None, "unreadable"),
        "": (None, "missing"),
        None: (None, "missing"),
    }
