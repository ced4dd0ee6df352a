"""Clustered writes produce balanced files, preserve all rows, and let point lookups skip most files."""

from collections import Counter

import numpy as np
import pytest

from starwright.operators import clustering
from starwright.operators.clustering import ClusteredTable, write_clustered
from starwright.plans import stored, stored_sql
from tests.support import assert_matches_sql, run_check_per_data_dir, collect_rows


def assert_balanced_file_sizes(file_numbers, num_files):
    sizes = Counter(file_numbers)
    target_size = len(file_numbers) / num_files
    assert sizes.keys() <= set(range(num_files))
    assert all(
        abs(sizes[file_no] - target_size) <= max(target_size / 10, 1)
        for file_no in range(num_files)
    )


def mean_file_overlap(rows):
    """Return the mean number of files whose min/max range covers a row's value, given (value, file) pairs."""
    values, files = np.array([row for row in rows if row[0] is not None]).T
    ranges = [
        (values[files == file_no].min(), values[files == file_no].max())
        for file_no in set(files)
    ]
    return sum(((low <= values) & (values <= high)).mean() for low, high in ranges)


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ("xxhash64(id)", "nullif(hash(id) % 500, 3)"),
        ("nullif(id % 5, 0)", "nullif(id div 5 % 5, 2)"),
        ("id", "-id"),
    ],
    ids=["independent", "a fifth each", "correlated"],
)
def test_lookup_on_either_column_skips_at_least_half_of_files(spark, root, a, b):
    df = spark.range(5_000).selectExpr(f"{a} AS a", f"{b} AS b")
    table = write_clustered(df, root, "t", ["a", "b"], 20)
    clustered_rows = collect_rows(table.with_file_numbers())
    assert Counter(row[:2] for row in clustered_rows) == Counter(collect_rows(df))
    assert_balanced_file_sizes([row[2] for row in clustered_rows], 20)
    for index, column in enumerate("ab"):
        assert mean_file_overlap([(row[index], row[2]) for row in clustered_rows]) < 9
        value = next(
            row[index] for row in clustered_rows[2500:] if row[index] is not None
        )
        result_df = ClusteredTable.open(spark, root, "t").read(**{column: value})
        assert len(result_df.inputFiles()) <= 10 and collect_rows(
            result_df
        ) == collect_rows(df.filter(df[column] == value))


def test_sampled_boundaries_balance_files_when_half_of_rows_are_duplicates(
    spark, root, nothing_is_small
):
    column_exprs = [
        f"if(id % 2 = 0, 0, hash(id, {index})) AS c{index}" for index in range(3)
    ]
    table = write_clustered(
        spark.range(200_000).selectExpr(*column_exprs), root, "t", ["c0", "c1", "c2"], 9
    )
    assert 9 * clustering.SAMPLE_ROWS_PER_FILE < 200_000 == table.stored.row_count
    assert_balanced_file_sizes(
        table.with_file_numbers().toArrow()["file_no"].to_pylist(), 9
    )


def test_overwrite_replaces_table_even_with_fewer_rows_than_files(spark, root):
    write_clustered(spark.range(100), root, "t", ["id"], 1)
    assert collect_rows(
        write_clustered(spark.range(3), root, "t", ["id"], 20).read()
    ) == [(0,), (1,), (2,)]
    assert ClusteredTable.open(spark, root, "t").read(id=50).inputFiles() == []


def test_clustered_fact_table_preserves_all_rows(
    spark, sample_dir, awkward_dir, empty_dir
):
    def check(session, data_dir):
        fact_df = stored.fact_clustered_write(session, data_dir)
        assert_matches_sql(
            fact_df.drop("file_no"), data_dir, stored_sql.CLUSTERED_FACTS_WITHOUT_FILES
        )
        assert_balanced_file_sizes(
            [file_no for (file_no,) in collect_rows(fact_df.select("file_no"))], 20
        )
        if data_dir == sample_dir:
            assert all(
                mean_file_overlap(collect_rows(fact_df[key, "file_no"])) < 7
                for key in ("country_id", "spec_id")
            )

    run_check_per_data_dir(spark, [sample_dir, awkward_dir, empty_dir], check)
