"""Tests for functional dependency discovery. The pruned search must match brute force over all column sets."""

import random
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from starwright import cli
from starwright.sources.tables import read_table
from tests.support import collect_rows, write_file


def find_dependencies_brute_force(rows, column_names, tolerance_pcts):
    def encode_column(index):
        code_by_value = {}
        values = (row[index] if row[index] == row[index] else None for row in rows)
        return np.array(
            [code_by_value.setdefault(value, len(code_by_value)) for value in values],
            int,
        )

    @cache
    def get_group_ids(columns):
        keys = (
            get_group_ids(columns[:-1]) * len(rows) + encoded_columns[columns[-1]]
            if columns
            else np.zeros(len(rows), int)
        )
        return np.unique(keys, return_inverse=True)[1]

    @cache
    def count_violations(columns, dependent):
        subgroup_ids = get_group_ids(tuple(sorted([*columns, dependent])))
        mode_counts = np.zeros(len(rows), int)
        np.maximum.at(
            mode_counts, get_group_ids(columns), np.bincount(subgroup_ids)[subgroup_ids]
        )
        return int(len(rows) - mode_counts.sum())

    encoded_columns = [
        *map(encode_column, range(len(column_names))),
        np.arange(len(rows)),
    ]
    labels = [*column_names, "*"]
    for size in range(len(column_names) + 1):
        for columns in combinations(range(len(column_names)), size):
            for dependent in set(range(len(labels))).difference(columns):
                violations, subsets = count_violations(
                    columns, dependent
                ), combinations(columns, max(size - 1, 0))
                min_subset_violations = (
                    min(count_violations(subset, dependent) for subset in subsets)
                    if size
                    else np.inf
                )
                for tolerance_pct in tolerance_pcts:
                    if (
                        100 * violations
                        <= tolerance_pct * len(rows)
                        < 100 * min_subset_violations
                    ):
                        yield tolerance_pct, ",".join(
                            labels[c] for c in columns
                        ), labels[dependent], size, violations


def test_cli_finds_candidate_key_of_csv_table(spark, tmp_path, root):
    # The town names are fictional.
    path = write_file(
        tmp_path / "towns.csv", "town,land\nAby,Norland\nBeby,Norland\nCeby,Sudland\n"
    )
    cli.main(["dependencies", path, "--output", root])
    dependencies_df = read_table(spark, f"{root}/{cli.RESULTS}", "dependencies")
    assert collect_rows(dependencies_df) == [
        (0, "town", "*", 1, 0),
        (0, "town", "land", 1, 0),
    ]
