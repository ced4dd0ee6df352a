"""Tests for inclusion dependencies and functional dependency violations against brute force on synthetic rows."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from starwright import cli
from starwright.operators.consensus import Consensus
from starwright.operators.inclusions import discover_inclusions
from starwright.sources.tables import read_table
from tests.support import (
    make_df,
    sort_rows,
    collect_rows,
    collect_stage_metrics,
    write_file,
)

NAN = float("nan")


@pytest.mark.parametrize("allowed_pct", [0, 30])
def test_inclusions_match_brute_force(spark, allowed_pct):
    rng = random.Random(1)
    schema = "`i.d` long, small int, code string, note string, gap string, x double"
    tables, column_values = {}, {}
    for table, size in (("few", 12), ("many", 80), ("none", 0)):
        choices = [
            [None, 0, 1, 2, 50],
            ["0", "1", "a"],
            [None, "", "0", "1", "a", "a", "A"],
            [None],
            [1.0],
        ]
        rows = [(row_id, *map(rng.choice, choices)) for row_id in range(size)]
        tables[table] = make_df(spark, rows, schema)
        for column, values in zip(tables[table].columns[:4], zip(*rows)):
            column_values[table, column] = [
                value for value in values if value is not None
            ]
    expected = []
    for (dependent, dependent_values), (referenced, referenced_values) in permutations(
        column_values.items(), 2
    ):
        unmatched = [
            value for value in dependent_values if value not in referenced_values
        ]
        distinct_count = len(set(referenced_values))
        if 100 * len(unmatched) <= allowed_pct * len(dependent_values):
            counts = (
                len(set(dependent_values)),
                len(set(unmatched)),
                len(unmatched),
                distinct_count,
            )
            expected.append(
                (
                    *dependent,
                    *referenced,
                    *counts,
                    distinct_count == len(referenced_values),
                )
            )
    assert expected and collect_rows(
        discover_inclusions(tables, allowed_pct)
    ) == sort_rows(expected)


def test_table_without_key_columns_has_no_inclusions(spark):
    assert discover_inclusions(
        {"sizes": make_df(spark, [(1.0, 1.0)], "a double, b double")}
    ).isEmpty()


def test_frequent_values_are_aggregated_before_shuffle(spark):
    df = spark.range(300_000).selectExpr("id % 3 AS a", "id % 5 AS b")
    assert (
        collect_stage_metrics(
            spark, discover_inclusions({"t": df}).collect
        ).shuffled_bytes
        < 20_000
    )
    assert (
        collect_stage_metrics(
            spark, lambda: Consensus.of(df, ["a"], ["b"]).mended().count()
        ).shuffled_bytes
        < 20_000
    )


def test_repair_requires_strict_majority_and_never_sets_values_to_null(spark):
    groups = {
        "clear": [1, 1, 1, 2, None],
        "tied": [1, 2],
        "blank": [None, None, 3],
        None: [4, 4, 5],
    }
    rows = [
        ("alone", 6),
        *((key, value) for key, values in groups.items() for value in values),
    ]
    group_modes = Consensus.of(
        make_df(spark, rows, "key string, value long"), ["key"], ["value"]
    )
    expected = [
        (key, 1, int(value != 1)) if key == "clear" else (key, value, 0)
        for key, value in rows
    ]
    assert collect_rows(group_modes.mended(changes="changes")) == sort_rows(expected)
    assert collect_rows(group_modes.mended(over_pct=60)) == sort_rows(rows)
    with pytest.raises(ValueError):
        Consensus.of(group_modes.rows, ["key"], ["key"])


def test_skewed_group_is_repaired_by_multiple_tasks(spark, nothing_is_small):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key", "id % 100 = 0 AS flag"
    )
    repaired_df = (
        Consensus.of(df, ["key"], ["flag"])
        .mended()
        .withColumn("task", F.spark_partition_id())
    )
    actual = collect_rows(repaired_df)
    assert len(actual) == 20_000 and not any(flag for _, _, flag, _ in actual)
    assert len({task for _, key, _, task in actual if key == 0}) > 1


def test_cli_finds_inclusions_and_dependency_violations(spark, tmp_path, root):
    towns_path = write_file(tmp_path / "towns.csv", "town\nAsh\nElm\nOak\n")
    visits_path = write_file(
        tmp_path / "visits.csv", "id,place,zone\n1,Ash,north\n2,Ash,north\n3,Ash,nort\n"
    )
    exceptions_args = [
        "exceptions",
        visits_path,
        "--determinant",
        "place",
        "--dependents",
        "zone",
        "--output",
        root,
    ]
    cli.main(["references", towns_path, visits_path, "--output", root])
    cli.main([*exceptions_args, "--keep", "id"])
    cli.main([*exceptions_args, "--mend"])

    def read_result(name):
        return collect_rows(read_table(spark, f"{root}/{cli.RESULTS}", name))

    assert read_result("references") == [
        (visits_path, "place", towns_path, "town", 1, 0, 0, 3, True)
    ]
    assert [row[1:] for row in read_result("exceptions")] == [
        ("Ash", "zone", "nort", "north", 2, 3)
    ]
    assert [row[1:] for row in read_result("mended")] == [("Ash", "north")] * 3
