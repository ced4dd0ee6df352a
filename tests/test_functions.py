"""Tests for column expressions: missing values, numeric string parsing and CSV field parsing."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from starwright.functions import numbers
from starwright.functions.cells import column, fingerprint, fold_name, is_missing
from starwright.functions.csv_cells import parse_cell, split_line, unquote
from starwright.functions.years import starting_year
from tests.support import make_df


def evaluate(spark, function, texts):
    df = make_df(spark, list(enumerate(texts)), "place int, text string")
    return [
        value for _, value in sorted(df.select("place", function(df.text)).collect())
    ]


def test_null_and_nan_are_missing_but_empty_string_is_not(spark):
    df = make_df(
        spark,
        [(float("nan"), ""), (None, None), (1.0, "nan")],
        "number double, text string",
    )
    counts = df.agg(*(F.count_if(is_missing(df, name)) for name in df.columns)).first()
    assert tuple(counts) == (2, 1)


def test_column_resolves_names_with_special_characters(spark):
    names = ["Area (sq. mi.)", "GDP ($ per capita", "a`b", "Literacy (%)"]
    df = spark.range(1).select(*(F.lit(n).alias(name) for n, name in enumerate(names)))
    assert tuple(df.select(*map(column, names)).first()) == (0, 1, 2, 3)


def test_fingerprint_depends_on_null_position(spark):
    df = make_df(spark, [("x", None), (None, "x")], "a string, b string")
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 2


def test_fold_name_only_trims_spaces_and_lowercases_ascii(spark):
    assert evaluate(spark, fold_name, ["  ÜNi Land ", "\tA"]) == ["Üni land", "\ta"]


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            numbers.parse_number,
            {" 7 ": 7, "+1e2": 100, "1.": 1, "-.5": -0.5}
            | dict.fromkeys(
                ["1,200", "~20", "1d", "NaN", "Infinity", "٣", ".", "7\n", "\t7", ""]
            ),
        ),
        (
            numbers.parse_integer,
            {" -7 ": -7, "+007": 7, str(2**63 - 1): 2**63 - 1}
            | dict.fromkeys([str(2**63), "7.0", "1e2"]),
        ),
        (
            numbers.parse_figure,
            {"-2,19": -2.19, " 8.5 ": 8.5, "1,": 1, ",5": 0.5}
            | dict.fromkeys(
                [
                    "1.204,5",
                    "12%",
                    "n.a.",
                    "+4",
                    "1e3",
                    "-",
                    ",",
                    "",
                    "9" * 50_000 + "x",
                ]
            ),
        ),
        (
            numbers.is_unsigned_decimal,
            dict.fromkeys(["12", "1.", ".5", "٢٠١٧"], True)
            | dict.fromkeys(
                ["-1", "1e3", "1,5", ".", "", "1 ", "1\n", "1.2.3", "²"], False
            ),
        ),
    ],
    ids=["number", "integer", "figure", "unsigned decimal"],
)
def test_numeric_parsers_accept_only_valid_formats(spark, function, expected):
    assert evaluate(spark, function, list(expected)) == list(expected.values())


def test_percentages_round_half_up(spark):
    df = make_df(
        spark, [(1, 800), (201, 20_000), (2, 3), (5, 5)], "part long, whole long"
    )
    percent_df = df.select(numbers.percent_half_up(F.col("part"), F.col("whole")))
    assert [percent for (percent,) in percent_df.collect()] == [
        0.13,
        1.01,
        66.67,
        100.0,
    ]


def split_cells_reference(line):
    """Split a CSV line with a character-level state machine, returning None for malformed quoting."""
    cells, cell, state = [], "", "start"
    for char in line:
        if char == "," and state != "quoted":
            cells, cell, state = [*cells, cell], "", "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            cell = cell + char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else [*cells, cell]


def test_split_line_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('",ع ', repeat=length)
    ]
    lines.append('a,"' + 'long "" cell, ' * 20_000 + '",' + "b," * 5_000)
    actual = evaluate(spark, lambda line: F.transform(split_line(line), unquote), lines)
    assert actual == [split_cells_reference(line) for line in lines]


def test_null_markers_match_whole_cells_regardless_of_quoting(spark):
    cells = ["NA", '"N/A"', '""', "", "NA ", "na", '"1,5"', '"""NA"""']
    assert evaluate(spark, lambda _: parse_cell("text"), cells) == [None] * 4 + [
        "NA ",
        "na",
        "1,5",
        '"NA"',
    ]


def test_starting_year_parses_all_academic_year_formats(spark):
    valid_years = [
        "2016",
        " 2016 ",
        "2016.0",
        "2016/2017",
        "2016 - 17",
        "٢٠١٦",
        "۲۰۱۶",
        "1438",
        "١٤٣٧/١٤٣٨",
    ]
    invalid_years = [
        "2016/2018",
        "2016-7",
        "2016.5",
        "16",
        "20166",
        "2016\n",
        "year 2016",
        "",
        None,
    ]
    assert evaluate(spark, starting_year, valid_years) == [2016] * len(valid_years)
    assert evaluate(spark, starting_year, invalid_years) == [None] * len(invalid_years)
    assert evaluate(spark, starting_year, ["1999/00", "2081"]) == [1999, 2081]
    assert evaluate(spark, starting_year, ["1436/1437", "1437/38", "1438/1439"]) == [
        2015,
        2016,
        2017,
    ]
