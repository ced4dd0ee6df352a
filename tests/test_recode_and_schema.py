"""Tests for translating column names and values, and for applying declared schemas."""

import pytest
from pyspark.sql.types import StructType

from starwright.operators.recode import (
    as_dictionary,
    rename_columns,
    translate_table,
    translate_values,
)
from starwright.operators.schema import append_rows, apply_schema
from tests.support import make_df, collect_rows


def dictionary(spark, *entries):
    return as_dictionary(make_df(spark, entries, "term string, term_label string"))


def test_translate_values_replaces_exact_matches_without_chaining(spark):
    df = make_df(
        spark, [("a", "b"), ("ab", None), ("A", "a ")], "`x.1` string, y string"
    )
    translated_df = translate_values(
        df, dictionary(spark, ("a", "b"), ("b", "c")), count_as="replaced"
    )
    assert collect_rows(translated_df) == [
        ("A", "a ", 0),
        ("ab", None, 0),
        ("b", "c", 2),
    ]


def test_invalid_dictionary_entries_do_not_duplicate_rows_or_nullify_values(spark):
    invalid_dictionary = dictionary(
        spark, ("a", "z"), ("a", "y"), ("a", "y"), ("b", None), (None, "n")
    )
    df = make_df(spark, [("a",), ("b",), (None,)], "x string")
    assert collect_rows(translate_values(df, invalid_dictionary)) == [
        ("b",),
        ("y",),
        (None,),
    ]


def test_rename_columns_renames_exact_matches_without_chaining(spark):
    df = make_df(spark, [], "a string, b string, `c ` string, d string")
    renamed_df = rename_columns(
        df, {"a": "b2", "b2": "never", "b": "a", "c": "never", "absent": "x"}
    )
    assert renamed_df.columns == ["b2", "a", "c ", "d"]


def test_translate_table_translates_headers_and_strings_but_not_numbers(spark):
    df = make_df(spark, [("ذكر", 1)], "`الجنس` string, `العدد` int")
    value_dictionary = dictionary(spark, ("ذكر", "1"), ("1", "one"))
    translated_df = translate_table(
        df, {"الجنس": "sex", "العدد": "students"}, value_dictionary
    )
    assert translated_df.first().asDict() == {"sex": "1", "students": 1}


def test_apply_schema_by_position_validates_column_count_and_counts_cast_failures(
    spark,
):
    schema = StructType.fromDDL("name string, population int, gdp float")
    df = make_df(
        spark,
        [("a ", "2147483648", "n.a."), (None, " 7", None)],
        "x string, y string, z string",
    )
    typed_df = apply_schema(df, schema, by_position=True, bad_cells="bad")
    assert typed_df.dtypes == [
        ("name", "string"),
        ("population", "int"),
        ("gdp", "float"),
        ("bad", "int"),
    ]
    assert collect_rows(typed_df) == [("a ", None, None, 2), (None, 7, None, 0)]
    with pytest.raises(ValueError, match="2 columns, the schema 3"):
        apply_schema(df.drop("z"), schema, by_position=True)


def test_apply_schema_by_name_adds_missing_columns_and_keeps_extra_columns(spark):
    df = make_df(spark, [(1, 2.5)], "id long, size double")
    typed_df = apply_schema(df, StructType.fromDDL("size float, dropped string"))
    assert typed_df.dtypes == [
        ("id", "bigint"),
        ("size", "float"),
        ("dropped", "string"),
    ]
    assert collect_rows(typed_df) == [(1, 2.5, None)]


def test_append_rows_preserves_types_and_allows_duplicates(spark):
    df = make_df(spark, [("a", None, None)], "name string, population int, gdp float")
    appended_df = append_rows(
        df, [{"name": "a"}, {"name": "b", "population": 0, "gdp": 0}]
    )
    assert appended_df.dtypes == df.dtypes
    assert collect_rows(appended_df) == [
        ("a", None, None),
        ("a", None, None),
        ("b", 0, 0.0),
    ]


def test_translate_table_allows_duplicate_output_column_names(spark):
    df = make_df(spark, [("a", "b")], "land string, state string")
    column_mapping = {"land": "country", "state": "country"}
    translated_df = translate_table(df, column_mapping, dictionary(spark, ("b", "c")))
    assert translated_df.columns == ["country", "country"] and tuple(
        translated_df.first()
    ) == ("a", "c")
