"""Tests for reading CSV files that share a header. All file contents are synthetic."""

import pytest

from starwright import cli
from starwright.operators.cleaning import clean
from starwright.operators.quality import report_row_checks
from starwright.operators.recode import as_dictionary, translate_table
from starwright.operators.star import Dimension, StarModel, build_star
from starwright.sources.csv_files import MalformedCsvError, read_csv
from starwright.sources.tables import materialize, read_table
from tests.support import make_df, collect_rows, write_file


def test_infers_schema_across_files_and_reads_na_markers_as_null(spark, tmp_path):
    header = 'id,Area (sq. mi.),السنة ,density,none,"a,b"\n'
    write_file(
        tmp_path / "in" / "a.csv",
        header + '1, 7,2015,"1,5",NA,"say ""hi"" "\n2,NA,2016\n',
    )
    write_file(tmp_path / "in" / "b.csv", header + "\n-3,8,2018 ,2,,\\x\n")
    df = read_csv(spark, str(tmp_path / "in"), {"السنة ": "string"})
    assert df.dtypes == [
        ("id", "bigint"),
        ("Area (sq. mi.)", "double"),
        ("السنة ", "string"),
        ("density", "string"),
        ("none", "double"),
        ("a,b", "string"),
    ]
    assert sorted(map(tuple, df.collect())) == [
        (-3, 8.0, "2018 ", "2", None, "\\x"),
        (1, 7.0, "2015", "1,5", None, 'say "hi" '),
        (2, None, "2016", None, None, None),
    ]


def test_quoted_fields_can_contain_line_breaks(spark, tmp_path):
    path = write_file(
        tmp_path / "notes.csv",
        'id,note,extra\n1,"two\nlines",x\n2,"short\nrecord"\n3,,y\n',
    )
    notes_df = read_csv(spark, path, multi_line=True)
    assert collect_rows(notes_df) == [
        (1, "two\nlines", "x"),
        (2, "short\nrecord", None),
        (3, None, "y"),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_record_with_too_many_fields_raises(spark, tmp_path, multi_line):
    path = write_file(tmp_path / "wide.csv", "a,b\n1,2\n3\n4,5,6\n")
    with pytest.raises(MalformedCsvError, match="1 record"):
        read_csv(spark, path, multi_line=multi_line)


def test_mismatched_headers_raise(spark, tmp_path):
    write_file(tmp_path / "in" / "a.csv", "a,b\n1,2\n")
    write_file(tmp_path / "in" / "b.csv", "b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "in"))


@pytest.mark.parametrize("multi_line", [False, True])
def test_blank_and_duplicate_headers_get_unique_column_names(
    spark, tmp_path, multi_line
):
    for name in ("a", "b"):
        write_file(
            tmp_path / "in" / f"{name}.csv", f',a,a,a.1,A,""\n0,1,2,3,4,{name}\n'
        )
    df = read_csv(spark, str(tmp_path / "in"), multi_line=multi_line)
    assert df.columns == ["Unnamed: 0", "a", "a.2", "a.1", "A.3", "Unnamed: 5"]
    assert collect_rows(df) == [(0, 1, 2, 3, 4, "a"), (0, 1, 2, 3, 4, "b")]


def test_cast_failures_raise_or_are_counted(spark, tmp_path):
    path = write_file(
        tmp_path / "sizes.csv", 'id,size\n1,"1,200"\n2,Infinity\n3,7\n4,NA\n'
    )
    with pytest.raises(MalformedCsvError, match="2 cell"):
        read_csv(spark, path, {"size": "double"})
    permissive_df = read_csv(spark, path, {"size": "double"}, bad_cells="bad")
    assert collect_rows(permissive_df) == [
        (1, None, 1),
        (2, None, 1),
        (3, 7.0, 0),
        (4, None, 0),
    ]


def test_record_with_too_many_fields_raises_with_explicit_schema(spark, tmp_path):
    path = write_file(tmp_path / "wide.csv", "a,b\n1,2\n4,5,6\n")
    with pytest.raises(MalformedCsvError, match="1 record"):
        read_csv(spark, path, {"a": "string", "b": "int"})


def test_header_only_file_returns_empty_dataframe_with_string_columns(spark, tmp_path):
    df = read_csv(spark, write_file(tmp_path / "empty.csv", "a,b\n"))
    assert df.dtypes == [("a", "string"), ("b", "string")] and df.isEmpty()


def test_builds_star_from_arbitrary_csv_tables(spark, tmp_path, root):
    sales_csv = "receipt,day,shop,good,amount\n"
    sales_csv += "3,mon,a,tea,2\n1,mon,a,tea,2\n2,tue,b,jam,5\n4,,,,\n5,wed,c,tea,9\n"
    shops = Dimension("shops", "shop_id", "name", "shop", attributes=("city",))
    goods = Dimension("goods", "good_id", "good_name", "good", derived=True)
    model = StarModel(
        "sales",
        "sale_id",
        ("receipt",),
        ("shop_id", "good_id", "amount"),
        (shops, goods),
    )

    sales_df = read_csv(spark, write_file(tmp_path / "sales.csv", sales_csv))
    cleaned = clean(sales_df, id_column="receipt")
    dimension_sources = {
        "shops": read_csv(
            spark, write_file(tmp_path / "shops.csv", "name,city\na,Oslo\nb,Lima\n")
        )
    }
    star = build_star(model, materialize(cleaned.df), dimension_sources, root)
    assert report_row_checks(star.tables(), strict=True) == {
        "shops": 2,
        "goods": 2,
        "sales": 2,
    }
    facts_df = star.joined().select("sale_id", "city", "good_name", "amount")
    assert collect_rows(facts_df) == [(0, "Oslo", "tea", 2.0), (1, "Lima", "jam", 5.0)]


def test_cleans_and_translates_table_with_no_id_and_special_characters_in_headers(
    spark, tmp_path
):
    path = write_file(
        tmp_path / "odd.csv",
        "بلد,Area (sq. mi.),no`te\nكندا,1,\nكندا,1,\n,,\nPeru,NA,\n",
    )
    cleaned = clean(read_csv(spark, path))
    dictionary = as_dictionary(
        make_df(spark, [("كندا", "Canada")], "term string, term_label string")
    )
    translated_df = translate_table(cleaned.df, {"بلد": "country"}, dictionary)
    assert cleaned.dropped_columns == ("no`te",)
    assert translated_df.columns == [
        "country",
        "Area (sq. mi.)",
        "no`te",
        "source_rows",
    ]
    assert collect_rows(translated_df) == [
        ("Canada", 1.0, None, 2),
        ("Peru", None, None, 1),
    ]


def test_cli_profiles_arbitrary_table(spark, tmp_path, root):
    lines = ["Pop. Density,n`o", *(f'"{n},5",{n % 2}' for n in range(11)), "NA,1"]
    cli.main(
        [
            "profile",
            write_file(tmp_path / "list.csv", "\n".join(lines)),
            "--output",
            root,
        ]
    )
    ten_smallest_values = sorted(f"{n},5" for n in range(11))[:10]
    assert collect_rows(
        read_table(spark, f"{root}/{cli.RESULTS}", "profile").drop("missing_pct")
    ) == [
        ("Pop. Density", 12, 1, ten_smallest_values, True),
        ("n`o", 2, 0, None, False),
    ]
