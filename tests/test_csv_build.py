"""End-to-end tests for building and storing a star schema from CSV files. All file contents are synthetic."""

import logging

import pytest

from starwright import cli
from starwright.operators.csv_tables import extract_file_headers
from starwright.operators.quality import QualityCheckError
from starwright.operators.recode import as_dictionary
from starwright.plans.deliveries import (
    BATCH_LINES,
    MALFORMED_RECORDS,
    build_star_from_csv,
    load_batch_files,
    load_country_file,
)
from starwright.plans.star import (
    count_batches_by_sex,
    build_country_report,
    open_scholarship_star,
)
from starwright.sources.csv_files import MalformedCsvError, read_lines
from starwright.sources.tables import materialize, read_table, write_table
from tests.support import executed_plan, make_df, collect_rows, settings, write_file

CSV_HEADER = "السنة,بلد,scholarship_type,level ,specialization,sex,student_count"
BATCHES_CSV = """\
2015,ca,grant,msc,edu,m,10
2015,ca,grant,msc,edu,m,10
2015,ca,grant,fel1,med,f,4
2015,ca,grant,fel2,med,f,4
2016,us,staff,phd,law,m,7
2016,uk,grant,msc,edu,f,5
2017,arab,grant,msc,law,m,3
2017,asia,grant,phd,med,f,2
2018,ca,grant,msc,,m,6
2018,Atlantis,grant,msc,edu,m,1
,,,,,,
2018,us,grant,msc,التعليم,f,
2018,"us,grant,msc,edu,f,1
"""
HEADER_MAPPING = {
    "السنة": "academic_year",
    "بلد": "country",
    "level ": "educational_level",
}
VALUE_MAPPING = {
    "ca": "Canada ",
    "us": "United States ",
    "uk": "United Kingdom",
    "arab": "Arab Countries ",
    "asia": "Asian Countries",
    "m": "1",
    "f": "2",
    "fel1": "Fellowship",
    "fel2": "Fellowship",
    "edu": "Education",
    "التعليم": "Education",
    "med": "Health ",
    "law": "Law ",
}


def dictionary(spark, mapping):
    return as_dictionary(
        make_df(spark, list(mapping.items()), "term string, term_label string")
    )


def write_countries_csv(directory, names, width=20):
    lines = [
        ",".join(["header"] * width),
        *(",".join([name, *["1"] * (width - 1)]) for name in names),
    ]
    return write_file(directory / "countries of the world.csv", "\n".join(lines))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [
        "" if n % 50 == 0 else f"سطر {n} " + "x" * (n % 90) for n in range(1, 3001)
    ]
    write_file(tmp_path / "in" / "large.csv", "\n".join(lines) + "\n")
    write_file(tmp_path / "in" / "windows.csv", "a\r\nb\rc\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        lines_df = read_lines(spark, str(tmp_path / "in"))
    actual = sorted(lines_df.collect())
    assert [(line.line_no, line.line_text) for line in actual] == [
        *enumerate(lines, 1),
        (1, "a"),
        (2, "b\rc"),
    ]


def test_headers_are_extracted_without_sorting_or_materializing_lines(spark, tmp_path):
    lines_df = read_lines(spark, write_file(tmp_path / "one.csv", "\n\na,b\n1,2\n"))
    assert "line_text" not in "".join(
        line for line in executed_plan(lines_df).splitlines() if "parquet" in line
    )
    assert "SortAggregate" not in executed_plan(extract_file_headers(lines_df))
    assert collect_rows(extract_file_headers(lines_df).drop("file_id")) == [
        (3, ["a", "b"])
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, root):
    write_file(
        tmp_path / "in" / "a.csv",
        '\ufeffبلد,student_count\nx ," 7"\n"1,5"\n"open\nx,1,2\n',
    )
    write_file(
        tmp_path / "in" / "b.csv",
        '\nstudent_count,country,بلد\n~20,"say ""hi""",ignored\nNA,NA\n',
    )
    batches_df = load_batch_files(
        spark, str(tmp_path / "in"), dictionary(spark, HEADER_MAPPING), root
    )
    assert collect_rows(
        batches_df.select("line_no", "country", "student_count", "sex")
    ) == [
        (2, "x ", 7.0, None),
        (3, "1,5", None, None),
        (3, 'say "hi"', None, None),
        (4, None, None, None),
    ]
    quarantined_df = read_table(spark, root, BATCH_LINES).filter("status = 'malformed'")
    assert collect_rows(quarantined_df.select("line_no", "line_text")) == [
        (4, '"open'),
        (5, "x,1,2"),
    ]


def test_country_file_with_wrong_column_count_loads_no_rows(
    spark, tmp_path, root, caplog
):
    with caplog.at_level(logging.ERROR):
        countries_df = load_country_file(
            spark, write_countries_csv(tmp_path, ["Canada "], width=19), root
        )
    assert countries_df.isEmpty()
    assert "19 cells, the schema 20" in caplog.text


def test_full_build_writes_star_and_rerun_overwrites_it(spark, tmp_path, root):
    country_names = [
        "Canada ",
        "Canada ",
        "United States ",
        "United Kingdom ",
        "Australia ",
    ]
    dictionaries = dictionary(spark, HEADER_MAPPING), dictionary(spark, VALUE_MAPPING)
    batch_file = write_file(tmp_path / "batches.csv", f"{CSV_HEADER}\n{BATCHES_CSV}")
    result = build_star_from_csv(
        spark,
        batch_file,
        write_countries_csv(tmp_path, country_names),
        root,
        *dictionaries,
    )

    assert result.row_counts == {
        "countries": 7,
        "specializations": 4,
        "scholarships": 7,
    }
    assert (result.batch_cleaning.empty_rows, result.batch_cleaning.repeated_rows) == (
        1,
        1,
    )
    assert result.country_cleaning.repeated_rows == 1
    assert result.star.facts.groupBy().sum("student_count").first()[0] == 33
    assert collect_rows(count_batches_by_sex(result.star)) == [("1", 3), ("2", 4)]
    assert build_country_report(result.star).count() == 6

    write_file(
        tmp_path / "batches.csv", f"{CSV_HEADER}\n2015,nowhere,grant,msc,edu,m,10\n"
    )
    peru_only_file = write_countries_csv(tmp_path, ["Peru"])
    with pytest.raises(QualityCheckError, match="scholarships"):
        build_star_from_csv(
            spark, batch_file, peru_only_file, root, *dictionaries, strict=True
        )
    counts = [read_table(spark, root, name).count() for name in result.row_counts]
    assert counts == [4, 1, 0]


def test_cli_builds_queries_and_validates_star(spark, tmp_path, awkward_dir, root):
    batch_file = write_file(
        tmp_path / "batches.csv", f"{CSV_HEADER}\n2015,nor,grant,fel1,law,ذكر,10\n"
    )
    input_args = [
        "--batches",
        batch_file,
        "--countries",
        write_countries_csv(tmp_path, ["Norland "]),
    ]
    cli.main(
        ["build", *input_args, "--data", awkward_dir, "--output", root, "--in-place"]
    )
    query = "SELECT country_name, sex, student_count FROM scholarships JOIN countries USING (country_id)"
    cli.main(["sql", query, "--star", root, "--output", root])
    assert collect_rows(read_table(spark, f"{root}/{cli.RESULTS}", "query")) == [
        ("Norland ", "1", 10.0)
    ]

    cli.main(["check", "--star", root])
    write_table(
        materialize(read_table(spark, root, "countries").limit(0)).df, root, "countries"
    )
    with pytest.raises(SystemExit):
        cli.main(["check", "--star", root])


def test_cli_builds_from_dataframe_export(spark, tmp_path, awkward_dir, root):
    def collect_facts():
        return collect_rows(
            open_scholarship_star(spark, root).facts[
                "scholarships_id", "record_id", "student_count"
            ]
        )

    header = ",academic_year,country,scholarship_type,educational_level,specialization,sex,student_count"
    rows = '5,2015,nor,grant,msc,law,ذكر,10,"a ""note""\nhere",x\n3,2016,sud,grant,msc,,أنثى,~20,,\n'
    export_path = write_file(
        tmp_path / "export.csv", f"{header},remarks,remarks\n{rows}"
    )
    cli.main(
        ["build-from-export", export_path, "--data", awkward_dir, "--output", root]
    )
    assert collect_facts() == [(0, 3, None), (1, 5, 10.0)]

    write_file(
        tmp_path / "export.csv",
        f'{header},remarks,remarks\n7,2015,nor\n8,"2015,nor\n9,2015,nor\n',
    )
    with pytest.raises(MalformedCsvError, match="unclosed_quote from line 3"):
        cli.main(
            ["build-from-export", export_path, "--data", awkward_dir, "--output", root]
        )
    assert collect_facts() == [(0, 3, None), (1, 5, 10.0)]
    cli.main(
        [
            "build-from-export",
            export_path,
            "--data",
            awkward_dir,
            "--output",
            root,
            "--set-aside",
        ]
    )
    assert collect_facts() == [(0, 7, None)]
    assert collect_rows(
        read_table(spark, root, MALFORMED_RECORDS)["line_no", "line_count"]
    ) == [(3, 2)]
    cli.main(
        [
            "build-from-export",
            export_path,
            "--data",
            awkward_dir,
            "--output",
            root,
            "--recover",
        ]
    )
    assert collect_rows(
        read_table(spark, root, MALFORMED_RECORDS)["line_no", "line_count"]
    ) == [(3, 1)]
