"""Tests that parsing CSV records across file splits matches a strict sequential parser. All files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from starwright import cli
from starwright.sources.csv_files import (
    MalformedCsvError,
    malformed_records,
    read_csv,
    read_lines,
    scan_csv,
)
from starwright.sources.csv_records import read_records
from starwright.sources.tables import read_table
from starwright.sources.text_files import scan_in_fixed_splits
from tests.support import collect_rows, settings, collect_stage_metrics, write_file

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
BATCH_LINES = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Maps each parser state to its next state on (quote, comma, any other character).
STATE_TRANSITIONS = {
    "start": ("quoted", "start", "plain"),
    "plain": ("plain", "start", "plain"),
    "quoted": ("closed", "quoted", "quoted"),
    "closed": ("quoted", "start", "broken"),
    "broken": ("broken", "broken", "broken"),
}


def parse_records_reference(text):
    """Yield (first line number, line count, text) for each record in a single sequential pass over the file."""
    lines = text.removesuffix("\n").split("\n")
    state = "start"
    start = 0
    for end, line in enumerate(lines, 1):
        for character in line:
            state = STATE_TRANSITIONS[state][{'"': 0, ",": 1}.get(character, 2)]
        if state != "quoted" or end == len(lines):
            yield start + 1, end - start, "\n".join(lines[start:end]).removesuffix("\r")
            state, start = "start", end


def to_csv_text(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines"), [(40, 1000), (200, 3), (10**6, 1), (10**6, 1000)]
)
def test_records_match_reference_parser_on_random_text(
    spark, tmp_path, split_bytes, batch_lines
):
    rng = random.Random(split_bytes + batch_lines)
    expected = []
    for name in "abc":
        text = "".join(
            rng.choices(
                ["x", "ع", ",", ',"', '"', '""', '",', "\n", "\n", "\r\n"], k=300
            )
        )
        write_file(tmp_path / "in" / name, text)
        records = list(parse_records_reference(text))
        header = next(record for record in records if record[2])
        expected += [(name, *record, record == header) for record in records]
    with settings(
        spark, {SPLIT_BYTES: str(split_bytes), BATCH_LINES: str(batch_lines)}
    ):
        records_df = read_records(spark, str(tmp_path / "in"))
    records_df = records_df.select(
        F.right("file_id", F.lit(1)), "line_no", "line_count", "text", "is_header"
    )
    assert sorted(collect_rows(records_df)) == expected


def test_multiline_records_are_reassembled_across_splits(spark, tmp_path):
    rng, records, line_no = random.Random(1), [], 1
    for _ in range(160):
        fields = [
            "".join(rng.choices(["a", ",", '"', "\n", "\n\n"], k=rng.randrange(4)))
            for _ in range(3)
        ]
        record = rng.choice(["", 'stray"quote,']) + to_csv_text([fields]).removesuffix(
            "\n"
        )
        records.append((line_no, record))
        line_no += record.count("\n") + 1
    records.append((line_no, '"never closed\na,b'))
    path = write_file(tmp_path / "one.csv", "\n".join(record for _, record in records))
    with settings(spark, {SPLIT_BYTES: "150", BATCH_LINES: "7"}):
        assert (
            sorted(
                collect_rows(read_lines(spark, path, multi_line=True).drop("file_id"))
            )
            == records
        )


def test_large_file_is_read_in_parallel_without_shuffling_lines(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, f'{rng.random()}\r\n\n"{rng.random()}",\r{n}\n', str(rng.random()))
        for n in range(40_000)
    ]
    text = to_csv_text([("id", "note", "tail"), *rows], "\r\n")
    path = write_file(tmp_path / "export.csv", text)
    dfs = []
    with settings(spark, {SPLIT_BYTES: "128k"}):
        metrics = collect_stage_metrics(
            spark,
            lambda: dfs.append(
                read_csv(spark, path, {"tail": "string"}, multi_line=True)
            ),
        )
    assert sorted(collect_rows(dfs[0])) == rows
    assert (
        metrics.most_tasks >= len(text) // 2**17 > 20
        and metrics.shuffled_bytes < len(text) / 50
    )


def test_splits_are_unaffected_by_session_config_changes(spark, tmp_path):
    path = write_file(tmp_path / "long.csv", "a line\n" * 2000)
    with settings(spark, {SPLIT_BYTES: "1000"}):
        scanned_df = scan_in_fixed_splits(spark, path)
    with settings(spark, {SPLIT_BYTES: "5000"}):
        assert (
            scanned_df.sparkSession is spark
            and scanned_df.select("split_start").distinct().count() == 14
        )


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    ("lines", "fault"),
    [
        ('1,x,"open\n2,ok,3\n3,ok,4\n', "unclosed_quote from line 2"),
        ('1,ok,2\n2,"x"y,3\n', "quote from line 3"),
    ],
)
def test_malformed_quoting_raises_with_line_number(
    spark, tmp_path, lines, fault, multi_line
):
    with pytest.raises(MalformedCsvError, match=f"1 record.*{fault} of .*broken.csv"):
        read_csv(
            spark,
            write_file(tmp_path / "broken.csv", f"id,a,b\n{lines}"),
            multi_line=multi_line,
        )


def test_malformed_records_are_quarantined_and_excluded_from_type_inference(
    spark, tmp_path
):
    text = 'id,a\n1,"x\ny"\ntwo,b,c\n3,"stray\n4,d\n5,"e"\n6,f\n7,"open\n8,g\n'
    result = scan_csv(spark, write_file(tmp_path / "mixed.csv", text), multi_line=True)
    assert (
        collect_rows(result.rows) == [(1, "x\ny"), (6, "f")]
        and result.malformed_count == 3
    )
    assert collect_rows(result.malformed.drop("file_id")) == [
        (4, 1, "too_many_cells", "two,b,c"),
        (5, 3, "text_after_quote", '3,"stray\n4,d\n5,"e"'),
        (9, 2, "unclosed_quote", '7,"open\n8,g'),
    ]


@pytest.mark.parametrize("split_bytes", ["32k", "128m"])
def test_oversized_record_from_stray_quote_is_truncated_and_quarantined(
    spark, tmp_path, split_bytes
):
    enclosed_lines = "".join(f"{n},plain\n" for n in range(30_000))
    path = write_file(
        tmp_path / "stray.csv", f'id,a\n0,ok\n1,"stray\n{enclosed_lines}2,x"\n3,ok\n'
    )
    with settings(spark, {SPLIT_BYTES: split_bytes}):
        result = scan_csv(spark, path, multi_line=True, longest_bytes=10_000)
    assert collect_rows(result.rows) == [(0, "ok"), (3, "ok")]
    assert collect_rows(result.malformed.drop("file_id")) == [
        (3, 30_002, "too_long", '1,"stray')
    ]


def test_headers_are_compared_by_parsed_fields_regardless_of_formatting(
    spark, tmp_path
):
    write_file(tmp_path / "in" / "marked.csv", '\ufeff"id","two\nlines"\r\n1,a\r\n')
    write_file(tmp_path / "in" / "empty.csv", "\n\n")
    (tmp_path / "in" / "packed.csv.gz").write_bytes(
        gzip.compress(b'\n\r\nid,"two\nlines"\n2,"b\nc"')
    )
    df = read_csv(spark, str(tmp_path / "in"), multi_line=True)
    assert df.columns == ["id", "two\nlines"] and collect_rows(df) == [
        (1, "a"),
        (2, "b\nc"),
    ]


@pytest.mark.parametrize(
    ("text", "error"), [('"a"b,c\n1,2\n', "broken quoting"), ("a,b\r1,2\r", "carriage")]
)
def test_malformed_header_raises(spark, tmp_path, text, error):
    with pytest.raises(MalformedCsvError, match=error):
        read_csv(spark, write_file(tmp_path / "odd.csv", text))


def test_carriage_return_line_endings_are_supported_when_configured(spark, tmp_path):
    df = read_csv(
        spark,
        write_file(tmp_path / "old.csv", 'a,b\r1,"x\ry"\r'),
        multi_line=True,
        line_end="\r",
    )
    assert collect_rows(df) == [(1, "x\ny")]


def test_audit_validates_each_file_against_its_own_header(spark, tmp_path, root):
    for name, text in {
        "a": "x\n1,2\n",
        "b": 'x,y\n1,"2\n3"\n',
        "c": '"x"y\n1,2,3\n"4\n',
    }.items():
        write_file(tmp_path / "in" / name, text)
    malformed_df = malformed_records(spark, str(tmp_path / "in"))
    assert collect_rows(
        malformed_df.select(F.right("file_id", F.lit(1)), "line_no", "fault")
    ) == [
        ("a", 2, "too_many_cells"),
        ("c", 1, "text_after_quote"),
        ("c", 3, "unclosed_quote"),
    ]
    cli.main(["audit", str(tmp_path / "in"), "--multi-line", "--output", root])
    assert collect_rows(
        read_table(spark, f"{root}/{cli.RESULTS}", "malformed_records")
    ) == collect_rows(malformed_df)
