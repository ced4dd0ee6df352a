"""Tests for CSV stray-quote recovery (only the affected line is lost) and code page handling. All files are synthetic."""

import gzip
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starwright.functions.code_pages import decode_bytes
from starwright.sources import stray_quotes
from starwright.sources.csv_files import MalformedCsvError, read_csv, scan_csv
from starwright.sources.csv_records import read_records
from tests.support import (
    make_df,
    count_spark_jobs,
    collect_rows,
    settings,
    collect_stage_metrics,
    write_file,
)
from tests.test_csv_records import (
    BATCH_LINES,
    SPLIT_BYTES,
    STATE_TRANSITIONS,
    to_csv_text,
    parse_records_reference,
)


def is_valid_record(record, max_fields):
    state, field_count = "start", 1
    for char in record:
        state = STATE_TRANSITIONS[state][{'"': 0, ",": 1}.get(char, 2)]
        field_count += state == "start"
    return state not in ("quoted", "broken") and field_count <= max_fields


def parse_records_with_backtracking(text, max_fields, longest_bytes):
    """Parse records strictly. For an invalid or oversized record, yield only its first line and resume at the next."""
    lines = text.removesuffix("\n").split("\n")
    start = 0
    while start < len(lines):
        _, line_count, record = next(
            parse_records_reference("\n".join(lines[start:]) + "\n")
        )
        record_bytes = len("\n".join(lines[start : start + line_count]).encode())
        if record_bytes > longest_bytes or not is_valid_record(record, max_fields):
            line_count = 1
            record = lines[start].removesuffix("\r")
        yield start + 1, line_count, record
        start += line_count


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines", "most_cells", "longest_bytes"),
    [(30, 1000, 3, 1000), (150, 2, 9, 20), (10**6, 1, 2, 1000), (10**6, 1000, 4, 12)],
)
def test_read_records_matches_backtracking_parser_on_random_text(
    spark, tmp_path, split_bytes, batch_lines, most_cells, longest_bytes
):
    rng, expected = random.Random(split_bytes + batch_lines), []
    for name in "ab":
        tokens = rng.choices(
            ["x", "ع", ",", ',"', '"', '""', '",', "\n", "\n", "\r\n"], k=300
        )
        tokens.insert(150, '\nx"x\n"' + "a cell that covers splits\n" * 3 + '"\n')
        write_file(tmp_path / "in" / name, text := "".join(tokens))
        expected += [
            (name, *record)
            for record in parse_records_with_backtracking(
                text, most_cells, longest_bytes
            )
        ]
    with settings(
        spark, {SPLIT_BYTES: str(split_bytes), BATCH_LINES: str(batch_lines)}
    ):
        records_df = read_records(
            spark,
            str(tmp_path / "in"),
            longest_bytes=longest_bytes,
            most_cells=most_cells,
        )
    records_df = records_df.select(
        F.right("file_id", F.lit(1)), "line_no", "line_count", "text"
    )
    assert sorted(collect_rows(records_df)) == expected and any(
        line_count > 1 for _, _, line_count, _ in expected
    )


def test_recovers_records_after_unclosed_quote_without_splitting_multiline_fields(
    spark, tmp_path
):
    path = write_file(
        tmp_path / "stray.csv", 'id,a\n1,"stray\n2,b\n3,"see\n9,below"\n4,"open\n5,c\n'
    )
    assert collect_rows(scan_csv(spark, path, multi_line=True).rows) == [(9, 'below"')]
    table = scan_csv(spark, path, multi_line=True, recover=True)
    assert collect_rows(table.rows) == [(2, "b"), (3, "see\n9,below"), (5, "c")]
    assert collect_rows(table.malformed.drop("file_id")) == [
        (2, 1, "unclosed_quote", '1,"stray'),
        (6, 1, "unclosed_quote", '4,"open'),
    ]


def test_large_file_is_recovered_in_parallel_without_shuffling_lines(spark, tmp_path):
    rng, tables = random.Random(3), []
    rows = [
        (n, f"{rng.random()} {rng.random()}" + "\r\nmore" * (n > 30_000))
        for n in range(40_000)
    ]
    text = "id,note\n" + "".join(
        '-1,"cut\n' + to_csv_text(rows[n : n + 8000]) for n in range(0, 40_000, 8000)
    )
    path = write_file(tmp_path / "export.csv", text)
    with settings(spark, {SPLIT_BYTES: "128k"}):
        metrics = collect_stage_metrics(
            spark,
            lambda: tables.append(scan_csv(spark, path, multi_line=True, recover=True)),
        )
    assert (
        sorted(collect_rows(tables[0].rows)) == rows and tables[0].malformed_count == 5
    )
    assert metrics.most_tasks >= len(text) // 2**17 > 10
    with settings(spark, {SPLIT_BYTES: "128k"}):
        assert (
            collect_stage_metrics(
                spark, lambda: read_records(spark, path, most_cells=2)
            ).shuffled_bytes
            < len(text) / 50
        )


def test_task_buffering_is_bounded_by_max_record_size():
    def make_batch(opens_quote):
        line = {
            "split": 0,
            "opens": opens_quote,
            "stays_open": True,
            "bytes": 10,
            "cells": 0,
            "first_cells": 1,
        }
        return pa.RecordBatch.from_pylist([line] * 10)

    batches = iter([make_batch(True), *[make_batch(False)] * 999])
    validated = stray_quotes._validate_opening_quotes(
        {}, stray_quotes.RecordSize(1000, 2), batches
    )
    assert (
        next(filter(len, validated))["opens"].true_count == 0
        and len(list(batches)) > 970
    )


def test_malformed_file_is_materialized_only_once(spark, tmp_path):
    path = write_file(tmp_path / "cut.csv", "id,a\n" + "1,x\n" * 1000 + '2,"cut\n3,y\n')
    assert (
        collect_stage_metrics(
            spark, lambda: scan_csv(spark, path, multi_line=True, recover=True)
        ).rows_written
        < 1100
    )


def test_recovers_records_with_multiline_header(spark, tmp_path):
    path = write_file(tmp_path / "tall.csv", '\nid,"a\nb"\n1,"cut\n2,y\n')
    table = scan_csv(spark, path, multi_line=True, recover=True)
    assert table.rows.columns == ["id", "a\nb"] and collect_rows(table.rows) == [
        (2, "y")
    ]


def test_files_without_stray_quotes_are_not_rescanned(spark, tmp_path):
    path = write_file(tmp_path / "sound.csv", 'id,a\n1,"x\ny"\n2,b,c\n')
    strict_job_count = count_spark_jobs(
        spark, lambda: scan_csv(spark, path, multi_line=True)
    )
    assert (
        count_spark_jobs(
            spark, lambda: scan_csv(spark, path, multi_line=True, recover=True)
        )
        <= strict_job_count + 3
    )


@pytest.mark.parametrize("encoding", ["cp1256", "cp1252", "iso-8859-6", "latin-1"])
def test_decodes_every_byte_of_code_page(spark, encoding):
    expected = "".join(
        bytes([byte]).decode(encoding, "ignore") or chr(byte) for byte in range(256)
    )
    raw_df = make_df(spark, [(bytes(range(256)),)], "raw binary")
    assert collect_rows(raw_df.select(decode_bytes(F.col("raw"), encoding))) == [
        (expected,)
    ]


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037"])
def test_rejects_unsupported_encodings(spark, encoding):
    with pytest.raises(ValueError, match="single-byte"):
        decode_bytes(F.col("raw"), encoding)


def test_code_page_is_decoded_if_declared_and_reported_as_malformed_otherwise(
    spark, tmp_path
):
    path = tmp_path / "saved.csv.gz"
    path.write_bytes(
        gzip.compress('id,a\r\n1,"مصر\r\nطب"\r\n2,ok\r\n3,café\r\n'.encode("cp1256"))
    )
    decoded_df = read_csv(spark, str(path), multi_line=True, encoding="cp1256")
    assert collect_rows(decoded_df) == [(1, "مصر\r\nطب"), (2, "ok"), (3, "café")]
    table = scan_csv(spark, str(path), multi_line=True)
    assert collect_rows(table.rows) == [(2, "ok")]
    assert collect_rows(table.malformed["line_no", "fault"]) == [
        (2, "bad_encoding"),
        (5, "bad_encoding"),
    ]
    assert collect_rows(
        scan_csv(spark, str(path), multi_line=True, recover=True).rows
    ) == [(2, "ok")]
    path.write_bytes(gzip.compress("الدولة\n1\n".encode("cp1256")))
    with pytest.raises(MalformedCsvError, match="give its encoding"):
        read_csv(spark, str(path))
