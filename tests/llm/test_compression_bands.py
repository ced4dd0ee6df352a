"""Test counts and verdicts against a reference implementation, using real prose and synthetic junk."""

import base64
import random
from collections import Counter
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import queries, queries_sql
from starwright.llm.compression_bands import (
    Band,
    CompressionBands,
    apply_quality_rules,
    filter_by_quality_rules,
)
from starwright.llm.text_statistics import TextStatistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    split_into_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)


def plain_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        n + offset
        for n in range(len(words))
        if trigram_counts[tuple(words[n : n + 3])] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_verdict(text):
    def is_outside_band(data):
        (min_ratio,), (max_ratio,) = CompressionBands().limits(np.array([len(data)]))
        compressed_size = (
            len(zstandard.ZstdCompressor(3, write_content_size=False).compress(data))
            - 9
        )
        return not min_ratio <= compressed_size / len(data) <= max_ratio

    data, (n_words, *_, n_repeat_words) = (text or "").encode(), plain_counts(text)
    if n_words < 50 or 2 * n_repeat_words > n_words:
        return True, False
    bad_chunks = filter(
        is_outside_band,
        (data[start : start + 1024] for start in range(0, len(data), 1024)),
    )
    return False, not is_outside_band(data) and sum(map(len, bad_chunks)) <= 0.3 * len(
        data
    )


def random_base64(size):
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def make_repetitive_text(count):
    """Return highly compressible text with no repeated word trigrams."""
    return " ".join(
        f"best-cheap-offers-buy-now-click-here-today-{n}" for n in range(count)
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab#é😀\x00\x85  \t\r\n\n", max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_reference(texts):
    stats = TextStatistics.of(pa.array(["a a a a", *texts], pa.string())[1:])
    assert list(zip(*(counts.tolist() for counts in stats))) == list(
        map(plain_counts, texts)
    )


def test_low_quality_text_is_rejected_with_expected_reason(spark):
    expected_reasons = {
        random_text(1, 49): "too_few_words",
        random_text(1, 50): None,
        f"{random_text(2, 50)} {random_text(3, 25)} {random_text(3, 25)}": None,
        f"{random_text(2, 49)} {random_text(3, 25)} {random_text(3, 25)}": "repeated_words",
        make_repetitive_text(200): "repetitive",
        random_base64(6000): "incompressible",
        f"{random_text(4, 1500)} {make_repetitive_text(150)}": "repetitive_chunks",
        f"{random_text(5, 1500)} {random_base64(5000)}": "incompressible_chunks",
        f"{make_repetitive_text(160)} {random_base64(4000)}": "repetitive_chunks",
        f"{random_text(6, 3000)} {random_base64(2000)}": None,
    }
    result_df = apply_quality_rules(
        make_documents(spark, list(enumerate(expected_reasons))), keep=["text"]
    )
    assert {row.text: (row.reason, row.kept) for row in result_df.collect()} == {
        text: (reason, reason is None) for text, reason in expected_reasons.items()
    }


def test_limits_are_interpolated_by_length():
    bands = CompressionBands([Band(100, 0.4, 1.0), Band(10_000, 0.2, 0.6)])
    assert np.array(bands.limits(np.array([0, 1000, 10**9]))) == pytest.approx(
        np.array([[0.4, 0.3, 0.2], [1, 0.8, 0.6]])
    )
    with pytest.raises(ValueError):
        CompressionBands(bands.bands[::-1])


def test_real_prose_of_varying_length_is_within_default_bands():
    texts = [text for text in topics.values() if len(split_into_words(text)) >= 50]
    ratio, min_ratio, max_ratio, *bad_fractions = map(
        np.array, CompressionBands().measure(pa.array(texts))
    )
    assert (
        len(texts) > 50
        and (
            (min_ratio < ratio) & (ratio < max_ratio) & (sum(bad_fractions) < 0.3)
        ).mean()
        >= 0.98
    )


def test_edge_cases_and_long_text_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, random_text(7, 400_000)),
        (21, "a b\n" * 200_000),
        (22, make_repetitive_text(60)),
        (23, random_text(8, 80)),
    ]
    df = make_documents(spark, rows).selectExpr(
        "*", "1 AS kept", "2 AS Ratio", "3 AS row"
    )
    result_df = apply_quality_rules(df, keep=df.columns)
    actual_df = result_df.select(
        "doc_id", *TextStatistics._fields, "base_failed", "kept"
    )
    assert_same_rows(
        collect_rows(actual_df),
        [
            (doc_id, *plain_counts(text), *reference_verdict(text))
            for doc_id, text in rows
        ],
    )
    assert collect_rows(filter_by_quality_rules(df).drop("text")) == [
        (20, 1, 2, 3),
        (23, 1, 2, 3),
    ]
    assert apply_quality_rules(make_documents(spark, [])).isEmpty()
    assert collect_rows(
        apply_quality_rules(make_documents(spark, [(1, None)]))["ratio", "kept"]
    ) == [(None, False)]


def test_rule_verdicts_query_matches_sql_and_keeps_good_documents(spark, sample_dir):
    result_df = queries.rule_verdicts(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("kept", "reason", "ratio"),
        sample_dir,
        queries_sql.BASE_RULE_COUNTS,
    )
    verdicts = {
        doc_id: tuple(verdict)
        for doc_id, *verdict in collect_rows(result_df["doc_id", "base_failed", "kept"])
    }
    assert verdicts == {
        doc_id: reference_verdict(text)
        for doc_id, text in fetch_sql_rows(
            sample_dir, "SELECT doc_id, text FROM documents"
        )
    }
    assert all(
        any(verdicts[doc_id])
        for (doc_id,) in fetch_sql_rows(
            sample_dir, "SELECT doc_id FROM labels WHERE quality = 1"
        )
    )
