"""Tests that each pipeline stage applies its filtering and that all retained tokens are packed."""

from collections import Counter

import pytest

import corpus_pipeline
from starwright.llm.queries import read_corpus_table, load_word_encoder
from starwright.llm.tokenizing import count_tokens
from starwright.sources.tables import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, split_into_words
from tests.support import make_df, collect_rows, fetch_sql_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := materialize(stage(spark, docs_df, data_dir)).df)
    return results


@pytest.fixture(scope="module")
def clean_texts(small_dir):
    return [
        text
        for (text,) in fetch_sql_rows(
            small_dir,
            "SELECT DISTINCT text FROM documents JOIN labels USING (doc_id) "
            "WHERE quality = 1 AND n_chars BETWEEN 1500 AND 4000 ORDER BY md5(text)",
        )
    ]


def test_removes_only_low_quality_docs_duplicates_and_repeated_passages(
    spark, small_dir, clean_texts
):
    unique, duplicated, first, second, source_text = clean_texts[:5]
    passage = " ".join(split_into_words(source_text)[:60])
    # Corrupt a clean text on purpose to get a low-quality document.
    corrupted = source_text.upper().replace(" ", "!! ")
    texts = [
        unique,
        duplicated,
        duplicated,
        f"{duplicated} More.",
        f"{first}\n{passage}",
        f"{passage}\n{second}",
        corrupted,
    ]
    docs_df = make_df(
        spark,
        [(n, text, "en", None, len(text)) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    filtered_df, deduped_df, trimmed_df, pieces_df = run_pipeline_stages(
        spark, docs_df, small_dir
    )
    assert (
        filtered_df.dtypes == deduped_df.dtypes == trimmed_df.dtypes == docs_df.dtypes
    )
    assert [row[0] for row in collect_rows(filtered_df)] == [0, 1, 2, 3, 4, 5]
    assert [row[0] for row in collect_rows(deduped_df)] == [0, 1, 4, 5]
    expected = [(0, unique), (1, duplicated), (4, f"{first}\n"), (5, second)]
    assert collect_rows(trimmed_df) == [
        (doc_id, text, "en", None, len(text)) for doc_id, text in expected
    ]
    assert {row.doc_id for row in pieces_df.collect()} == {0, 1, 4, 5}


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (9, random_text(9, 150_000))], []], ids=["odd", "empty"]
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_column_names(
    spark, small_dir, name, rows
):
    docs_df = make_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs_df = docs_df.selectExpr(
        "*", "1 AS row", "2 AS key", "3 AS score", "4 AS n_removed", "5 AS `a.b`"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir)
    actual = collect_rows(result_df)
    if name == "packing":
        assert sum(piece[1] == 0 for piece in actual) == len(rows)
    else:
        assert result_df.dtypes == docs_df.dtypes and not Counter(actual) - Counter(
            collect_rows(docs_df)
        )
        assert name == "quality" or len(actual) == len(
            set(rows) if name == "near_duplicates" else rows
        )


def test_full_run_packs_all_retained_tokens(spark, small_dir):
    *_, trimmed_df, _ = run_pipeline_stages(
        spark, read_corpus_table(spark, small_dir), small_dir
    )
    expected = {
        doc_id: count + 1
        for doc_id, count in collect_rows(count_tokens(trimmed_df, load_word_encoder()))
    }
    packed_counts_df = (
        corpus_pipeline.run(spark, small_dir).groupBy("doc_id").sum("length")
    )
    assert (
        dict(collect_rows(packed_counts_df)) == expected and 100 < len(expected) < 200
    )
