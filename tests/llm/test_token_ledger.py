"""Token ledger totals match a full recount after upserts, deletes, replays and interrupted commits."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from starwright.llm import queries, token_ledger
from starwright.llm.token_ledger import TokenLedger
from starwright.llm.tokenizing import resolve_tokenizer_path
from tests.support import (
    make_df,
    sort_rows,
    collect_rows,
    fetch_sql_rows,
    collect_stage_metrics,
)

COUNTS_SCHEMA = (
    "doc_id long, tokenizer string, source string, lang string, n_tokens long"
)
DELETIONS_SCHEMA = "doc_id long, tokenizer string"


def expected_totals(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, tokenizer, source, lang, count in rows:
        doc_counts[source, lang, tokenizer] += 1
        token_counts[source, lang, tokenizer] += count or 0
    return sort_rows(
        (*group, doc_counts[group], token_counts[group]) for group in doc_counts
    )


@pytest.mark.parametrize("large", [False, True])
def test_totals_reflect_inserts_updates_and_deletes(spark, root, large, request):
    if large:
        request.getfixturevalue("nothing_is_small")
    rng, ledger, current_rows = random.Random(1), TokenLedger(spark, root), []

    def random_key():
        return rng.choice([None, *range(12)]), rng.choice(["v1", "v2"])

    for batch_number in range(4):
        column_choices = ([None, "web", "books"], [None, "en"], [None, 0, 7, 10**12])
        counts = [(*random_key(), *map(rng.choice, column_choices)) for _ in range(12)]
        deleted_keys = [random_key() for _ in range(5)]
        counts_df = make_df(spark, counts, COUNTS_SCHEMA).selectExpr(
            "*", "5 AS n_documents", "6 AS version"
        )
        assert ledger.commit(
            f"batch/{batch_number} *",
            counts_df,
            make_df(spark, deleted_keys, DELETIONS_SCHEMA),
        )
        changed_keys = {*deleted_keys, *(row[:2] for row in counts)}
        current_rows = [
            row for row in current_rows if row[:2] not in changed_keys
        ] + counts
        assert collect_rows(ledger.totals()) == expected_totals(current_rows)
    assert ledger.batches() == [f"batch/{batch_number} *" for batch_number in range(4)]


def test_batch_is_applied_exactly_once_after_interrupted_commit(
    spark, root, monkeypatch
):
    ledger = TokenLedger(spark, root)
    first_df, second_df = (
        make_df(spark, [(1, "v1", "web", "en", count)], COUNTS_SCHEMA)
        for count in (10, 25)
    )
    ledger.commit("first", first_df)

    def fail_write(*_):
        raise ConnectionError("a made-up failure")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(token_ledger, "write_text", fail_write)
        ledger.commit("second", second_df)
    assert collect_rows(ledger.totals()) == [("web", "en", "v1", 1, 10)]
    assert ledger.commit("second", second_df) and not ledger.commit("first", first_df)
    assert collect_rows(TokenLedger(spark, root).totals()) == [
        ("web", "en", "v1", 1, 25)
    ]


def test_empty_ledger_empty_batch_and_deleted_group_have_no_totals(spark, root):
    ledger = TokenLedger(spark, root)
    assert ledger.totals().isEmpty()
    ledger.commit("unknown", deleted=make_df(spark, [(1, "v1")], DELETIONS_SCHEMA))
    ledger.commit("nothing", make_df(spark, [], COUNTS_SCHEMA))
    ledger.commit("one", make_df(spark, [(1, "v1", "web", "en", 3)], COUNTS_SCHEMA))
    ledger.commit("gone", deleted=make_df(spark, [(1, "v1")], DELETIONS_SCHEMA))
    assert ledger.totals().isEmpty()


def test_single_document_update_avoids_full_ledger_scan(spark, root):
    ledger = TokenLedger(spark, root)
    group_exprs = ["'v1' AS tokenizer", "'web' AS source", "'en' AS lang"]
    ledger.commit(
        "all",
        spark.range(100_000).selectExpr("id AS doc_id", *group_exprs, "2 AS n_tokens"),
    )
    update_df = spark.range(1).selectExpr("77 AS doc_id", *group_exprs, "5 AS n_tokens")
    assert (
        collect_stage_metrics(spark, lambda: ledger.commit("one", update_df)).rows_read
        < 500
    )
    assert collect_rows(ledger.totals()) == [("web", "en", "v1", 100_000, 200_003)]


def test_token_totals_job_matches_tokenizer_and_is_idempotent(spark, small_dir, root):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    counts = []
    for doc_id, text, *group in fetch_sql_rows(
        small_dir, "SELECT doc_id, text, source, lang FROM documents"
    ):
        counts.append((doc_id, queries.BYTE_TOKENIZER, *group, len(text.encode())))
        counts.append(
            (
                doc_id,
                queries.WORD_TOKENIZER,
                *group,
                len(tokenizer.encode(text, add_special_tokens=False)),
            )
        )
    for _ in range(2):
        assert collect_rows(
            queries.token_totals(spark, small_dir, root)
        ) == expected_totals(counts)
