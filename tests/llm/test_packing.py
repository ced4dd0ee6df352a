"""Tests that sequence packing places each token exactly once, with little padding and bounded open sequences."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwright.llm import packing, queries
from starwright.llm.packing import (
    OpenSequences,
    Piece,
    pack_documents,
    build_padded_sequences,
)
from starwright.llm.tokenizing import (
    JsonTokenizer,
    count_tokens,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import make_df, sort_rows, collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def expected_chunks(rows, tokenize, max_length):
    for doc_id, text in rows:
        ids = np.array(tokenize(text), "<u4")
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def check_sequence_lengths(pieces, max_length):
    """Assert that each sequence is contiguous and within ``max_length``, and return the token counts."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= max_length
    return list(token_counts.values())


@pytest.fixture(scope="module")
def encoder():
    return queries.load_word_encoder()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"asZΣ't1 \n\x0b\x85.,!×é\u0301\u00a0漢", "<|endoftext|>"]),
        max_size=14,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoder, ids_of, characters):
    text = "".join(characters)
    assert encoder.encode(pa.array([text])).to_pylist() == [ids_of(text)[:-1]]


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_alphabetic_words_match_reference_tokenizer(name):
    rng = random.Random(3)
    alphabet = [chr(code) for code in range(0x600) if chr(code).isalpha()]
    words = [
        f"{prefix}{letter}" for letter in alphabet for prefix in ("", " ", "\n\t", " a")
    ]
    words += [
        " " + "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(5000)
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert JsonTokenizer(resolve_tokenizer_path(name))(words).to_pylist() == expected


def test_placement_uses_best_fit_and_evicts_fullest_sequence():
    sequences = OpenSequences(10, 2)
    emitted = [
        sequences.place(Piece(None, 0, length, length, b""))
        for length in (5, 7, 2, 8, 5)
    ]
    assert [
        [[piece.length for piece in sequence] for sequence in step] for step in emitted
    ] == [
        [],
        [],
        [],
        [[7, 2]],
        [[5, 5]],
    ]
    assert [
        [piece.length for piece in sequence] for sequence in sequences.leftovers()
    ] == [[8]]


def test_open_sequences_never_exceed_limit():
    rng = random.Random(1)
    sequences = OpenSequences(100, 8)
    for _ in range(2000):
        sequences.place(Piece(None, 0, rng.randint(1, 100), 0, b""))
        assert len(sequences.leftovers()) <= 8


def test_edge_cases_are_packed_without_losing_tokens(spark, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "TASKS_PER_MERGE", 2)
    rows = [
        *EDGE_CASE_ROWS,
        (7, random_text(1, 30_000)),
        *((n, random_text(n, n)) for n in range(10, 60)),
    ]
    docs_df = make_documents(spark, rows, 5).selectExpr(
        "*", "1 AS start", "'x' AS ids", "2 AS leftover"
    )
    pieces_df = pack_documents(
        docs_df, queries.load_word_encoder(), 1, length=64, open_sequences=3
    )
    assert collect_rows(pieces_df.select(*Piece._fields)) == sort_rows(
        expected_chunks(rows, ids_of, 64)
    )
    check_sequence_lengths(pieces_df.collect(), 64)


def test_partial_sequences_are_merged_across_tasks(spark):
    pieces_df = pack_documents(
        make_documents(spark, [(n, "a b c") for n in range(12)], 6),
        queries.load_word_encoder(),
        1,
    )
    assert check_sequence_lengths(pieces_df.collect(), 2048) == [48]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_documents(spark, []), queries.load_word_encoder(), 1
    ).isEmpty()


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (1, 2, 1, to_bytes(7)),
        (1, 0, 2, to_bytes(5, 6)),
        (2, 0, 2, to_bytes(8, 9)),
    ]
    pieces_df = make_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert collect_rows(build_padded_sequences(pieces_df, pad_id=3, length=6)) == [
        (1, 3, [0, 2], to_bytes(5, 6, 7, 3, 3, 3)),
        (2, 2, [0], to_bytes(8, 9)),
    ]


def test_token_counts_match_reference_tokenizer(spark, ids_of):
    counts_df = count_tokens(
        make_documents(spark, EDGE_CASE_ROWS), queries.load_word_encoder()
    )
    assert collect_rows(counts_df) == sort_rows(
        (doc_id, len(ids_of(text)) - 1) for doc_id, text in EDGE_CASE_ROWS
    )


def test_packed_pieces_query_pads_less_than_two_percent(spark, sample_dir, ids_of):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    rows = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (*piece[:3], zlib.crc32(piece[4]), piece[3])
        for piece in expected_chunks(rows, ids_of, 2048)
    ]
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    assert np.mean(check_sequence_lengths(pieces, 2048)) > 0.98 * 2048


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 10), max_size=40), st.integers(1, 4))
def test_placement_matches_brute_force_best_fit(lengths, max_open):
    sequences, open_bins = OpenSequences(10, max_open), []
    for doc_id, length in enumerate(lengths):
        fullest_first = sorted(
            open_bins, key=lambda doc_ids: -sum(lengths[n] for n in doc_ids)
        )
        best_fit = next(
            (
                doc_ids
                for doc_ids in fullest_first
                if sum(lengths[n] for n in doc_ids) + length <= 10
            ),
            [],
        )
        open_bins = [
            *(doc_ids for doc_ids in open_bins if doc_ids is not best_fit),
            [*best_fit, doc_id],
        ]
        is_full = sum(lengths[n] for n in open_bins[-1]) == 10
        expected = (
            open_bins[-1:]
            if is_full
            else fullest_first[:1] if len(open_bins) > max_open else []
        )
        open_bins = [doc_ids for doc_ids in open_bins if doc_ids not in expected]
        emitted = sequences.place(Piece(doc_id, 0, length, length, b""))
        assert [[piece.doc_id for piece in pieces] for pieces in emitted] == expected


def test_count_tokens_overwrites_existing_column_and_handles_long_text(spark, ids_of):
    text = random_text(9, 100_000)
    docs_df = make_documents(spark, [(1, text)]).selectExpr("*", "'old' AS N_TOKENS")
    assert collect_rows(
        count_tokens(docs_df, queries.load_word_encoder(), keep=["doc_id", "N_TOKENS"])
    ) == [(1, len(ids_of(text)) - 1)]
    assert count_tokens(
        make_documents(spark, []), queries.load_word_encoder()
    ).isEmpty()
