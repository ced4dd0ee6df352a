"""Test that byte-level BPE matches tiktoken, decodes losslessly and scales to very long pre-tokens."""

import base64
import hashlib
import random
import re
import time

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import queries, tokenizing
from starwright.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairVocabulary,
    RankQueue,
    decode_ids,
    encode_texts,
)
from starwright.llm.tokenizing import WordCache, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    measure_peak_memory_increase_mb,
    make_documents,
    random_text,
)
from tests.support import make_df, sort_rows, collect_rows, fetch_sql_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def expected():
    with open(resolve_tokenizer_path(queries.BYTE_VOCABULARY), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return make_reference_encoder(ranks).encode_ordinary


def test_rank_queue_orders_by_rank_then_position():
    rng, queue = random.Random(1), RankQueue(300_000)
    entries = [
        (rng.choice([0, 63, 64, 4095, 4096, 299_999]), rng.randrange(50))
        for _ in range(200)
    ]
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries) and not list(queue.drain())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_merges_match_tiktoken_even_if_longer_tokens_rank_lower(tokens, text):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert BytePairVocabulary(ranks).encode(text) == make_reference_encoder(
        ranks
    ).encode_ordinary(text)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("asZ't 1\n\t\r.,!@×é \x85 　\x1c漢ع😀", max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, expected, texts):
    assert WordCache(vocabulary).encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab ", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab \0", max_size=20)),
)
def test_batched_encoding_does_not_merge_across_pre_tokens(tokens, texts):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    expected_ids = list(map(make_reference_encoder(ranks).encode_ordinary, texts))
    assert BytePairVocabulary(ranks)(texts).to_pylist() == expected_ids


def test_cache_overflow_does_not_change_ids(vocabulary, expected, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 50)
    cache = WordCache(vocabulary)
    for text in (random_text(seed, 200) for seed in (1, 2, 1)):
        assert cache.encode(pa.array([text])).to_pylist() == [expected(text)]


def test_long_pre_token_encodes_in_near_linear_time(vocabulary, expected):
    text = "".join(random.Random(2).choices("aaabcen", k=300_000))
    start_time = time.process_time()
    ids = vocabulary.encode(text)
    assert time.process_time() - start_time < 20
    assert ids == expected(text)


def test_4mb_pre_token_encodes_within_memory_limit():
    setup_code = f"""from starwright.llm.byte_bpe import BytePairVocabulary
vocabulary = BytePairVocabulary.from_file({resolve_tokenizer_path(queries.BYTE_VOCABULARY)!r})"""
    assert (
        measure_peak_memory_increase_mb(
            setup_code, "assert vocabulary(['abcenaac' * 500_000]).values"
        )
        < 200
    )


def test_pre_tokenization_matches_tiktoken_for_all_code_points():
    # One prefix per character class merges with any following byte, but only within a pre-token.
    pairs = [bytes([first, byte]) for first in b"a1!\n" for byte in range(256)]
    ranks = SINGLE_BYTES | {pair: rank for rank, pair in enumerate(pairs, 256)}
    split = BytePairVocabulary(ranks)._split
    encoder = make_reference_encoder(ranks)
    for plane in range(17):
        characters = [
            chr(code)
            for code in range(plane << 16, plane + 1 << 16)
            if not 0xD800 <= code < 0xE000
        ]
        for prefix in "a1!\n":
            text = prefix + prefix.join(characters)
            multi_char_pieces = [
                piece.encode() for piece in split(text) if len(piece) > 1
            ]
            merged_ranks = [
                ranks[pair]
                for piece in multi_char_pieces
                for pair in re.findall(b"(?s)[a1!\n][\x80-\xff]", piece)
            ]
            assert merged_ranks == [
                rank
                for rank in encoder.encode_ordinary(text)
                if rank >= 256 and rank % 256 >= 128
            ]


def test_letters_from_newer_unicode_versions_are_treated_as_symbols(
    vocabulary, expected
):
    texts = [
        f"ab{chr(code)}'s 1{chr(code)}2 "
        for code in [*range(0x900), *range(0x10900, 0x11000)]
    ]
    assert WordCache(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(expected, texts)
    )


def test_edge_cases_round_trip_without_truncation(spark, vocabulary, expected):
    rows = [*EDGE_CASE_ROWS, (7, random_text(3, 200_000))]
    encoded_df = encode_texts(make_documents(spark, rows), vocabulary)
    assert collect_rows(encoded_df) == sort_rows(
        (doc_id, expected(text or "")) for doc_id, text in rows
    )
    decoded_rows = collect_rows(decode_ids(encoded_df, vocabulary))
    assert decoded_rows == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    token_id = vocabulary.encode("a")[0]
    encoded_df = make_df(
        spark,
        [(1, None), (2, [-1, token_id, None, 10**6])],
        "doc_id long, ids array<int>",
    )
    assert collect_rows(decode_ids(encoded_df, vocabulary)) == [(1, b""), (2, b"a")]


def test_encoding_replaces_conflicting_columns_and_handles_empty_input(
    spark, vocabulary, expected
):
    df = make_df(spark, [("a b", "old", 1)], "`te.xt` string, IDS string, other int")
    encoded_df = encode_texts(df, vocabulary, "te.xt", keep=df.columns)
    assert encoded_df.columns == ["te.xt", "other", "ids"] and collect_rows(
        encoded_df
    ) == [("a b", 1, expected("a b"))]
    assert encode_texts(make_documents(spark, []), vocabulary).isEmpty()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairVocabulary({b"a": 0})


def test_round_trip_query_digests_match_tiktoken(spark, sample_dir, expected):
    def compute_digests(doc_id, text):
        ids = expected(text)
        joined_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (joined_ids, text)
            ),
        )

    expected_rows = [
        compute_digests(*row)
        for row in fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    ]
    assert collect_rows(queries.byte_pair_round_trip(spark, sample_dir)) == sort_rows(
        expected_rows
    )
