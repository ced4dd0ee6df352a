"""Tests that product quantization matches reference Lloyd's k-means and shuffles only reassigned subvectors."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import product_codes, queries, queries_sql
from starwright.llm.product_codes import (
    Codebooks,
    compress_vectors,
    decode_vectors,
    encode_vectors,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_rows,
    fetch_sql_rows,
    collect_stage_metrics,
)


def reference_lloyd(vectors, num_subspaces, num_centroids, rounds, dtype=object):
    """Return codes, errors, codebooks and per-round reassignment counts. ``vectors`` must be sorted by ID."""
    width = max(-(-max(map(len, vectors)) // num_subspaces), 1)
    subvectors = np.array(
        [[*v, *[0] * (num_subspaces * width - len(v))] for v in vectors], dtype
    ).reshape(-1, num_subspaces, width)
    codebooks, codes, reassigned_counts = (
        subvectors[:num_centroids].swapaxes(0, 1).copy(),
        -1,
        [],
    )
    for iteration in range(rounds + 1):
        distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        reassigned_counts.append((distances.argmin(axis=2) != codes).sum())
        codes = distances.argmin(axis=2)
        for subspace, cluster in np.ndindex(codebooks.shape[:2]):
            members = subvectors[codes[:, subspace] == cluster, subspace]
            if iteration < rounds and len(members):
                codebooks[subspace, cluster] = members.sum(axis=0) // len(members)
    return (
        [bytes(code) for code in codes.tolist()],
        distances.min(axis=2).sum(axis=1).tolist(),
        codebooks,
        reassigned_counts,
    )


def make_vectors_df(spark, rows):
    return make_df(spark, rows, "vec_id long, weights array<long>")


@pytest.mark.parametrize(("rounds", "entries"), [(0, 5), (4, 5), (1, 256)])
def test_edge_cases_match_reference(spark, rounds, entries):
    rng = np.random.default_rng(rounds)
    rows = [
        (n, rng.integers(-3, 4, n % 8).tolist() if n % 3 else [1, 1, 1, 1])
        for n in range(-4, 120)
    ]
    large_vector = [2**62 + 1, -(2**62), 2**30 + 1]
    rows = [
        (-9, large_vector),
        (-8, [large_vector[0] + 3, *large_vector[1:]]),
        *rows,
        rows[-1],
        (200, large_vector),
        (None, [10**9, -5]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows[::-1], (-20, None), (-21, [1, None])]
    ).selectExpr("*", "7 AS code", "8 AS tag")
    compressed = compress_vectors(
        vectors_df.repartition(3), 3, entries, rounds, keep=["vec_id", "Code", "tag"]
    )
    codes, errors, codebooks, reassigned_counts = reference_lloyd(
        [vector for _, vector in rows], 3, entries, rounds
    )
    assert compressed.codebooks.entries.tolist() == codebooks.tolist()
    assert Counter(collect_rows(compressed.codes)) == Counter(
        (n, 8, *rest) for (n, _), *rest in zip(rows, codes, errors)
    )
    assert compressed.moved_parts == reassigned_counts[: max(rounds, 1)]


def test_only_reassigned_subvectors_are_shuffled(spark, monkeypatch):
    rng = np.random.default_rng(1)
    shuffle_bytes = []
    original_settle = product_codes._SubvectorStore._settle
    centroids = rng.integers(-(2**30), 2**30, (4, 16))
    vectors = centroids[np.arange(40_000) % 4] + rng.integers(
        -(2**20), 2**20, (40_000, 16)
    )
    vectors[-2000:] = (centroids[0] + centroids[1]) // 2 + rng.integers(
        -(2**24), 2**24, (2000, 16)
    )

    def spy_settle(store, *args):
        shuffle_bytes.append(
            collect_stage_metrics(
                spark, lambda: original_settle(store, *args)
            ).shuffled_bytes
        )
        group_sizes_df = store._by_owner().selectExpr(
            "aggregate(members, 0, (n, m) -> n + length(m)) AS bytes"
        )
        assert collect_stage_metrics(spark, group_sizes_df.collect).shuffled_bytes == 0
        assert (
            max(group_sizes_df.collect()).bytes
            <= product_codes.ROWS_PER_SALT * store._member.itemsize
        )

    monkeypatch.setattr(product_codes._SubvectorStore, "_settle", spy_settle)
    compressed = compress_vectors(
        make_vectors_df(spark, list(enumerate(vectors.tolist()))).coalesce(1), 2, 4
    )
    codes, errors, _, reassigned_counts = reference_lloyd(vectors.tolist(), 2, 4, 2)
    assert sorted(collect_rows(compressed.codes)) == list(
        zip(range(40_000), codes, errors)
    )
    assert (
        0 < reassigned_counts[1] < reassigned_counts[0] / 20
        and 0 < shuffle_bytes[1] < shuffle_bytes[0] / 20
    )


def test_decoding_matches_reported_error_and_encoding_reproduces_codes(spark):
    vectors = np.random.default_rng(2).integers(-200, 200, (60, 8))
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    compressed = compress_vectors(vectors_df, 4, 6, 1)
    decoded = np.array(
        [
            weights
            for _, weights in sorted(
                collect_rows(decode_vectors(compressed.codes, compressed.codebooks))
            )
        ]
    )
    assert ((decoded - vectors) ** 2).sum(axis=1).tolist() == [
        row[2] for row in sorted(collect_rows(compressed.codes))
    ]
    assert collect_rows(
        encode_vectors(vectors_df, compressed.codebooks)
    ) == collect_rows(compressed.codes.drop("error"))


def test_training_resumes_from_saved_codebooks_and_stops_on_convergence(
    spark, tmp_path
):
    vectors = [[0, 5], [1, 6], [2, -90], [100, 7], [103, -95], [-4, 8]]
    path = str(tmp_path / "books.json")
    Codebooks(reference_lloyd(vectors, 2, 2, 1, int)[2]).save(spark, path)
    saved = Codebooks.load(spark, path)
    compressed = compress_vectors(
        make_vectors_df(spark, list(enumerate(vectors))), rounds=49, start=saved
    )
    codes, errors, codebooks, _ = reference_lloyd(vectors, 2, 2, 50)
    assert (
        compressed.codebooks.entries.tolist()
        == codebooks.tolist()
        != saved.entries.tolist()
    )
    assert collect_rows(compressed.codes) == list(zip(range(6), codes, errors))
    assert len(compressed.moved_parts) == 2
    with pytest.raises(ValueError, match="longer than the 2 components"):
        saved.cut(pa.array([[1, 2, 3]]))


def test_empty_input_returns_no_codes_and_error_overflow_raises(spark):
    compressed = compress_vectors(make_vectors_df(spark, []))
    assert compressed.codes.isEmpty() and compressed.codebooks.entries.size == 0
    with pytest.raises(Exception, match="OverflowError"):
        compress_vectors(make_vectors_df(spark, [(1, [0]), (2, [2**40])]), 1, 1, 0)


def test_vector_codes_query_matches_reference_and_sql(spark, sample_dir):
    weights_expr = "[floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding]"
    ids, labels, vectors = zip(
        *fetch_sql_rows(
            sample_dir,
            f"SELECT vec_id, label, {weights_expr} FROM embeddings ORDER BY 1",
        )
    )
    codes, errors, codebooks, _ = reference_lloyd(vectors, 16, 64, 2, int)
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    expected = [
        (n, code.hex(), error, error_by_label[label], digest)
        for n, code, error, label in zip(ids, codes, errors, labels)
    ]
    actual_df = queries.vector_codes(spark, sample_dir)
    assert sorted(collect_rows(actual_df)) == expected
    assert_matches_sql(actual_df, sample_dir, queries_sql.VECTOR_CODES)
