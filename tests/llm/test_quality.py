"""Tests that the line-level CRF matches brute-force enumeration and classifies held-out documents by quality."""

import random
import re
import shutil
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starwright.llm import line_crf, queries
from starwright.llm.line_crf import ChainCrf, negative_log_likelihood
from starwright.llm.line_features import Lines
from starwright.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    measure_peak_memory_increase_mb,
    make_documents,
    split_into_words,
)
from tests.support import make_df, collect_rows, fetch_sql_rows

OFFSETS = np.array([0, 4, 5, 11])


def sentences(seed, lines):
    """Generate synthetic prose with one sentence per line."""
    rng = random.Random(seed)

    def random_word():
        return "".join(rng.choices("aeinrst", k=rng.randint(2, 7)))

    return "\n".join(
        " ".join(random_word() for _ in range(12)).capitalize() + "."
        for _ in range(lines)
    )


def junk(seed, lines):
    """Generate low-quality text by deliberately corrupting synthetic prose."""
    return sentences(seed, lines).upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (junk if n % 3 == 0 else sentences)(n, 1 + n % 40)) for n in range(120)]
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (4, 7),
        (999, 0),
    ]
    labels_df = make_df(spark, labels, "doc_id long, quality int")
    return fit_quality_model(make_documents(spark, rows + EDGE_CASE_ROWS), labels_df)


@pytest.mark.parametrize("chains_alone", [0, 1, 8])
def test_marginals_and_likelihood_match_brute_force(monkeypatch, chains_alone):
    monkeypatch.setattr(line_crf, "_CHAINS_ALONE", chains_alone)
    rng = np.random.default_rng(1)
    emissions = rng.normal(0, 2, 11)
    is_good = rng.random(11) < 0.5
    coupling = 0.8
    marginals, expected_loss = [], 0
    for start, end in zip(OFFSETS, OFFSETS[1:]):
        labellings = np.array(
            [*product((0, 1), repeat=end - start), is_good[start:end]]
        )
        self_transitions = (np.diff(labellings) == 0).sum(axis=1)
        *weights, observed_weight = np.exp(
            labellings @ emissions[start:end] + coupling * self_transitions
        )
        marginals.extend(weights @ labellings[:-1] / sum(weights))
        expected_loss -= np.log(observed_weight / sum(weights))
    model = ChainCrf(np.ones(1), 0.0, coupling)
    assert model.marginals(emissions, OFFSETS) == pytest.approx(marginals)

    loss, emissions_grad, coupling_grad = negative_log_likelihood(
        emissions, OFFSETS, is_good, coupling
    )
    assert loss == pytest.approx(expected_loss) and emissions_grad == pytest.approx(
        np.array(marginals) - is_good
    )
    perturbed_loss = negative_log_likelihood(
        emissions, OFFSETS, is_good, coupling + 1e-6
    )[0]
    assert coupling_grad == pytest.approx((perturbed_loss - loss) / 1e-6, abs=1e-4)


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{sentences(500, 12)}\n\n  \n{junk(501, 12)}"
    (row,) = score_quality(make_documents(spark, [(1, text)]), model).collect()
    lengths = [len(line) for line in text.split("\n") if line.strip()]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=lengths), abs=1e-6
    )
    assert min(row.line_scores[:8]) > 0.5 > max(row.line_scores[-8:])


def test_edge_cases_are_scored_and_blank_text_scores_zero(spark, model):
    rows = [*EDGE_CASE_ROWS, (7, sentences(7, 20_000))]
    docs_df = make_documents(spark, rows).selectExpr("*", "9 AS Score")
    scored_df = score_quality(docs_df, model, keep=["text", "Score"])
    assert scored_df.columns == [
        "text",
        "score",
        "line_scores",
    ] and scored_df.count() == len(rows)
    for text, score, line_scores in collect_rows(scored_df):
        assert len(line_scores) == sum(
            bool(split_into_words(line)) for line in (text or "").split("\n")
        )
        assert 0 <= score <= 1
        assert line_scores or score == 0


def test_score_is_independent_of_other_documents_in_batch(spark, model):
    rows = [(1, junk(1, 2)), (2, "Short and plain."), (3, junk(3, 2))]
    batch_scores = dict(
        collect_rows(
            score_quality(make_documents(spark, rows, 1), model).drop("line_scores")
        )
    )
    assert batch_scores[2] == pytest.approx(
        score_quality(make_documents(spark, rows[1:2]), model).first().score
    )


def test_filter_preserves_all_input_columns(spark, model):
    docs_df = make_documents(
        spark, [(1, sentences(600, 3)), (2, junk(601, 3)), (3, None)]
    )
    filtered_df = filter_by_quality_score(
        docs_df.selectExpr("*", "'mine' AS score", "5 AS row"), model
    )
    assert collect_rows(filtered_df) == [(1, sentences(600, 3), "mine", 5)]


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = fit_quality_model(
        make_documents(spark, []), make_df(spark, [], "doc_id long, quality int")
    )
    assert score_quality(
        make_documents(spark, [(1, "a\nb")]), untrained_model
    ).first().score == pytest.approx(0.5)
    assert score_quality(make_documents(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    labels = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, quality FROM labels"))
    scored = queries.document_quality(spark, sample_dir).collect()
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert len(scored) == 1000 and len(held_out) > 50
    assert np.mean([label == predicted for label, predicted in held_out]) > 0.93


def plain_features(text):
    lines = [
        words for line in (text or "").encode().split(b"\n") if (words := line.split())
    ]
    words, features = sum(lines, []), []
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    is_repeated = iter(
        [trigram_counts[tuple(words[n : n + 3])] > 1 for n in range(len(words))]
    )
    char_classes = [
        rb"[^a-zA-Z0-9.?,;:!\x80-\xff]",
        b"[a-z]",
        b"[A-Z]",
        b"[0-9]",
        b"[.?]",
        b"[,;:]",
        b"!",
        rb"[\x80-\xff]",
    ]
    word_shapes = [
        rb"[a-zA-Z\x80-\xff].{,2}",
        b".{16,}",
        rb"[^a-zA-Z\x80-\xff].*",
        rb".*[^a-zA-Z\x80-\xff]",
        b"[A-Z].*",
    ]
    for line in lines:
        data = b"".join(line)
        ratios = [
            len(re.findall(char_class, data)) / len(data) for char_class in char_classes
        ]
        ratios += [
            np.mean([bool(re.fullmatch(shape, word)) for word in line])
            for shape in word_shapes
        ]
        ratios += [
            np.mean([line.count(word) > 1 for word in line]),
            np.mean([next(is_repeated) for _ in line]),
        ]
        length_features = [
            np.log(len(line)),
            np.log(len(data) / len(line)),
            len(words) ** -0.5,
        ]
        features.append(
            [
                *(x**power for x in ratios for power in (1, 0.5)),
                *length_features,
                data[-1] in b".?",
                data[:1].isupper(),
            ]
        )
    last = len(features) - 1
    return [
        [
            *features[n],
            *features[max(n - 1, 0)],
            *features[min(n + 1, last)],
            n > 0,
            n < last,
        ]
        for n in range(len(features))
    ]


def test_line_features_match_reference():
    texts = [
        *(text for _, text in EDGE_CASE_ROWS),
        f"{sentences(1, 3)}\n \n{junk(2, 2)}\na b a b\na b! 12,",
        "x",
    ]
    lines = Lines.of(pa.array(texts))
    expected = np.array(sum(map(plain_features, texts), []))
    assert lines.features(np.arange(len(expected))) == pytest.approx(expected, abs=1e-6)
    weights = np.random.default_rng(1).normal(size=expected.shape[1])
    assert lines.weighted_sums(weights) == pytest.approx(expected @ weights)


def test_scoring_500k_lines_stays_within_memory_limit():
    setup_code = (
        "import numpy, pyarrow; from starwright.llm.quality import ChainCrf, Lines"
    )
    scoring_code = """
lines, model = Lines.of(pyarrow.array(["a\\n" * 500_000])), ChainCrf(numpy.ones(107), 0.0, 1.0)
assert len(model.marginals(lines.weighted_sums(model.weights), lines.offsets)) == 500_000"""
    assert measure_peak_memory_increase_mb(setup_code, scoring_code) < 200


def test_training_chains_are_sampled_from_entire_document(spark):
    rows = [
        (n, f"{sentences(0, 16)}\n{(sentences if n % 2 else junk)(n, 160)}")
        for n in range(40)
    ]
    labels_df = make_df(
        spark, [(n, n % 2) for n in range(40)], "doc_id long, quality int"
    )
    fitted_model = fit_quality_model(
        make_documents(spark, rows), labels_df, sample_chains=40
    )
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in score_quality(make_documents(spark, rows), fitted_model).collect()
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read_corpus_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline, retrained = (
        queries.train_quality_model(spark, data_dir)
        for data_dir in (small_dir, str(tmp_path))
    )
    assert (baseline.weights == retrained.weights).all() and (
        baseline.bias,
        baseline.coupling,
    ) == (retrained.bias, retrained.coupling)
