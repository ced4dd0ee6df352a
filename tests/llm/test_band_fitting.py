"""Test on synthetic text that fitted bands match exact Tukey fences and are robust to outliers."""

import math
from collections import defaultdict

import numpy as np
import pytest
import zstandard

from starwright.llm.band_fitting import MIN_SPREAD, RATIO_BINS, fit_bands
from starwright.llm.compression_bands import CompressionBands, apply_quality_rules
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, random_words
from tests.llm.test_compression_bands import random_base64, make_repetitive_text
from tests.support import collect_rows


def reference_bands(texts, min_count):
    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress
    ratios = defaultdict(list)
    for data in {text.encode() for text in texts if text}:
        chunks = [data[start : start + 1024] for start in range(0, len(data), 1024)]
        for sample in chunks + [data] * (len(chunks) > 1):
            ratio_bin = round((len(compress(sample)) - 9) / len(sample) * RATIO_BINS)
            ratios[2 ** round(math.log2(len(sample)))].append(
                min(ratio_bin / RATIO_BINS, 1)
            )
    for size in sorted(size for size in ratios if len(ratios[size]) >= min_count):
        q1, q3 = np.quantile(ratios[size], [0.25, 0.75], method="inverted_cdf")
        margin = 3 * max(q3 - q1, MIN_SPREAD)
        yield size, max(q1 - margin, 0), q3 + margin


def test_fitted_bands_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, random_text(0, 100_000)),
        *((n, random_text(n, 7 * n)) for n in range(200)),
    ]
    df = make_documents(spark, rows).selectExpr("*", "1 AS fingerprint", "2 AS Cells")
    expected = list(reference_bands([text for _, text in rows], 5))
    fitted = fit_bands(df, least_count=5).bands
    assert np.array(fitted[: len(expected)]) == pytest.approx(np.array(expected))
    assert fitted[len(expected) :] == CompressionBands().bands[-2:]
    assert (
        fit_bands(make_documents(spark, []))
        == fit_bands(make_documents(spark, [(1, None)]))
        == CompressionBands()
    )


def test_fitted_bands_are_stricter_than_defaults_despite_duplicated_outliers(spark):
    clean_rows = [(0, random_text(n, 60 + 3 * n)) for n in range(400)]
    low_diversity_rows = [
        (1, " ".join(random_words(n, 300, vocabulary=25))) for n in range(10)
    ]
    outlier_rows = [(2, random_base64(3000 + n)) for n in range(20)] + [
        (2, make_repetitive_text(100))
    ] * 1000
    df = make_documents(spark, clean_rows + low_diversity_rows + outlier_rows)

    def count_kept_by_id(bands):
        return collect_rows(
            apply_quality_rules(df, bands).filter("kept").groupBy("doc_id").count()
        )

    assert count_kept_by_id(CompressionBands()) == [(0, 400), (1, 10)]
    assert count_kept_by_id(fit_bands(df)) == [(0, 400)]
