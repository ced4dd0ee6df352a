"""Score document quality with a conditional random field that labels each line as good or bad.

A document's score is the length-weighted mean of its lines' probabilities of being good. Features come
from the text only. Training labels are per document, and each line inherits its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns
from starwright.llm.line_crf import ChainCrf
from starwright.llm.line_features import Lines
from starwright.llm.tasks import (
    Batches,
    chunks,
    list_array,
    list_view,
    map_batches,
    map_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
)
from starwright.llm.words import combine_hashes

SAMPLE_DOCUMENTS = 8_000
SAMPLE_CHAINS = 10_000
CHAIN_LINES = 16
MIN_QUALITY_SCORE = 0.3

_REGULARIZATION = 3e-4
_MAX_ITERATIONS = 80


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chains: int = SAMPLE_CHAINS,
) -> ChainCrf:
    """Fit the model on a bounded sample of the documents labelled 1 (good) or 0 (bad) in ``labels``.

    The ``sample_documents`` labelled ids with the smallest hashes are broadcast. Their texts are featurized
    on the executors and split into chains of up to 16 lines. Of all those chains, ``sample_chains`` are
    sampled uniformly and collected to the driver (at most 70 MB with the defaults). Null ids, other label
    values and ids with conflicting labels are ignored. With no training examples, every non-blank text
    scores 0.5.
    """
    labels_df = labels.select(
        column(id_column).alias("id"), column(label).cast("int").alias("label")
    )
    sample_df = (
        labels_df.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
        .orderBy(F.xxhash64("id"))
        .limit(sample_documents)
    )
    texts_df = documents.select(
        column(id_column).alias("id"), column(text).alias("text")
    )
    examples_df = texts_df.join(F.broadcast(sample_df), "id").select(
        F.xxhash64("id", "text"), "label", "text"
    )
    sample_fn = partial(_sample_training_chains, sample_chains)
    chains_df = map_batches(
        examples_df, sample_fn, "draw long, label int, features array<float>"
    )
    sampled_chains = chains_df.orderBy("draw").limit(sample_chains).toArrow()

    values, offsets = list_view(sampled_chains["features"].combine_chunks())
    num_features = Lines.of(pa.array(["word"])).features(np.arange(1)).shape[1]
    offsets //= num_features
    is_good = (
        sampled_chains["label"].to_numpy()[offsets_to_parent_indices(offsets)] == 1
    )
    return ChainCrf.fit(
        values.reshape(-1, num_features),
        offsets,
        is_good,
        _REGULARIZATION,
        _MAX_ITERATIONS,
    )


def score_quality(
    documents: DataFrame,
    model: ChainCrf,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, a ``score`` between 0 and 1, and its ``line_scores``.

    Every non-blank line gets a score. A null or blank text has no line scores and scores 0. Duplicate rows
    are preserved, an empty input returns no rows, and output columns replace ``keep`` columns of the same
    name. Long texts are scored in full, using about 300 bytes of memory per line and 100 per word.
    """

    def score_texts(texts: pa.Array) -> Sequence:
        lines = Lines.of(texts)
        marginals = model.marginals(lines.weighted_sums(model.weights), lines.offsets)
        text_indices = offsets_to_parent_indices(lines.offsets)
        good_bytes, total_bytes = (
            np.bincount(text_indices, lines.lengths * x, len(texts))
            for x in (marginals, 1.0)
        )
        scores = np.minimum(good_bytes / np.maximum(total_bytes, 1), 1.0)
        return scores, list_array(marginals.astype(np.float32), lines.offsets)

    return map_column(
        documents, text, score_texts, "score double, line_scores array<float>", keep
    )


def filter_by_quality_score(
    documents: DataFrame,
    model: ChainCrf,
    min_score: float = MIN_QUALITY_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all input columns regardless of name."""
    nested_df = documents.select(
        F.struct(*columns(documents.columns)).alias("row"), column(text).alias("text")
    )
    return (
        score_quality(nested_df, model, keep=["row"])
        .filter(F.col("score") >= min_score)
        .select("row.*")
    )


def _sample_training_chains(most: int, batches: Batches) -> Iterator[Sequence]:
    """Yield the hash-based sort key, label and features of each sampled chain.

    Only the ``most`` chains with the lowest keys in each chunk are featurized, since no others can be in
    the final sample.
    """
    for chunk in chunks(batches):
        doc_hashes, labels, texts = chunk.columns
        lines = Lines.of(texts)
        chain_offsets = lengths_to_offsets(-(-np.diff(lines.offsets) // CHAIN_LINES))
        doc_indices = offsets_to_parent_indices(chain_offsets)
        chain_indices = np.arange(len(doc_indices)) - chain_offsets[doc_indices]
        bounds = np.append(
            lines.offsets[doc_indices] + chain_indices * CHAIN_LINES, lines.offsets[-1]
        )
        sort_keys = combine_hashes(
            doc_hashes.to_numpy().view(np.uint64)[doc_indices],
            chain_indices.astype(np.uint64),
        ).view(np.int64)
        sampled = np.argsort(sort_keys)[:most]
        features = lines.features(ranges(bounds[sampled], bounds[sampled + 1]))
        offsets = lengths_to_offsets(np.diff(bounds)[sampled]) * features.shape[1]
        yield sort_keys[sampled], labels.take(doc_indices[sampled]), list_array(
            features.ravel(), offsets
        )
