"""From raw documents to packed training sequences: filter, deduplicate twice, and pack.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet and read
back as the next stage's ``docs``; all but the last preserve their input columns, including any extra
ones. Texts are never truncated, and empty input produces empty output. ``sf_dir`` contains the
``documents`` and ``labels`` tables.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import columns
from starwright.llm.jaccard_join import drop_near_duplicates
from starwright.llm.packing import pack_documents
from starwright.llm.quality import filter_by_quality_score
from starwright.llm.queries import (
    END_OF_DOCUMENT,
    train_quality_model,
    read_corpus_table,
    load_word_encoder,
)
from starwright.llm.substring_dedup import remove_repeated_spans
from starwright.llm.tasks import store
from starwright.session import get_cluster_session
from starwright.sources.tables import write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality model, including null and blank ones."""
    return filter_by_quality_score(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest id per group.

    Null and blank texts never match as duplicates and are all kept, unless their id is duplicated too.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of 35 words or more, and drop documents that are left with no words.

    ``n_chars`` is updated to match. Documents without repeats, including null and blank ones, are unchanged.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    nested_df = docs.select(
        "doc_id", "text", F.struct(*columns(passthrough_cols)).alias("row")
    )
    is_modified = F.col("n_removed") > 0
    deduped_df = remove_repeated_spans(nested_df, keep=["row"]).filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    output_cols = {name: F.col("row")[name] for name in passthrough_cols} | {
        "text": F.col("text")
    }
    if "n_chars" in output_cols:
        output_cols["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            output_cols["n_chars"]
        )
    return deduped_df.select(*(output_cols[name].alias(name) for name in docs.columns))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each segment's token ids and position in its sequence.

    A null or empty text yields only the end-of-document token. Columns other than the id and text are dropped.
    """
    return pack_documents(docs, load_word_encoder(), END_OF_DOCUMENT)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, releasing each stage's output once the next is materialized."""
    docs = read_corpus_table(spark, sf_dir)
    current = None
    for _, stage in STAGES:
        previous = current
        current = store(spark, partial(stage, spark, docs, sf_dir))
        if previous is not None:
            previous.free()
        docs = current.df
    return docs


def main() -> None:
    """Run the pipeline on the tables given on the command line and write the ``pieces`` table."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder in which to store the packed pieces")
    arguments = parser.parse_args()
    write_table(
        run(get_cluster_session(), arguments.tables), arguments.output, "pieces"
    )


if __name__ == "__main__":
    main()
