"""Corpus jobs that run the operators on the tables in a data directory with production settings.

Each job is a function of ``(spark, data_dir)``. Large outputs are returned as digests so that results
can be compared across runs or against another implementation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import (
    byte_bpe,
    cross_polytope,
    jaccard_join,
    maxscore,
    packing,
    quality,
    sharding,
)
from starwright.llm.chat import (
    TURNS_PER_SEGMENT,
    format_conversations,
    extract_loss_text,
    parse_turns,
    make_text_parts,
)
from starwright.llm.compression_bands import apply_quality_rules
from starwright.llm.hard_negatives import mine_hard_negatives
from starwright.llm.integer_vectors import quantize
from starwright.llm.line_crf import ChainCrf
from starwright.llm.product_codes import compress_vectors
from starwright.llm.substring_dedup import remove_repeated_spans
from starwright.llm.token_ledger import TokenLedger
from starwright.llm.tokenizing import (
    JsonTokenizer,
    WordCache,
    count_tokens,
    resolve_tokenizer_path,
)
from starwright.operators.lookup import lookup
from starwright.sources.scratch import create_scratch_dir
from starwright.sources.tables import materialize, read_table

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_TOKENIZER = "word_bpe_49k"
BYTE_TOKENIZER = "utf8_bytes"
BYTES_PER_TOKEN = 4
END_OF_DOCUMENT = 1
NUM_SHARDS = 24
NUM_NEIGHBOURS = 10
QUERY_STRIDE = 100
WEIGHT_SCALE = 1024
COARSE_SCALE = 256
NUM_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return read_table(spark, data_dir, f"{name}.parquet")


def load_word_encoder(tokenizer_dir: str | None = None) -> WordCache:
    """Load the tokenizer used to encode training sequences."""
    return WordCache(
        JsonTokenizer(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    )


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout split, which is excluded from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line-level quality model on the labelled documents outside the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_quality_model(read_corpus_table(spark, data_dir), labels)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and decoded text."""
    vocabulary = byte_bpe.BytePairVocabulary.from_file(
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return byte_bpe.encode_texts(
        read_corpus_table(spark, data_dir), vocabulary, decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, co-locating duplicate texts."""
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    documents = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", checksum.alias("text_crc32")
    )
    return sharding.shard_documents(
        documents, NUM_SHARDS, keep=["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "cut_links",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans from each document; return word counts and a digest of what remains."""
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def top_scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 inner products for every 100th embedding, using integer-quantized weights."""
    weights = quantize(F.col("embedding"), WEIGHT_SCALE)
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", weights.alias("weights")
    )
    return maxscore.find_top_inner_products(
        _select_query_vectors(vectors), vectors, NUM_NEIGHBOURS
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    return quality.score_quality(
        read_corpus_table(spark, data_dir), train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    ledger_root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Record all documents' token counts in a ledger and return totals by source, language and tokenizer."""
    ledger = TokenLedger(spark, ledger_root or create_scratch_dir(spark))
    upsert_token_counts(
        ledger,
        "documents",
        read_corpus_table(spark, data_dir),
        load_word_encoder(tokenizer_dir),
    )
    return ledger.totals()


def upsert_token_counts(
    ledger: TokenLedger, batch_prefix: str, documents: DataFrame, encoder: WordCache
) -> None:
    """Upsert estimated counts for new or changed documents, then update them after tokenization.

    Both batch names are derived from ``batch_prefix``, which makes reruns idempotent.
    """
    ledger.commit(f"{batch_prefix} estimated", estimate_token_counts(documents))
    token_counts = count_tokens(documents, encoder, keep=["doc_id", "source", "lang"])
    ledger.commit(
        f"{batch_prefix} tokenized",
        token_counts.withColumn("tokenizer", F.lit(WORD_TOKENIZER)),
    )


def estimate_token_counts(documents: DataFrame) -> DataFrame:
    """Return ledger rows with each document's byte count and the token count estimated from it."""
    num_bytes = F.octet_length("text").cast("long")
    counts = {
        BYTE_TOKENIZER: num_bytes,
        WORD_TOKENIZER: F.ceil(num_bytes / BYTES_PER_TOKEN),
    }
    return documents.withColumns(counts).unpivot(
        ["doc_id", "source", "lang"], [*counts], "tokenizer", "n_tokens"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir)
    return packing.pack_documents(
        documents, load_word_encoder(tokenizer_dir), END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation and return digests of the turns and loss text parsed back from it."""
    return compute_chat_digests(read_corpus_table(spark, data_dir, "conversations"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, parse the output, and hash each conversation's turns and loss text.

    Hashing needs the whole conversation in one row. Conversations that fit in one segment run every step
    in a single task, so their text is shuffled once. Longer ones are formatted in parallel, then aggregated.
    """
    long_conversations = materialize(
        turns.groupBy("conv_id").count().filter(F.col("count") > TURNS_PER_SEGMENT)
    )
    short_turns, long_turns = (
        lookup(
            turns.select("conv_id", "turn", "role", "text"),
            long_conversations,
            "conv_id",
            how,
            match_nulls=True,
        )
        for how in ("left_anti", "left_semi")
    )
    digests = _format_and_digest(short_turns.repartition("conv_id"))
    return (
        digests.union(_format_and_digest(long_turns))
        if long_conversations.row_count
        else digests
    )


def _format_and_digest(turns: DataFrame) -> DataFrame:
    segments = format_conversations(
        turns.withColumn("parts", make_text_parts(F.col("text")))
    )
    parsed_segments = segments.select(
        "conv_id",
        "segment",
        "section",
        parse_turns(F.col("text")).alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").alias("chars"),
    )
    conversations = parsed_segments.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct("segment", "section", "turns", "loss"))
        ).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    all_turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.loss", "")
    lines = F.transform(
        all_turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size(all_turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every 100th embedding, with their exact distances."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return cross_polytope.find_nearest_neighbours(
        _select_query_vectors(vectors), vectors, NUM_NEIGHBOURS
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 75%.
    """
    groups = jaccard_join.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each embedding to 16 bytes; return its error, its label's total error and a codebook digest."""
    compressed = compress_vectors(
        load_coarse_vectors(spark, data_dir), keep=["vec_id", "label"]
    )
    label_errors = materialize(
        compressed.codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    serialized_codebooks = ",".join(
        map(str, compressed.codebooks.entries.ravel().tolist())
    )
    return lookup(compressed.codes, label_errors, "label", match_nulls=True).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine 10 hard negatives for each of the top 5 positives of every 100th embedding."""
    return build_training_triples(load_coarse_vectors(spark, data_dir))


def build_training_triples(vectors: DataFrame) -> DataFrame:
    """Compute :func:`training_triples` for any DataFrame with the schema of :func:`load_coarse_vectors`."""
    return mine_hard_negatives(_select_query_vectors(vectors), vectors)


def load_coarse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each embedding's ``vec_id``, ``label`` and ``weights``, quantized in steps of 1/256."""
    weights = quantize(F.col("embedding"), COARSE_SCALE).alias("weights")
    return read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", weights
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the quality rules."""
    return apply_quality_rules(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "ratio",
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
