"""Queries that run the corpus operators with production settings on a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.llm import bpe
from chatmart.llm.chat import format_chats
from chatmart.llm.decontamination import mark_contaminated
from chatmart.llm.documents import read_table
from chatmart.llm.near_dedup import find_near_duplicates
from chatmart.llm.passage_dedup import remove_repeated_passages
from chatmart.llm.quality_classifier import classify_quality
from chatmart.llm.quality_rules import apply_quality_rules, select_trusted_documents
from chatmart.llm.sharding import shard_documents
from chatmart.llm.signatures import SimilarityRules
from chatmart.llm.token_counts import count_tokens
from chatmart.llm.vocabularies import tokenizer_path
from chatmart.scratch import create_scratch_dir

ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.expr("crc32(CAST(doc_id AS STRING)) % 5 <=> 0").alias("held_out")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        _read_texts(spark, folder), tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    )
    return tokenized.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def balanced_shards(
    spark: SparkSession, folder: str, shards: int = 8, balance: str = "rows"
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards and co-locating identical texts that fit."""
    return shard_documents(_read_texts(spark, folder), shards, balance).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(balance).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and report the removed spans."""
    return remove_repeated_passages(_read_texts(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document holds a benchmark item, as it is or with other numbers, names or units."""
    return mark_contaminated(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).drop("text")


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    cache_folder: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens. Without a `cache_folder` the cache lasts for this run only."""
    counts = count_tokens(
        _read_texts(spark, folder),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
        cache_folder or create_scratch_dir(spark, "token-counts"),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth of the ids from training."""
    training_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return classify_quality(_read_texts(spark, folder), training_labels).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and quality filter result. Positive labels define the trusted set."""
    docs = _read_texts(spark, folder)
    return apply_quality_rules(
        docs, select_trusted_documents(docs, read_table(spark, folder, "labels"))
    ).drop("text")


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping snapshots of longer conversations."""
    return format_chats(read_table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        _read_texts(spark, folder), SimilarityRules(shingle_words=4)
    )
