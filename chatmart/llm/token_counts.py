"""Count tokens using a cache keyed by content digest, so the same content is never tokenized twice.

The cache is an append-only Parquet table of `digest` and `n_tokens`, partitioned by tokenizer
version. Each call scans it once, applying a Bloom filter of the input digests so that a small
batch does not shuffle a large cache.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chatmart import files
from chatmart.llm.documents import BATCH_BYTES, annotate_texts, sanitized_text
from chatmart.llm.memo import Memo
from chatmart.llm.sieve import build_sieve, bloom_semi_join
from chatmart.llm.vocabularies import broadcast_file
from chatmart.llm.words import Texts, blocks, segment_sums
from chatmart.operators.joins import lookup_join
from chatmart.scratch import stage

CACHE_SCHEMA = "digest binary, n_tokens long"

# Part of the tokenizer version: increment it whenever content normalisation changes.
_CACHE_FORMAT = 1

# Pre-tokenizers that discard whitespace, and normalizers that treat each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_LIBRARY_CALL_BYTES = 1 << 15


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_folder: str) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `cached` for each row, and append new counts to the cache.

    Uses `sentencepiece` for a `.model` file and `tokenizers` otherwise, without adding special tokens,
    padding or truncating. `cached` is true if the count was in the cache before this call.
    Null text is treated as empty. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input appends nothing. Duplicate cache entries do not affect the result.
    """
    spark = docs.sparkSession
    counter = _load_counter(spark, tokenizer_file)
    partition_path = files.join(cache_folder, f"tokenizer={counter.version()}")
    files.make_folder(spark, partition_path)

    texts = docs.select("doc_id", sanitized_text()).withColumn(
        "key", F.xxhash64("text")
    )
    hashed_df = annotate_texts(
        texts, lambda block: {"digest": counter.digests(block)}, "digest binary"
    )
    rows = stage(
        hashed_df.selectExpr(
            "doc_id", "CAST(octet_length(text) AS LONG) AS n_bytes", "key", "digest"
        )
    )
    cache_df = bloom_semi_join(
        spark.read.schema(CACHE_SCHEMA).parquet(partition_path),
        rows,
        F.xxhash64("digest"),
    )
    digests_df = stage(
        rows.groupBy("digest")
        .agg(F.expr("min(key) AS key"), F.expr("count(*) AS copies"))
        .join(
            cache_df.groupBy("digest").agg(F.expr("min(n_tokens) AS n_tokens")),
            "digest",
            "left",
        )
    )
    counts = digests_df.filter("n_tokens IS NOT NULL").selectExpr(
        "digest", "n_tokens", "true AS cached"
    )
    misses = digests_df.filter("n_tokens IS NULL").drop("n_tokens")
    if not misses.isEmpty():
        new_counts = stage(
            _select_texts_to_encode(texts, rows, misses, counter).mapInArrow(
                counter.count, CACHE_SCHEMA
            )
        )
        new_counts.write.parquet(partition_path, mode="append")
        counts = counts.unionByName(new_counts.withColumn("cached", F.lit(False)))
    return lookup_join(rows, counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _select_texts_to_encode(
    texts: DataFrame, rows: DataFrame, misses: DataFrame, counter: _TokenCounter
) -> DataFrame:
    """Select one text per cache miss. Misses without duplicates are encoded in their partition, without a shuffle.

    The first Bloom filter selects the misses. The second holds the false positives of the first and
    the misses with duplicates; only texts that pass both are joined and deduplicated.
    """
    maybe_miss = build_sieve(misses, F.col("key")).passes(F.col("key"))
    recheck_keys = stage(
        rows.filter(maybe_miss)
        .join(misses.filter("copies = 1"), "digest", "left_anti")
        .select("key")
    )
    recheck = build_sieve(recheck_keys, F.col("key")).passes(F.col("key"))
    candidates = texts.filter(maybe_miss & recheck)
    confirmed_misses = (
        annotate_texts(
            candidates,
            lambda block: {"digest": counter.digests(block)},
            "digest binary",
        )
        .select("digest", "text")
        .dropDuplicates(["digest"])
        .join(misses, "digest", "inner")
    )
    return (
        texts.filter(maybe_miss & ~recheck)
        .select("text")
        .union(confirmed_misses.select("text"))
    )


def _load_counter(spark: SparkSession, path: str) -> _TokenCounter:
    definition = broadcast_file(spark, path)
    if path.endswith(".model"):
        return _TokenCounter(definition, "sentencepiece", by_words=False)
    return _TokenCounter(
        definition,
        "tokenizers",
        by_words=_is_whitespace_insensitive(json.loads(definition.value)),
    )


def _is_whitespace_insensitive(config: dict) -> bool:
    """Check whether tokenizing word by word is guaranteed to give the full text's tokens, regardless of whitespace."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        all(step in _WORD_NORMALIZERS for step in normalizers)
        and (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
        in _WORD_SPLITTERS
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


@dataclass(frozen=True)
class _TokenCounter:
    """An executor-side tokenizer wrapper. If `by_words` is set, whitespace is normalised before hashing."""

    definition: Broadcast
    library: str
    by_words: bool

    def version(self) -> str:
        """Return a digest of the cache format, library version and tokenizer definition."""
        version_prefix = f"{_CACHE_FORMAT} {self.library} {version(self.library)} "
        return hashlib.sha256(
            version_prefix.encode() + self.definition.value
        ).hexdigest()

    def digests(self, texts: Texts) -> list[bytes]:
        contents = (
            (b" ".join(text.split()) for text in texts) if self.by_words else texts
        )
        return [hashlib.sha256(content).digest() for content in contents]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the tokens in a partition's texts and yield batches of cache entries."""
        count_block = self._block_counter()
        for batch in batches:
            for block in blocks(
                batch["text"], BATCH_BYTES if self.by_words else _LIBRARY_CALL_BYTES
            ):
                texts = batch["text"][block]
                yield pa.record_batch(
                    {
                        "digest": self.digests(Texts.of(texts)),
                        "n_tokens": count_block(texts),
                    }
                )

    def _block_counter(self) -> Callable[[pa.Array], list[int] | np.ndarray]:
        if self.library == "sentencepiece":
            model = SentencePieceProcessor(model_proto=self.definition.value)
            return lambda texts: [len(model.encode(text)) for text in texts.to_pylist()]
        tokenizer = Tokenizer.from_buffer(self.definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.by_words:
            return partial(_count_by_words, Memo(partial(_count_words, tokenizer)))
        return lambda texts: [
            len(tokenizer.encode(t, add_special_tokens=False))
            for t in texts.to_pylist()
        ]


def _count_by_words(memo: Memo, texts: pa.Array) -> np.ndarray:
    """Sum the memoised per-word token counts for each text, so that a task encodes each word only once."""
    words = pc.ascii_split_whitespace(texts)
    memo_indices = memo.locate(words.values)
    return segment_sums(memo.results.to_numpy()[memo_indices], words.offsets.to_numpy())


def _count_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    counts = np.zeros(len(words), np.int32)
    for block in blocks(words, _LIBRARY_CALL_BYTES):
        word_list = words[block].to_pylist()
        word_ids = tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        ).word_ids
        counts[block] = np.bincount(
            np.array(word_ids, np.int64), minlength=len(word_list)
        )
    return pa.array(counts)
