"""Quality rules: fixed limits on length and repetition, then a likelihood ratio of hashed n-grams.

Words, punctuation runs and their bigrams are hashed into buckets. One multinomial over the buckets
models trusted documents and another models the raw corpus. A document's score is the mean
log-likelihood ratio over its n-grams, as in Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023), but documents are filtered by a fixed threshold instead of resampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.llm.documents import (
    Columns,
    annotate_texts,
    limit_arrow_batch_size,
    doc_id,
    sanitized_text,
)
from chatmart.llm.sieve import exact_semi_join
from chatmart.llm.statistics import BASE_COUNTS_SCHEMA, compute_base_counts
from chatmart.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    Texts,
    blocks,
    find_full_windows,
    window_hashes,
)
from chatmart.session import run_concurrently


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings.

    `threshold` is in nats per n-gram: typical text scores near 0 and low-quality text far below.
    `smoothing` is added to each bucket of the trusted counts, and proportionally to the raw counts,
    so that sparse buckets have little effect on the score.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    threshold: float = -0.5
    order: int = 2
    buckets: int = 1 << 16
    smoothing: float = 1.0


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for documents that have at least one label with `quality` 1."""
    return exact_semi_join(
        docs.select(doc_id(), "text"),
        labels.filter("quality = 1").select(doc_id()),
        "doc_id",
    )


def apply_quality_rules(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `statistics.BASE_COUNTS_SCHEMA` columns, `base_failed`, `kept` and the score `log_ratio`.

    Both models count every n-gram in their input texts. A null or empty text has no words, scores 0
    and fails the base rules. If `trusted` has no words, every score is 0 and only the base rules reject.
    The threshold is inclusive. Ids are not read, duplicate rows are each counted and scored, and
    existing columns with the same names as the outputs are overwritten.
    """
    spark = docs.sparkSession
    target, raw = run_concurrently(
        spark, lambda: count_ngrams(trusted, rules), lambda: count_ngrams(docs, rules)
    )
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = spark.sparkContext.broadcast(
        np.log((target + rules.smoothing) / (expected + rules.smoothing))
    )

    def evaluate_rules(texts: Texts) -> Columns:
        counts = compute_base_counts(texts)
        base_failed = (counts["n_words"] < rules.min_words) | (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        buckets, text_indices = hash_ngrams(texts, rules)
        totals = np.bincount(text_indices, log_ratios.value[buckets], len(texts))
        scores = totals / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        keep_mask = ~base_failed & (scores >= rules.threshold)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": keep_mask,
            "log_ratio": scores,
        }

    return annotate_texts(
        docs,
        evaluate_rules,
        f"{BASE_COUNTS_SCHEMA}, base_failed boolean, kept boolean, log_ratio double",
    )


def count_ngrams(docs: DataFrame, rules: QualityRules) -> np.ndarray:
    """Count the n-grams in each hash bucket. Each task emits at most one partial count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(rules.buckets, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                buckets, _ = hash_ngrams(Texts.of(batch["text"][block]), rules)
                counts += np.bincount(buckets, minlength=rules.buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "uses": counts[nonempty_buckets]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition, "bucket long, uses long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.expr("sum(uses) AS uses")).toArrow()
    counts = np.zeros(rules.buckets)
    counts[totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def hash_ngrams(texts: Texts, rules: QualityRules) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every n-gram, for n from 1 to `rules.order`."""
    tokens = texts.split(PUNCTUATION_BYTE_CLASSES)
    hashes = tokens.hashes()
    ngrams, text_indices = [], []
    for width in range(1, rules.order + 1):
        positions, window_text_indices = find_full_windows(tokens.bounds, width)
        ngrams.append(window_hashes(hashes, width)[positions])
        text_indices.append(window_text_indices)
    return (np.concatenate(ngrams) % np.uint64(rules.buckets)).view(
        np.int64
    ), np.concatenate(text_indices)
