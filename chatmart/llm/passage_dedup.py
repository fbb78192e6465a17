"""Suffix-array deduplication: remove every long passage that appears in an earlier document.

The suffix array is sparse (`sparse_suffixes`) and partitioned by suffix head. A first pass finds the
heads shared by multiple documents, since no other suffix can match a neighbour. Only documents
containing those heads are read again, and only their matches are aggregated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.llm.documents import (
    Columns,
    split_by_findings,
    doc_id,
    document_key,
    flat_map_texts,
    unique_column_name,
    sanitized_text,
    with_computed_columns,
)
from chatmart.llm.sieve import bloom_semi_join
from chatmart.llm.sparse_suffixes import (
    MAX_DOC_ID,
    MATCH_SCHEMA,
    SUFFIX_SCHEMA,
    Minimisers,
    PassageRules,
    match_suffixes,
)
from chatmart.llm.words import Texts, blocks, list_array, segment_sums
from chatmart.operators.joins import lookup_join
from chatmart.scratch import stage, stage_result

_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove duplicate passages from `text`, and add `n_removed_words` and `removed_spans`.

    A word and its trailing whitespace are removed if the word is part of `min_words` consecutive words
    that also appear in a document with a lower id. The first occurrence of a passage is therefore kept,
    as are repeats within one document. Words are split on ASCII whitespace and compared exactly, by
    hash. Spans are zero-based word offsets with an exclusive `stop`.

    Null, empty and short texts are unchanged. Null ids sort last, and a hash breaks ties between
    different texts with the same id. Rows with the same id and text count as one document and get the
    same result. Other columns pass through unless an output column has the same name.
    """
    spans = stage_result(docs.sparkSession, lambda: find_repeated_spans(docs, rules))
    repeats_col = unique_column_name(docs, "_repeats")
    unchanged, candidates = split_by_findings(docs, spans, repeats_col)
    text_and_spans = F.struct(
        F.when(F.col("text").isNotNull(), sanitized_text()).alias("text"),
        F.col(f"{repeats_col}.spans"),
    )
    schema = f"text string, n_removed_words long, removed_spans {_SPANS_TYPE}"
    deduplicated = with_computed_columns(
        candidates, text_and_spans, _remove_spans_in_batches, schema
    ).drop(repeats_col)
    defaults = {
        "n_removed_words": F.lit(0).cast("long"),
        "removed_spans": F.array().cast(_SPANS_TYPE),
    }
    return unchanged.withColumns(defaults).union(deduplicated)


def find_repeated_spans(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return `doc_id`, `key` and possibly overlapping `spans` for documents that repeat an earlier one."""
    texts = docs.select(doc_id(), document_key(), sanitized_text())
    heads = stage(_count_suffix_heads(texts, rules))
    runs = stage(
        heads.groupBy("head")
        .agg(F.expr("sum(suffixes) AS run_length"), F.expr("count(*) AS documents"))
        .filter("documents > 1")
        .drop("documents")
    )
    doc_runs = stage(
        heads.join(runs, "head")
        .groupBy("key")
        .agg(F.expr("collect_set(struct(head, run_length)) AS runs"))
    )
    candidates = (
        bloom_semi_join(texts, doc_runs, F.col("key"))
        .dropDuplicates(["key"])
        .join(doc_runs, "key")
    )

    n_slices = (runs.agg(F.sum("run_length")).first()[0] or 0) // rules.slice_size + 1
    salt = f"pmod(xxhash64(key, position), ceil(run_length / {rules.slice_size}))"
    matches = stage(
        _extract_suffixes(candidates, rules)
        .withColumn("slice", F.expr(f"pmod(xxhash64(head, {salt}), {n_slices})"))
        .groupBy("slice")
        .applyInArrow(lambda suffixes: match_suffixes(suffixes, rules), MATCH_SCHEMA)
    )
    repeats = matches.filter("window IS NULL").unionByName(
        _match_across_slices(matches.filter("window IS NOT NULL"))
    )
    return repeats.groupBy("doc_id", "key").agg(
        F.expr("collect_list(struct(start, stop)) AS spans")
    )


def _count_suffix_heads(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Count the sampled suffixes per document and head."""

    def extract(batch: pa.RecordBatch, block: Texts) -> Columns:
        minimisers = Minimisers(block.split(), rules)
        pairs = pa.table(
            {"key": batch["key"].take(minimisers.owners), "head": minimisers.heads}
        )
        counts = pairs.group_by(["key", "head"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        return {
            name: column.to_numpy()
            for name, column in zip(("key", "head", "suffixes"), counts.columns)
        }

    return flat_map_texts(texts, extract, "key long, head long, suffixes long")


def _extract_suffixes(candidates: DataFrame, rules: PassageRules) -> DataFrame:
    """Extract the sampled suffixes whose heads are in their document's `runs`, with surrounding context."""

    def extract(batch: pa.RecordBatch, block: Texts) -> Columns:
        minimisers = Minimisers(block.split(), rules)
        runs = batch["runs"].flatten()
        run_indices = pc.index_in(minimisers.heads, runs.field("head"))
        selected = np.flatnonzero(run_indices.is_valid())
        return {
            "doc_id": batch["doc_id"].take(minimisers.owners[selected]),
            "key": batch["key"].take(minimisers.owners[selected]),
            "position": minimisers.positions[selected],
            "head": minimisers.heads[selected],
            "run_length": runs.field("run_length").take(run_indices.drop_null()),
            "flanks": minimisers.flanks(selected),
        }

    return flat_map_texts(candidates, extract, SUFFIX_SCHEMA)


def _match_across_slices(windows: DataFrame) -> DataFrame:
    """Filter the unresolved windows of runs split across slices to those found in an earlier document."""
    sort_key = f"struct(coalesce(doc_id, {MAX_DOC_ID}) AS id, key)"
    earliest = (
        windows.groupBy("window")
        .agg(F.expr(f"min({sort_key}) AS earliest"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    return (
        lookup_join(windows, earliest, "window", "inner")
        .filter(f"{sort_key} != earliest")
        .select(*windows.columns)
    )


def _remove_spans_in_batches(batches: Iterator[pa.StructArray]) -> Iterator[Columns]:
    for batch in batches:
        for block in blocks(batch.field("text")):
            yield _remove_spans(batch.field("text")[block], batch.field("spans")[block])


def _remove_spans(column: pa.Array, spans: pa.ListArray) -> Columns:
    """Merge each text's spans and remove the words they cover."""
    texts = Texts.of(column.fill_null(""))
    words, flat_spans = texts.split(), spans.flatten()

    # Pad each text by one position so that its spans cannot merge with those of the next text.
    padded_bounds = words.bounds + np.arange(len(words.bounds))
    offsets = np.repeat(
        padded_bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    n_starts, n_stops = (
        np.bincount(offsets + end.to_numpy(), minlength=padded_bounds[-1])
        for end in flat_spans.flatten()
    )
    transitions = np.flatnonzero(
        np.diff(np.cumsum(n_starts - n_stops) > 0, prepend=False)
    )
    text_indices = np.searchsorted(padded_bounds, transitions[::2], side="right") - 1
    starts = transitions[::2] - text_indices
    stops = transitions[1::2] - text_indices
    span_bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    keep_mask = np.ones(len(texts.data), bool)
    byte_stops = np.minimum(
        np.append(words.starts, len(texts.data))[stops], texts.bounds[text_indices + 1]
    )
    for begin, end in zip(words.starts[starts], byte_stops):
        keep_mask[begin:end] = False
    removed_bytes = np.append(0, np.cumsum(byte_stops - words.starts[starts]))[
        span_bounds
    ]
    cleaned = Texts(
        np.frombuffer(texts.data, np.uint8)[keep_mask].tobytes(),
        texts.bounds - removed_bytes,
    )

    word_offsets = words.bounds[text_indices]
    merged = pa.StructArray.from_arrays(
        [starts - word_offsets, stops - word_offsets], ["start", "stop"]
    )
    return {
        "text": pc.if_else(
            column.is_valid(), cleaned.to_arrow().cast(column.type), column
        ),
        "n_removed_words": segment_sums(stops - starts, span_bounds),
        "removed_spans": list_array(merged, span_bounds),
    }
