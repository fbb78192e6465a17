"""Benchmark decontamination that also detects questions whose numbers, names or units were changed.

Documents and benchmark items are converted to templates (`templates`), whose token windows are
joined on their hashes. Matches that place an item at the same document offset form an alignment.
An alignment is a leak if it is long enough and its slots are consistent: a value repeated in the
item always has the same replacement in the document, and distinct names remain distinct.

Plain word windows are joined the same way, since changing letter case changes a copy's slots.

A document's candidate windows are grouped into excerpts, and each distinct excerpt is aligned once.
This avoids a many-to-many join explosion on phrases shared by many documents and many items.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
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
    with_struct_fields,
)
from chatmart.llm.sieve import build_sieve
from chatmart.llm.templates import NAME, WORD, Tokens, canonical_forms
from chatmart.llm.words import (
    Texts,
    bounds_from_counts,
    list_array,
    mix64,
    rows_as_lists,
    run_start_mask,
    segment_sums,
    find_full_windows,
    window_hashes,
)
from chatmart.operators.joins import lookup_join
from chatmart.scratch import stage

_WINDOW_SCHEMA = "window long, position int, kinds array<tinyint>, fillers array<long>"


@dataclass(frozen=True)
class LeakRules:
    """Leak thresholds: windows of `window` tokens must cover `min_tokens` of an item, or all of a shorter one.

    Items shorter than `window` words and template windows with more slots than words never match,
    since both would produce false positives in unrelated texts.
    """

    window: int = 8
    min_tokens: int = 13
    max_slot_conflicts: int = 0


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add `contaminated`, the leaked `item_ids`, the longest leak's `leaked_tokens`, and `reparameterised`.

    `reparameterised` is true if the longest leak's slot values differ from its item's. Null and empty
    texts in either table never match, and an empty benchmark leaves every document clean. Each row is
    evaluated on its own text, even with null ids or duplicate rows. An item with a null id still flags
    a document but is omitted from `item_ids`. Existing output columns are overwritten.
    """
    findings = stage(
        find_leaks(docs, benchmark, rules)
        .groupBy("doc_id", "key")
        .agg(
            F.expr("array_sort(collect_set(item_id)) AS item_ids"),
            F.expr("max(tokens) AS tokens"),
            F.expr("max(struct(tokens, -changed_slots AS kept)).kept < 0 AS changed"),
        )
    )
    temp_col = unique_column_name(docs, "_leaks")
    clean_docs, candidate_docs = split_by_findings(docs, findings, temp_col)
    finding = F.col(temp_col)
    result_struct = F.struct(
        finding.isNotNull().alias("contaminated"),
        F.coalesce(finding["item_ids"], F.array()).alias("item_ids"),
        F.coalesce(finding["tokens"], F.lit(0)).alias("leaked_tokens"),
        F.coalesce(finding["changed"], F.lit(False)).alias("reparameterised"),
    )
    return with_struct_fields(
        candidate_docs.union(clean_docs.withColumn(temp_col, F.lit(None))),
        result_struct,
    ).drop(temp_col)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per leak: `doc_id`, `key`, `item_id`, `is_template`, `tokens` and `changed_slots`.

    The benchmark can be any size. Document windows are prefiltered against its hashes during the scan.
    """
    item_windows = build_item_windows(benchmark, rules)
    excerpts = find_excerpts(docs, item_windows, rules)
    leaks = stage(_find_leak_alignments(match_windows(excerpts, item_windows), rules))
    return lookup_join(
        excerpts.select("doc_id", "key", "excerpt"), leaks, "excerpt", "inner"
    ).drop("excerpt")


def build_item_windows(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Extract and stage the windows of every benchmark item, with the item's `length` in tokens."""

    def extract_windows(tokens: Tokens, _: bool) -> tuple[np.ndarray, Columns]:
        starts, row_indices, hashes = _select_informative_windows(tokens, rules.window)
        windows = _build_window_columns(
            tokens, starts, hashes, starts - tokens.bounds[row_indices], rules.window
        )
        return row_indices, {
            "length": pa.array(np.diff(tokens.bounds)[row_indices]),
            **windows,
        }

    items = benchmark.selectExpr("item_id AS doc_id", "text").distinct()
    return stage(
        _extract_from_canonical_forms(
            items, extract_windows, f"length int, {_WINDOW_SCHEMA}"
        )
    )


def find_excerpts(
    docs: DataFrame, item_windows: DataFrame, rules: LeakRules
) -> DataFrame:
    """Extract and stage the document spans whose windows pass the benchmark prefilter.

    An excerpt ends at a gap longer than the longest item, and `excerpt` is its content hash. Among
    duplicate excerpts in a block of documents, only the first has `windows` populated.
    """
    might_contain = build_sieve(item_windows, F.col("window")).for_tasks()
    max_item_length = item_windows.agg(F.max("length")).first()[0] or 0
    extract = partial(
        _extract_excerpts, width=rules.window, wanted=might_contain, gap=max_item_length
    )
    return stage(
        _extract_from_canonical_forms(
            docs, extract, f"excerpt long, windows array<struct<{_WINDOW_SCHEMA}>>"
        )
    )


def match_windows(excerpts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join distinct excerpt windows (struct `doc`) to matching benchmark windows (struct `item`)."""
    doc_windows = excerpts.selectExpr(
        "excerpt", "is_template", "inline(windows)"
    ).distinct()
    return lookup_join(
        _pack_into_struct(doc_windows, "doc"),
        _pack_into_struct(item_windows, "item"),
        ["window", "is_template"],
        "inner",
    )


def _pack_into_struct(windows: DataFrame, name: str) -> DataFrame:
    join_keys = ("window", "is_template")
    return windows.select(
        *join_keys,
        F.struct(
            *(column for column in windows.columns if column not in join_keys)
        ).alias(name),
    )


def _find_leak_alignments(matches: DataFrame, rules: LeakRules) -> DataFrame:
    """Return the excerpt-to-item alignments that meet the length and slot consistency thresholds."""
    aligned_tokens = matches.selectExpr(
        "doc.excerpt",
        "item.doc_id AS item_id",
        "item.key AS item_key",
        "item.length",
        "is_template",
        "doc.position - item.position AS shift",
        """explode(transform(item.kinds, (kind, i) -> struct(
            item.position + i AS place, struct(kind, item.fillers[i] AS old, doc.fillers[i] AS new) AS slot
        ))) AS token""",
    )
    # The collected sets are bounded: an alignment has at most one entry per item token.
    alignments = (
        aligned_tokens.groupBy(
            "excerpt", "item_id", "item_key", "length", "is_template", "shift"
        )
        .agg(
            F.expr("size(collect_set(token.place)) AS tokens"),
            F.expr(
                f"collect_set(token.slot) FILTER (WHERE token.slot.kind != {WORD}) AS slots"
            ),
        )
        .withColumn("names", F.expr(f"filter(slots, slot -> slot.kind = {NAME})"))
    )
    conflicts = F.expr(
        "size(slots) - size(array_distinct(slots.old)) + size(names) - size(array_distinct(names.new))"
    )
    meets_min_length = F.col("tokens") >= F.least("length", F.lit(rules.min_tokens))
    return alignments.filter(
        meets_min_length & (conflicts <= rules.max_slot_conflicts)
    ).selectExpr(
        "excerpt",
        "item_id",
        "is_template",
        "tokens",
        "size(filter(slots, slot -> slot.old != slot.new)) AS changed_slots",
    )


def _extract_from_canonical_forms(
    docs: DataFrame,
    extract: Callable[[Tokens, bool], tuple[np.ndarray, Columns]],
    schema: str,
) -> DataFrame:
    """Apply `extract` to the plain words and the templates. It must return source row indices and columns."""

    def extract_form(
        batch: pa.RecordBatch, tokens: Tokens, is_template: bool
    ) -> Columns:
        row_indices, columns = extract(tokens, is_template)
        key_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "key")
        }
        return {
            **key_columns,
            "is_template": pa.repeat(is_template, len(row_indices)),
            **columns,
        }

    def extract_block(batch: pa.RecordBatch, texts: Texts) -> Columns:
        words, template = canonical_forms(texts)
        word_columns = extract_form(batch, words, False)
        template_columns = extract_form(batch, template, True)
        return {
            name: pa.concat_arrays([word_columns[name], template_columns[name]])
            for name in word_columns
        }

    texts = docs.select(doc_id(), document_key(), sanitized_text())
    return flat_map_texts(
        texts, extract_block, f"doc_id long, key long, is_template boolean, {schema}"
    )


def _select_informative_windows(
    tokens: Tokens, width: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts, row indices and hashes of windows that are at least half words and pass `wanted`, if set."""
    starts, row_indices = find_full_windows(tokens.bounds, width)
    hashes = window_hashes(tokens.symbols(), width)[starts]
    selected = np.flatnonzero(wanted(hashes)) if wanted else np.arange(len(hashes))
    word_counts = np.sum(
        tokens.kinds[starts[selected, None] + np.arange(width)] == WORD, axis=1
    )
    selected = selected[2 * word_counts >= width]
    return starts[selected], row_indices[selected], hashes[selected]


def _build_window_columns(
    tokens: Tokens,
    starts: np.ndarray,
    hashes: np.ndarray,
    positions: np.ndarray,
    width: int,
) -> Columns:
    """Build the `_WINDOW_SCHEMA` columns for the given windows."""
    token_indices = starts[:, None] + np.arange(width)
    return {
        "window": pa.array(hashes.view(np.int64)),
        "position": pa.array(positions),
        "kinds": rows_as_lists(tokens.kinds[token_indices]),
        "fillers": rows_as_lists(tokens.values[token_indices].view(np.int64)),
    }


def _extract_excerpts(
    tokens: Tokens,
    is_template: bool,
    width: int,
    wanted: Callable[[np.ndarray], np.ndarray],
    gap: int,
) -> tuple[np.ndarray, Columns]:
    starts, row_indices, hashes = _select_informative_windows(tokens, width, wanted)
    excerpt_starts = np.flatnonzero(
        run_start_mask(row_indices) | (np.diff(starts, prepend=0) > gap)
    )
    bounds = np.append(excerpt_starts, len(starts))
    sizes = np.diff(bounds)
    positions = starts - np.repeat(starts[excerpt_starts], sizes)

    content_hashes = mix64(hashes + (2 * positions + is_template).astype(np.uint64))
    for offset in range(width):
        content_hashes = mix64(content_hashes + tokens.values[starts + offset])
    excerpt_hashes = segment_sums(content_hashes, bounds, np.uint64).view(np.int64)

    is_first = np.zeros(len(excerpt_hashes), bool)
    is_first[np.unique(excerpt_hashes, return_index=True)[1]] = True
    emit_mask = np.repeat(is_first, sizes)
    windows = pa.record_batch(
        _build_window_columns(
            tokens, starts[emit_mask], hashes[emit_mask], positions[emit_mask], width
        )
    )
    window_lists = list_array(
        windows.to_struct_array(), bounds_from_counts(sizes * is_first)
    )
    return row_indices[excerpt_starts], {
        "excerpt": pa.array(excerpt_hashes),
        "windows": window_lists,
    }
