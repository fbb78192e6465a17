"""Shingle sets, MinHash signatures and the inverted-index join within one tile. Runs on executors."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatmart.llm.words import (
    Texts,
    bounds_from_counts,
    mix64,
    concat_ranges,
    run_start_mask,
    segment_sums,
    window_hashes,
)


@dataclass(frozen=True)
class SimilarityRules:
    """Settings for linking texts whose word shingle sets have a Jaccard similarity of at least `percent`.

    `miss_rate` bounds the MinHash false negative rate for a pair at the threshold. A task holds about
    twice `block_shingles` shingles in memory at a time; that setting does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6
    block_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if self.min_collisions < 1:
            raise ValueError(
                "this similarity needs more coordinates to keep to the miss rate"
            )

    @property
    def min_collisions(self) -> int:
        """The highest number of matching coordinates that can be required without exceeding `miss_rate`."""
        n = self.coordinates
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n)
        )
        return sum(tail <= self.miss_rate for tail in accumulate(binomial_pmf))


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit hashes. A short text forms a single shingle."""

    def __init__(self, texts: Texts, width: int):
        words = texts.lower().split()
        padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
        offsets = words.bounds[:-1] + width * np.arange(len(texts))
        padded[concat_ranges(offsets, words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = window_hashes(padded, width)[concat_ranges(offsets, counts)]
        bounds = bounds_from_counts(counts)
        for start, stop in zip(bounds, bounds[1:]):
            shingles[start:stop].sort()
        is_first = run_start_mask(shingles)
        is_first[bounds[:-1][counts > 0]] = True
        self.shingles = shingles[is_first]
        self.sizes = segment_sums(is_first, bounds)
        self.starts = bounds_from_counts(self.sizes)[:-1]

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return one MinHash signature per non-empty set. Each entry encodes a coordinate and its minimum hash."""
        seeds = np.arange(1, num_hashes + 1, dtype=np.uint64)
        starts = self.starts[self.sizes > 0]
        min_hashes = [
            np.minimum.reduceat(self.shingles * multiplier, starts)
            for multiplier in mix64(seeds) | 1
        ]
        return (mix64(np.column_stack(min_hashes)) + seeds).view(np.int64)


class Tile:
    """A bounded batch of texts in which each probe row (`probes`) is joined with earlier indexed rows (`hosts`)."""

    def __init__(self, rows: pa.Table, rules: SimilarityRules):
        rows = rows.sort_by([("hosts", "descending")])
        self._percent = rules.percent
        self._min_collisions = rules.min_collisions
        self._probes = np.flatnonzero(rows["probes"].to_numpy())
        self._known = rows["component"].to_numpy()
        self._sets = ShingleSets(Texts.of(rows["text"]), rules.shingle_words)
        self._signatures = self._sets.signatures(rules.coordinates)
        vocabulary, self._shingles = np.unique(self._sets.shingles, return_inverse=True)
        self._marks = np.zeros(len(vocabulary), bool)

        # Build the inverted index: indexed rows sorted by prefix posting, and the range of each posting list.
        lengths = pc.list_value_length(rows["prefix"]).to_numpy()
        postings = pc.list_flatten(rows["prefix"]).to_numpy()
        self._prefix_bounds = bounds_from_counts(lengths)
        order = np.argsort(
            postings[: self._prefix_bounds[rows["hosts"].to_numpy().sum()]]
        )
        self._listed = np.repeat(np.arange(len(lengths)), lengths)[order]
        self._list_starts = np.searchsorted(postings[order], postings)
        self._list_lengths = (
            np.searchsorted(postings[order], postings, side="right") - self._list_starts
        )

    def links(self) -> pa.Table:
        """Return an edge from each merged component (`source`) to the smallest id in its group (`target`).

        Candidates are verified most likely first, skipping any already merged into the probe's component.
        """
        components = self._known.copy()
        for probe in self._probes:
            pending = self._candidates(probe, components)
            batch_size = 2
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                if len(matches := batch[self._similar(probe, batch)]):
                    merged_ids = components[np.append(matches, probe)]
                    components[np.isin(components, merged_ids)] = merged_ids.min()
                    pending = pending[components[pending] != components[probe]]
                batch_size *= 4
        original_ids, first_rows = np.unique(self._known, return_index=True)
        changed = components[first_rows] != original_ids
        return pa.table(
            {"source": original_ids[changed], "target": components[first_rows][changed]}
        )

    def _candidates(self, probe: int, components: np.ndarray) -> np.ndarray:
        """Return indexed rows in other components with enough collisions with the probe, highest count first.

        Only the short posting lists of the probe's prefix are merged. The long lists are skipped: a
        candidate's membership in them is determined from its signature.
        """
        prefix = slice(self._prefix_bounds[probe], self._prefix_bounds[probe + 1])
        merged = self._listed[
            concat_ranges(self._list_starts[prefix], self._list_lengths[prefix])
        ]
        candidates = np.flatnonzero(np.bincount(merged)[:probe])
        candidates = candidates[components[candidates] != components[probe]]
        collisions = np.count_nonzero(
            self._signatures[candidates] == self._signatures[probe], axis=1
        )
        return candidates[
            np.argsort(-collisions)[
                : np.count_nonzero(collisions >= self._min_collisions)
            ]
        ]

    def _similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Test whether each candidate's exact Jaccard similarity to the probe meets the threshold."""
        starts = self._sets.starts
        sizes = self._sets.sizes
        probe_shingles = self._shingles[starts[probe] : starts[probe] + sizes[probe]]
        self._marks[probe_shingles] = True
        hits = self._marks[
            self._shingles[concat_ranges(starts[candidates], sizes[candidates])]
        ]
        self._marks[probe_shingles] = False
        intersection_sizes = segment_sums(hits, bounds_from_counts(sizes[candidates]))
        return 100 * intersection_sizes >= self._percent * (
            sizes[probe] + sizes[candidates] - intersection_sizes
        )
