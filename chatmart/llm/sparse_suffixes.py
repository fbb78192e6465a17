"""A word-level sparse suffix array: suffix sampling, sorting and match extension.

Each window of `min_words` words selects its minimiser: the suffix whose head (first `head_words`
words) has the lowest hash. Identical windows select the same minimiser, so two copies of a passage
always have suffixes with equal heads, though only about one suffix in 18 is retained. Runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chatmart.llm.words import (
    Texts,
    Words,
    run_start_indices,
    mix64,
    run_start_mask,
    find_full_windows,
    window_hashes,
)

SUFFIX_SCHEMA = (
    "doc_id long, key long, position long, head long, run_length long, flanks binary"
)
MATCH_SCHEMA = "doc_id long, key long, start long, stop long, window long"

MAX_DOC_ID = np.iinfo(np.int64).max

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class PassageRules:
    """Settings for finding duplicate passages of at least `min_words` words. Only `min_words` affects the result.

    A task sorts about `slice_size` suffixes at a time, and a longer run of equal heads is split.
    """

    min_words: int = 50
    head_words: int = 16
    slice_size: int = 4096

    def __post_init__(self) -> None:
        if not 0 < self.head_words < self.min_words:
            raise ValueError("head_words must be positive and less than min_words")

    @property
    def reach(self) -> int:
        """The number of words in a window outside its head."""
        return self.min_words - self.head_words


class Minimisers:
    """The sampled suffixes of a block of texts: text indices (`owners`), word `positions` and hashed `heads`."""

    def __init__(self, words: Words, rules: PassageRules):
        self._rules, self._hashes = rules, words.hashes()
        heads = window_hashes(self._hashes, rules.head_words)
        rolling_min = heads & ~_LOW_32_BITS_MASK | np.arange(
            len(heads), dtype=np.uint64
        )
        span = 1
        while span <= rules.reach:
            step = min(span, rules.reach + 1 - span)
            rolling_min[:-step] = np.minimum(rolling_min[:-step], rolling_min[step:])
            span += step

        windows, text_indices = find_full_windows(words.bounds, rules.min_words)
        min_positions = (rolling_min[windows] & _LOW_32_BITS_MASK).view(np.int64)
        is_first = run_start_mask(min_positions)
        self._picks = min_positions[is_first]
        self._starts = windows[is_first]
        self._stops = windows[np.roll(is_first, -1)] + rules.min_words
        self.owners = text_indices[is_first]
        self.positions = self._picks - words.bounds[self.owners]
        self.heads = heads[self._picks].view(np.int64)

    def flanks(self, indices: np.ndarray) -> pa.Array:
        """Return 32-bit hashes of the words on both sides of each head, or 0 outside the windows that selected it."""
        reach = self._rules.reach
        positions = (
            self._picks[indices, None]
            + np.r_[-reach:0, self._rules.head_words : self._rules.min_words]
        )
        in_bounds = (positions >= self._starts[indices, None]) & (
            positions < self._stops[indices, None]
        )
        flanks = (
            self._hashes.take(positions, mode="clip").astype(np.uint32) | 1
        ) * in_bounds
        return Texts(
            flanks.tobytes(), np.arange(len(indices) + 1) * 8 * reach
        ).to_arrow()


def match_suffixes(suffixes: pa.Table, rules: PassageRules) -> pa.Table:
    """Sort a slice of the suffix array and return spans also found in an earlier document, as `MATCH_SCHEMA` rows.

    Each suffix is compared with its nearest neighbour from an earlier document, and the match is
    extended to the left and right. Where three or more suffixes share a head, a window may match a
    more distant suffix instead, so windows not covered by a neighbour are then compared by hash.
    Windows still unresolved in a run that was split are returned with their hash in `window`.
    """
    doc_ids = suffixes["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
    keys, positions, heads, lengths = (
        suffixes[name].to_numpy() for name in ("key", "position", "head", "run_length")
    )
    order = np.lexsort((positions, keys, doc_ids, heads))
    keys = keys[order]
    positions = positions[order]
    heads = heads[order]
    lengths = lengths[order]
    reach = rules.reach
    flanks = np.frombuffer(Texts.of(suffixes["flanks"]).data, np.uint32).reshape(
        -1, 2 * reach
    )[order]

    neighbours = run_start_indices(heads, keys) - 1
    is_match = (
        (flanks == flanks[neighbours])
        & (flanks != 0)
        & (neighbours >= run_start_indices(heads))[:, None]
    )
    left, right = _match_extents(is_match)
    extended = np.flatnonzero(left + right >= reach)

    # Each window of a suffix is identified by the word offset of the head within that window.
    head_offsets = np.arange(reach + 1)

    def windows_within(left_extent: np.ndarray, right_extent: np.ndarray) -> np.ndarray:
        return (head_offsets <= left_extent[:, None]) & (
            reach - head_offsets <= right_extent[:, None]
        )

    rows, offsets = np.nonzero(
        windows_within(*_match_extents(flanks != 0))
        & ~windows_within(left, right)
        & (lengths > 2)[:, None]
    )
    flank_hashes = window_hashes(mix64(flanks.ravel().astype(np.uint64)), reach)[
        (2 * rows + 1) * reach - offsets
    ]
    windows = (flank_hashes + mix64((heads[rows] + offsets).view(np.uint64))).view(
        np.int64
    )
    _, first_indices, inverse = np.unique(
        windows, return_index=True, return_inverse=True
    )
    is_duplicate = keys[rows] != keys[rows[first_indices[inverse]]]
    output_mask = is_duplicate | (lengths[rows] > rules.slice_size)
    rows, starts = rows[output_mask], (positions[rows] - offsets)[output_mask]

    source_rows = order[np.concatenate([extended, rows])]
    is_resolved = np.concatenate(
        [np.ones(len(extended), bool), is_duplicate[output_mask]]
    )
    return pa.table(
        {
            "doc_id": suffixes["doc_id"].take(source_rows),
            "key": suffixes["key"].take(source_rows),
            "start": np.concatenate([(positions - left)[extended], starts]),
            "stop": np.concatenate(
                [
                    (positions + rules.head_words + right)[extended],
                    starts + rules.min_words,
                ]
            ),
            "window": pa.array(
                np.concatenate([np.zeros_like(extended), windows[output_mask]]),
                mask=is_resolved,
            ),
        }
    )


def _match_extents(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the consecutive true values to the left and right of each row's midpoint."""
    left, right = np.hsplit(mask, 2)
    return np.logical_and.accumulate(left[:, ::-1], 1).sum(
        1
    ), np.logical_and.accumulate(right, 1).sum(1)
