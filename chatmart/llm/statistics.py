"""Document-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np

from chatmart.llm.words import (
    WHITESPACE,
    Texts,
    Words,
    mix64,
    run_start_mask,
    segment_sums,
    find_full_windows,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3

BASE_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def compute_base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the `BASE_COUNTS_SCHEMA` columns for each text. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line. `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.
    """
    words = texts.split()
    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.bounds)
        - texts.count(WHITESPACE.encode() + _CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts], np.int64
        ),
        "n_repeat_words": repeated_words(words, REPEAT_WIDTH),
    }


def repeated_words(words: Words, width: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram of `width` words that repeats within that text."""
    positions, text_indices = find_full_windows(words.bounds, width)
    keys = window_hashes(words.hashes(), width)[positions] + mix64(
        text_indices.view(np.uint64)
    )
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_unique = is_run_start & np.roll(is_run_start, -1)
    duplicate_starts = positions[order[~is_unique]]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(width):
        covered[duplicate_starts + offset] = True
    return segment_sums(covered, words.bounds)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
