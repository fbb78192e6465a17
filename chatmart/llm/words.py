"""Vectorized tokenization and word hashing for batches of texts, using flat arrays. Runs on executors."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Blocks of this size keep a task's arrays in the CPU cache.
BLOCK_BYTES = 1 << 19

WHITESPACE = " \t\n\v\f\r"

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def byte_classes(separators: str, *char_groups: str) -> bytes:
    """Build a `Texts.split` lookup table: class 0 for separators, 2+ for each of `char_groups`, else 1."""
    table = bytearray([1]) * 256
    for class_id, characters in [(0, separators), *enumerate(char_groups, start=2)]:
        for byte in characters.encode("ascii"):
            table[byte] = class_id
    return bytes(table)


WHITESPACE_BYTE_CLASSES = byte_classes(WHITESPACE)
PUNCTUATION_BYTE_CLASSES = byte_classes(WHITESPACE, string.punctuation)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def bounds_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    bounds = bounds_from_counts(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of `values`, returning 0 for empty segments. Segments must cover all values."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run of consecutive equal rows."""
    is_run_start = run_start_mask(*columns)
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position. Trailing windows are truncated."""
    windows = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        windows[:-step] *= _GOLDEN_RATIO_64
        windows[:-step] += hashes[step:]
    return mix64(windows)


def blocks(values: pa.Array, target_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Chunk texts or lists into slices of about `target_size` bytes or elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = bounds_from_counts(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // target_size)).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_as_rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


@dataclass(frozen=True)
class Texts:
    """Texts stored in a contiguous UTF-8 buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from an Arrow string or binary array, which must not contain nulls."""
        array = texts.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.bounds.tolist()
        return (self.data[start:end] for start, end in zip(bounds, bounds[1:]))

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in `byte_set`."""
        return np.frombuffer(
            self.data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `byte_set`."""
        return segment_sums(self.among(byte_set), self.bounds)

    def split(self, class_table: bytes = WHITESPACE_BYTE_CLASSES) -> Words:
        """Tokenize each text into runs of same-class bytes, dropping separators (class 0)."""
        class_ids = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.append(run_start_mask(class_ids), True)
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]])
        starts = boundaries[word_runs]
        return Words(
            self.data,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word `j` is `data[starts[j]:ends[j]]`; text `i` spans words `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        head_chunks = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head_chunks + lengths.view(np.uint64) * _GOLDEN_RATIO_64)

        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = (
            uint64_view[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_word_idx] += segment_sums(
            mix64(tail_chunks + mix64(offset.view(np.uint64))),
            bounds_from_counts(tail_counts),
            np.uint64,
        )
        return hashes

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(0, np.column_stack([self.starts, self.ends]))
        return (
            Texts(self.data, boundaries)
            .to_arrow()
            .take(np.arange(1, len(boundaries), 2))
        )


def find_full_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and segment index of every window of `width` values that fits in a segment."""
    window_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], window_counts), np.repeat(
        np.arange(len(window_counts)), window_counts
    )
