"""Per-task memoization of the results computed for each distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# About 40 MB. The cache is reset once it exceeds this limit, which does not affect results.
MAX_ENTRIES = 1 << 20


class Memo:
    """Cache for the `results` of `compute`, which maps an array of distinct values to one result per value."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_entries: int = MAX_ENTRIES
    ):
        self._compute = compute
        self._max_entries = max_entries
        self._known: pa.Array | None = None
        self.results: pa.Array | None = None

    def locate(self, values: pa.Array) -> np.ndarray:
        """Return each value's index in `results`, computing results only for cache misses."""
        encoded = values.dictionary_encode()
        distinct_values = encoded.dictionary
        if self._known is None or len(self._known) > self._max_entries:
            self._known, self.results = distinct_values, self._compute(distinct_values)
            return encoded.indices.to_numpy()

        match_indices = pc.index_in(self._known, distinct_values)
        cache_indices = np.full(len(distinct_values), -1, np.int32)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        is_new = cache_indices < 0
        new_values = distinct_values.filter(is_new)
        cache_indices[is_new] = len(self._known) + np.arange(len(new_values))
        self._known = pa.concat_arrays([self._known, new_values])
        self.results = pa.concat_arrays([self.results, self._compute(new_values)])
        return cache_indices[encoded.indices.to_numpy()]
