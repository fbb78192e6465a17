"""A Bloom filter that drops non-matching rows before a join's shuffle.

Texts make up most of a corpus, and most have no match in a join. The filter has no false negatives
and is always followed by an exact join. Its size is capped: exceeding its capacity raises the false
positive rate but does not change the join result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.operators.joins import lookup_join
from chatmart.scratch import stage

# 32 MB, which keeps the false positive rate within 10% up to about 50 million keys.
MAX_CELLS = 1 << 22

# A key's low bits select a 64-bit cell; the six bits at each of these offsets select a bit in that cell.
_HASH_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over uniformly hashed 64-bit keys. Lookups may return false positives."""

    spark: SparkSession
    cells: np.ndarray

    def passes(self, key: Column) -> Column:
        """Test whether the filter might contain a non-null key. The cells are sent as a scalar subquery."""
        bitset = self.spark.createDataFrame(
            pa.table({"cells": [self.cells.astype(">u8").tobytes()]})
        ).scalar()
        start = key.bitwiseAND(len(self.cells) - 1).cast("int") * 8 + 1
        cell = F.conv(F.hex(F.substring(bitset, start, 8)), 16, -10).cast("long")
        return F.bitwise_not(cell).bitwiseAND(_bit_mask(key)) == 0

    def for_tasks(self) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast the filter and return a vectorised membership test for use on executors."""
        broadcast_cells = self.spark.sparkContext.broadcast(self.cells)

        def might_contain(keys: np.ndarray) -> np.ndarray:
            cells = broadcast_cells.value
            keys = keys.view(np.uint64)
            key_cells = cells[(keys & np.uint64(len(cells) - 1)).view(np.int64)]
            present = np.ones(len(keys), np.uint64)
            for shift in _HASH_SHIFTS:
                present &= key_cells >> (keys >> shift & 63)
            return present.astype(bool)

        return might_contain


def _bit_mask(key: Column) -> Column:
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _HASH_SHIFTS
    )
    return reduce(
        lambda mask, pos: mask.bitwiseOR(F.call_function("shiftleft", one, pos)),
        bit_positions,
        F.lit(0),
    )


def build_sieve(
    rows: DataFrame, key: Column, max_cells: int = MAX_CELLS
) -> BloomFilter:
    """Build a Bloom filter of a staged table's keys. At most `max_cells` cells are collected and sent to tasks."""
    num_cells = min(1 << rows.count().bit_length(), max_cells)
    cell_masks = (
        rows.groupBy(key.bitwiseAND(num_cells - 1).cast("int"))
        .agg(F.bit_or(_bit_mask(key)))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return BloomFilter(rows.sparkSession, cells.view(np.uint64))


def bloom_semi_join(rows: DataFrame, lookup_df: DataFrame, key: Column) -> DataFrame:
    """Return the rows whose `key` is in the staged `lookup_df`, plus false positives, without shuffling them."""
    return rows.filter(build_sieve(lookup_df, key).passes(key))


def exact_semi_join(rows: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Perform an exact semi join on one column, shuffling the join key but very few full rows.

    A second Bloom filter holds the false positives of the first. Only rows that pass both are joined.
    """
    key_hash = F.xxhash64(join_key)
    lookup_keys = lookup_df.select(join_key).distinct()
    candidates = bloom_semi_join(rows, lookup_df, key_hash)
    false_positives = stage(
        candidates.select(join_key).distinct().join(lookup_keys, join_key, "left_anti")
    )
    recheck = build_sieve(false_positives, key_hash).passes(key_hash)
    return candidates.filter(~recheck).unionByName(
        lookup_join(candidates.filter(recheck), lookup_keys, join_key, "inner")
    )
