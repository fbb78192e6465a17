"""Skew-tolerant joins for hot keys, such as a workspace-wide channel or a high-volume bot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_SALTS = 32

# Caps the Bloom filter's bit array at 16 MB: a false positive rate of about 5% at 20 million keys.
_FILTER_BLOCKS = 1 << 19
_BLOCK_WORDS = 4


def _as_key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has few rows per key.

    Spark broadcasts `lookup_df` only if it is below the broadcast threshold. Otherwise both sides
    are shuffled and adaptive query execution (AQE) splits the hot key across tasks. AQE skips the
    split if an aggregation before or after the join shares its partitioning, so a hash of the keys,
    which nothing else is partitioned by, is added as an extra join key. The hash comes first so
    that the sort compares numbers instead of strings.
    """
    keys = _as_key_list(keys)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"join keys must have the same type on both sides: {mismatched_keys}"
        )
    key_hash = F.xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def mark_candidates(
    df: DataFrame, wanted: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Add `is_candidate` to flag rows whose key may be in `wanted`, without shuffling `df`.

    Only a bounded-size Bloom filter is broadcast. More keys cause more false positives but never
    false negatives, so an exact match on just the candidates gives the exact result.
    """
    types = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(types[key]) for key in _as_key_list(keys)))
    block = F.pmod(F.shiftright(key_hash, 32), F.lit(_FILTER_BLOCKS))
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BLOCK_WORDS)
    )
    masks = {
        f"_word{n}": F.call_function("shiftleft", F.expr("1L"), offset)
        for n, offset in enumerate(offsets)
    }
    blocks = wanted.groupBy(block.alias("_block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )
    all_bits_set = F.least(
        *(
            F.coalesce(word, F.lit(0)).bitwiseAND(mask) != 0
            for word, mask in masks.items()
        )
    )
    return (
        df.withColumn("_block", block)
        .join(F.broadcast(blocks), "_block", "left")
        .select(*df.columns, all_bits_set.alias("is_candidate"))
    )


def salted_join(
    df: DataFrame,
    smaller_df: DataFrame,
    keys: str | Sequence[str],
    spread_by: str | Sequence[str],
    num_salts: int = DEFAULT_NUM_SALTS,
) -> DataFrame:
    """Run a salted inner join for keys that have many rows on both sides.

    AQE detects skew from a join's input size, so it misses keys with a large output. Each key's
    rows in `df` are split into `num_salts` buckets by a hash of `spread_by`, which is deterministic
    across task retries, and `smaller_df` is replicated to every bucket.
    """
    salt = F.pmod(F.hash(*_as_key_list(spread_by)), F.lit(num_salts))
    all_salts = F.expr(f"explode(sequence(0, {num_salts - 1}))")
    return (
        df.withColumn("_salt", salt)
        .join(
            smaller_df.withColumn("_salt", all_salts).hint("merge"),
            ["_salt", *_as_key_list(keys)],
        )
        .drop("_salt")
    )
