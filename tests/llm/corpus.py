"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"n_tokens token_ids decoded kept score statistics contaminated n_removed_words shard slot size".split(),
    *"digest key node row rank others signature _fields _leaks _repeats _key_hash a.b".split(),
)


def prose(seed: int, words: int) -> str:
    """Generate deterministic pseudo-random text whose word sequence is specific to the seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ré vü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_quality_counts(text: str | None) -> tuple:
    """Compute the quality-rule counts and the `base_failed` flag in plain Python."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (9004, None),
        (None, None),
        (None, prose(9005, 70)),
        *[(9006, prose(9006, 80))] * 3,
        (9007, prose(9007, 60)),
        (9007, prose(9008, 60)),
        (9009, prose(9009, 120_000)),
        (9010, "long" * 5_000),
        (9011, "İstanbul ΟΔΟΣ é ́ 漢字　かな 🙂 x\x00y   \x1c z\x85"),
        (-(2**63), "one"),
        (2**63 - 1, "one"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a two-partition DataFrame of `doc_id` and `text`, adding `CONFLICTING_COLUMNS` by default."""
    docs_df = make_df(spark, "doc_id long, text string", rows).coalesce(2)
    return (
        docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        if add_conflicting_columns
        else docs_df
    )


def tokenizer_edge_case_texts(count: int) -> list[str]:
    """Generate random texts mixing whitespace, contractions, combining marks and special tokens."""
    rng = random.Random(1)
    fragments = [
        *(
            " ",
            " ",
            " ",
            "  ",
            "\n",
            "\n\n",
            "\t",
            "\v",
            "\x1c",
            "\x85",
            " ",
            " ",
            "　",
            " ",
        ),
        *(
            "a",
            "The",
            "it",
            "'s",
            "'LL",
            "'",
            "12",
            "3",
            ".",
            "...",
            "<",
            "|",
            "é",
            "e",
            "́",
            "Σ",
            "İ",
            "漢",
            "🙂",
        ),
        *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(count)]
