"""Convert texts to templates by replacing numbers, names and units with typed slots."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatmart.llm.words import (
    WHITESPACE,
    Texts,
    Words,
    byte_classes,
    mix64,
    run_start_mask,
    segment_sums,
)

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Each also matches with a trailing "s".
UNIT_WORDS = """
millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile
milligram gram kilogram tonne ton ounce pound
milliliter millilitre liter litre gallon quart pint cup
second minute hour day week month year
cent dollar euro yen rupee percent degree acre hectare calorie joule watt volt
""".split()
UNIT_SYMBOLS = "mm cm km ft yd mg kg oz lb lbs ml sec min hr hrs mph kph usd eur kw kwh kb mb gb".split()

# Symbols that are units only right after a number; elsewhere they are letters or parts of words.
UNIT_LETTERS = "m g l s h".split()

# Words that are capitalised because they start a sentence, not because they are proper nouns.
SENTENCE_OPENERS = """
a an the this that these those there each every all some no i you he she it we they his her its their
and but or so then if when while after before as at by for from in of on to with
how what which who whose why where is are was were do does did can will would should
find compute calculate solve suppose let given
""".split()

_LETTERS_AND_DIGITS = byte_classes(WHITESPACE + string.punctuation, string.digits)

# UTF-8 sequences for Latin-1 symbols, then general punctuation, superscripts and currency symbols.
_MULTIBYTE_SYMBOL_PATTERN = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80-\x82][\x80-\xbf]")


@dataclass(frozen=True)
class Tokens:
    """Token types (`kinds`), hashes of the lowercased tokens (`values`) and per-text offsets (`bounds`)."""

    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return each token's comparison key: the value hash for a word, or the type hash for a slot."""
        return np.where(
            self.kinds == WORD, self.values, mix64(self.kinds.astype(np.uint64))
        )


def canonical_forms(texts: Texts) -> tuple[Tokens, Tokens]:
    """Tokenize texts as plain words and as templates, both ignoring case, punctuation and whitespace.

    In a template, adjacent words of the same slot type merge into one slot, as in "1,250.5" or "Mary Ann".
    """
    cleaned = _MULTIBYTE_SYMBOL_PATTERN.sub(
        lambda match: b" " * len(match[0]), texts.data
    )
    words = Texts(cleaned, texts.bounds).split(_LETTERS_AND_DIGITS)
    text_indices = words.owners()
    encoded = words.to_arrow().dictionary_encode()
    kinds, values, is_unit_letter = (
        array[encoded.indices.to_numpy()]
        for array in _classify_words(encoded.dictionary)
    )
    kinds[
        is_unit_letter & (np.roll(kinds, 1) == NUMBER) & ~run_start_mask(text_indices)
    ] = UNIT

    is_token_start = (kinds == WORD) | run_start_mask(kinds, text_indices)
    starts = np.flatnonzero(is_token_start)
    offsets = np.arange(len(kinds)) - starts[np.cumsum(is_token_start) - 1]
    token_hashes = segment_sums(
        mix64(values + offsets.view(np.uint64)),
        np.append(starts, len(kinds)),
        np.uint64,
    )
    template = Tokens(
        kinds[starts], token_hashes, np.searchsorted(starts, words.bounds)
    )
    return Tokens(np.full_like(kinds, WORD), values, words.bounds), template


def _classify_words(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's token type, its hash and whether it is in `UNIT_LETTERS`."""
    words = vocabulary.cast(pa.large_string())
    lowercased = pc.utf8_lower(words)

    def is_in(word_list: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(word_list, lowercased.type)))

    kinds = np.select(
        [
            np.asarray(pc.utf8_is_numeric(words)) | is_in(NUMBER_WORDS),
            is_in([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *UNIT_SYMBOLS]),
            np.asarray(pc.utf8_is_title(words)) & ~is_in(SENTENCE_OPENERS),
        ],
        [NUMBER, UNIT, NAME],
        WORD,
    )
    flat = Texts.of(lowercased)
    hashes = Words(
        flat.data, flat.bounds[:-1], flat.bounds[1:], np.array([0, len(flat)])
    ).hashes()
    return kinds.astype(np.int8), hashes, is_in(UNIT_LETTERS)
