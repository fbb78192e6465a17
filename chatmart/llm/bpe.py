"""Shuffle-free BPE encoding and decoding of documents.

Each task reduces a batch of texts to its distinct uncached words, encodes them in a single trie
traversal (`bpe_trie`), and reassembles the documents with array lookups.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from chatmart.llm.bpe_trie import Vocabulary
from chatmart.llm.documents import (
    BATCH_BYTES,
    Columns,
    sanitized_text,
    with_computed_columns,
)
from chatmart.llm.memo import Memo
from chatmart.llm.vocabularies import broadcast_file
from chatmart.llm.words import WHITESPACE, Texts, blocks, bounds_from_counts, list_array

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEADS = bytes(
    [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long"


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each text, adding `token_ids` and the token count `n_tokens`.

    The ids match the `tokenizers` library with no inserted tokens, padding or truncation. Special
    tokens in the text map to their ids. Null or empty text produces no tokens. Rows are encoded
    independently, so null ids and duplicate rows pass through. Existing output columns are overwritten.
    """
    tokenizer_bc = _broadcast_vocabulary(docs, tokenizer_file)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for ids in _Encoder(Vocabulary(tokenizer_bc.value)).encode(batches):
            yield {"token_ids": ids, "n_tokens": ids.value_lengths()}

    return with_computed_columns(
        docs, sanitized_text(), encode_batches, _ENCODED_SCHEMA
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` text column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. An existing `decoded` column is overwritten; other columns pass through.
    """
    tokenizer_bc = _broadcast_vocabulary(df, tokenizer_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        decoder = _Decoder(Vocabulary(tokenizer_bc.value))
        return (
            {"decoded": decoder.decode(ids[block])}
            for ids in batches
            for block in blocks(ids)
        )

    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    return with_computed_columns(df, ids, decode_batches, "decoded string")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run `encode` and `decode` in one pass, transferring the ids between Python and Spark only once."""
    tokenizer_bc = _broadcast_vocabulary(docs, tokenizer_file)

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        vocabulary = Vocabulary(tokenizer_bc.value)
        decoder = _Decoder(vocabulary)
        for ids in _Encoder(vocabulary).encode(batches):
            yield {
                "token_ids": ids,
                "n_tokens": ids.value_lengths(),
                "decoded": decoder.decode(ids),
            }

    return with_computed_columns(
        docs, sanitized_text(), round_trip_batches, f"{_ENCODED_SCHEMA}, decoded string"
    )


def _broadcast_vocabulary(df: DataFrame, path: str) -> Broadcast:
    """Broadcast the tokenizer file's bytes and validate them on the driver to fail fast."""
    tokenizer_bc = broadcast_file(df.sparkSession, path)
    Vocabulary(tokenizer_bc.value)
    return tokenizer_bc


def _concatenate_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each segment of `indices`."""
    selected = lists.take(indices)
    return list_array(selected.values, selected.offsets.to_numpy()[bounds])


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = ByteLevel(add_prefix_space=False)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        added_tokens = [content.encode() for content in vocabulary.added]
        self._doubtful_starts = _WHITESPACE_LEADS + bytes(
            content[0] for content in added_tokens
        )
        self._plain_marks = string.punctuation.encode().translate(
            None, b"".join(added_tokens)
        )

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of all texts in input order, one block at a time."""
        cache = Memo(self._encode_phrases)
        for batch in batches:
            for chunk in blocks(batch, BATCH_BYTES):
                yield from self._encode_together(batch[chunk], cache)
                pa.default_memory_pool().release_unused()

    def _encode_together(self, texts: pa.Array, cache: Memo) -> Iterator[pa.ListArray]:
        phrases, bounds = zip(
            *(self._phrases(Texts.of(texts[block])) for block in blocks(texts))
        )
        cache_indices = cache.locate(pa.concat_arrays(phrases))
        for block_bounds in bounds:
            yield _concatenate_lists(
                cache.results, cache_indices[: block_bounds[-1]], block_bounds
            )
            cache_indices = cache_indices[block_bounds[-1] :]

    def _phrases(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed token boundaries, returning the phrases and their per-text bounds.

        Splits fall before the last character of a whitespace run and between a letter and punctuation.
        Phrases have low cardinality, and only distinct ones go through the slower pre-tokenizer.
        """
        split_mask = np.zeros(len(texts.data) + 1, bool)
        split_mask[:-2] = (
            texts.among(WHITESPACE.encode())[:-1]
            & ~texts.among(self._doubtful_starts)[1:]
        )
        split_mask[texts.bounds - 1] = False
        split_mask[1:-1] |= (
            texts.among(string.ascii_letters.encode())[:-1]
            & texts.among(self._plain_marks)[1:]
        )
        split_mask[texts.bounds] = True
        offsets = np.flatnonzero(split_mask)
        return Texts(texts.data, offsets).to_arrow().cast(pa.binary()), np.searchsorted(
            offsets, texts.bounds
        )

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        added_to_index = {
            content: index for index, content in enumerate(self._vocabulary.added)
        }
        word_to_index: dict[str, int] = {}
        indices, bounds = array("i"), array("i", [0])
        for phrase in Texts.of(phrases):
            for part in self._added.split(phrase.decode()):
                if part in added_to_index:
                    indices.append(added_to_index[part])
                else:
                    for word, _ in self._splitter.pre_tokenize_str(part):
                        indices.append(
                            word_to_index.setdefault(
                                word, len(added_to_index) + len(word_to_index)
                            )
                        )
            bounds.append(len(indices))

        ids = array("i", self._vocabulary.added.values())
        counts = [1] * len(added_to_index)
        encoding_indices = np.arange(len(added_to_index) + len(word_to_index))
        for word, encoding in self._vocabulary.encode_words(word_to_index):
            encoding_indices[word_to_index[word]] = len(counts)
            ids.extend(encoding)
            counts.append(len(encoding))
        encodings = list_array(np.asarray(ids), bounds_from_counts(counts))
        return _concatenate_lists(
            encodings, encoding_indices[np.asarray(indices)], np.asarray(bounds)
        )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._spellings = pa.array([*vocabulary.spellings(), b""], pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        empty_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        tokens = Texts.of(
            self._spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        texts = Texts(
            tokens.data,
            tokens.bounds[bounds_from_counts(id_lists.value_lengths().to_numpy())],
        )
        return [text.decode(errors="replace") for text in texts]
