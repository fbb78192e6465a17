"""Byte-level BPE over a trie of words, so shared prefixes are encoded only once.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Among the tokens that end a prefix, only one is therefore compatible with the last token of
the preceding text. Each trie node only needs to store its last token, and a word's encoding is
recovered by backtracking along its path.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterable, Iterator

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

_MAX_CACHED_PAIRS = 1 << 16


def iter_trie_branches(words: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Yield the branches of an implicit trie of distinct words in depth-first order.

    A branch `(prefix_len, word)` diverges from the previous one at depth `prefix_len` and adds nodes
    for `word[prefix_len:]`. This avoids allocating an object per node, even for very long words.
    """
    prev_word = ""
    for word in sorted(words):
        prefix_len = 0
        for prev_char, char in zip(prev_word, word):
            if prev_char != char:
                break
            prefix_len += 1
        yield prefix_len, word
        prev_word = word


class Vocabulary:
    """The tokens and merges of a byte-level BPE file in the format of the `tokenizers` library."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        self.ids: dict[str, int] = config["model"]["vocab"]
        self.added: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"].pop("merges")
        )
        merges = [(sys.intern(left), sys.intern(right)) for left, right in pairs]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._verdicts: dict[tuple[str, str], bool] = {}

        # Map each token to the (rank, left, right) merge that produces it. Unreachable tokens are omitted.
        self._origins = {token: (-1, "", "") for token in self.ids if len(token) == 1}
        if len(self._origins) < 256:
            raise ValueError("the vocabulary lacks a token for some byte")
        for rank, (left, right) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[left + right] = (rank, left, right)

    def spellings(self) -> list[bytes]:
        """Return each token's bytes indexed by id, with empty bytes for unused ids."""
        id_to_bytes = {
            token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token, token_id in self.ids.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self.added.items()
        }
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with its token ids. Words must be distinct and use the byte-level alphabet."""
        ids, find_last_token = self.ids, self._last_token
        last_tokens = [""]
        for prefix_len, word in iter_trie_branches(words):
            del last_tokens[prefix_len + 1 :]
            for depth in range(prefix_len + 1, len(word) + 1):
                last_tokens.append(find_last_token(word, depth, last_tokens))
            encoding, depth = [], len(word)
            while depth:
                encoding.append(ids[last_tokens[depth]])
                depth -= len(last_tokens[depth])
            yield word, encoding[::-1]

    def _last_token(self, word: str, depth: int, last_tokens: list[str]) -> str:
        """Return the last token of `word[:depth]`, given the last tokens of all shorter prefixes."""
        token_merges = self._origins
        pair_cache = self._verdicts
        for start in range(depth - 1, 0, -1):
            token = word[start:depth]
            if token in token_merges:
                pair = (last_tokens[start], token)
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    if len(pair_cache) == _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair] = self._stay_apart(*pair)
                if is_compatible:
                    return token
        return word[:depth]

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary between two tokens.

        Undoing the tokens' merges in reverse order visits every pair that was adjacent at the boundary,
        along with the rank at which it was replaced. For equal ranks, the leftmost merge applies first.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            any(map(str.isspace, token["content"]))
            or any(token[option] for option in _ADDED_TOKEN_OPTIONS)
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, affixes or dropout"
        )
