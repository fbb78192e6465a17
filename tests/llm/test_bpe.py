import json
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chatmart.llm import bpe
from chatmart.llm.bpe_trie import Vocabulary, iter_trie_branches
from chatmart.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from chatmart.llm.vocabularies import tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, tokenizer_edge_case_texts
from tests.support import make_df, physical_plan


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(ENCODING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(Path(path).read_bytes())


def test_trie_branches_start_after_common_prefix():
    branches = iter_trie_branches(["tea", "to", "ten", "t", "inn", "tent"])
    assert list(branches) == [
        (0, "inn"),
        (0, "t"),
        (1, "tea"),
        (2, "ten"),
        (3, "tent"),
        (1, "to"),
    ]


def test_each_shared_prefix_is_encoded_once(vocabulary, monkeypatch):
    visited_prefixes = []
    original_last_token = vocabulary._last_token

    def last_token_spy(word, depth, states):
        visited_prefixes.append(word[:depth])
        return original_last_token(word, depth, states)

    monkeypatch.setattr(vocabulary, "_last_token", last_token_spy)
    words = ["token", "tokens", "tokenizer", "toll"]
    list(vocabulary.encode_words(words))
    assert sorted(visited_prefixes) == sorted(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aeinst.-=0é", min_size=1, max_size=40) | st.text(min_size=1),
        max_size=20,
    )
)
def test_trie_encoding_matches_rank_based_merging(vocabulary, library, texts):
    pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    words = {pre_tokenizer.pre_tokenize_str(text)[0][0] for text in texts}
    expected = {
        word: [token.id for token in library.model.tokenize(word)] for word in words
    }
    assert dict(vocabulary.encode_words(words)) == expected


def test_encoding_matches_reference_tokenizer_and_round_trips(spark, path, library):
    rows = [*edge_case_rows(), *enumerate(tokenizer_edge_case_texts(3_000))]
    expected = Counter()
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, tuple(ids), len(ids), text or "", "extra"] += 1

    docs_df = documents(spark, rows)
    for result_df in (
        bpe.round_trip(docs_df, path),
        bpe.decode(bpe.encode(docs_df, path), path),
    ):
        assert "Exchange" not in physical_plan(result_df)
        actual = (
            (r.doc_id, tuple(r.token_ids), r.n_tokens, r.decoded, r["_fields"])
            for r in result_df.collect()
        )
        assert Counter(actual) == expected


def test_decode_handles_null_invalid_and_special_ids(spark, path, library):
    partial_char_ids = library.encode("🙂").ids[:1]
    token_id_lists = [None, [], [None, 31373, 99_999, -1], [50256], partial_char_ids]
    decoded_df = bpe.decode(
        make_df(spark, "n int, token_ids array<int>", list(enumerate(token_id_lists))),
        path,
    )
    texts = [row.decoded for row in sorted(decoded_df.collect())]
    assert texts == ["", "", "hello", "<|endoftext|>", library.decode(partial_char_ids)]


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.round_trip(documents(spark, []), path).collect() == []


def test_rejects_tokenizer_that_is_not_plain_byte_level(spark, path):
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.encode(documents(spark, []), tokenizer_path(COUNTING_TOKENIZER))
    config = json.loads(Path(path).read_bytes())
    del config["model"]["vocab"]["!"]
    with pytest.raises(ValueError, match="some byte"):
        Vocabulary(json.dumps(config).encode())
