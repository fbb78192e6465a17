import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatmart.llm.memo import Memo
from chatmart.llm.quality_rules import QualityRules, hash_ngrams
from chatmart.llm.sieve import build_sieve, bloom_semi_join, exact_semi_join
from chatmart.llm.signatures import ShingleSets
from chatmart.llm.sparse_suffixes import Minimisers, PassageRules
from chatmart.llm.statistics import compute_base_counts
from chatmart.llm.templates import canonical_forms
from chatmart.llm.words import Texts, blocks
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("ab\x00é \n ", max_size=40), min_size=1, max_size=8)


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_split_matches_reference_and_only_equal_words_share_a_hash(texts):
    words = Texts.of(pa.array(["skipped", *texts])[1:]).split()
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.to_arrow().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_blocks_cover_all_texts_in_order(texts):
    assert [
        text for block in blocks(pa.array(texts), 16) for text in texts[block]
    ] == texts


@pytest.mark.parametrize(
    "texts", [[""], ["", ""], [" \n"], ["", "one"], ["?!"]], ids=repr
)
def test_handles_blocks_with_at_most_one_word(texts):
    block = Texts.of(pa.array(texts))
    n_words = [len(split_words(text)) for text in texts]
    assert compute_base_counts(block)["n_words"].tolist() == n_words
    assert len(hash_ngrams(block, QualityRules())[0]) == sum(n_words)
    assert ShingleSets(block, 5).signatures(8).shape == (sum(n_words), 8)
    assert [len(form.symbols()) for form in canonical_forms(block)] == [
        texts.count("one")
    ] * 2
    minimisers = Minimisers(block.split(), PassageRules())
    assert len(minimisers.flanks(np.arange(len(minimisers.heads)))) == 0


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = F.xxhash64("id")
    keys = spark.range(20_000).select(key).toArrow()[0].to_numpy()
    sparse_filter, saturated_filter = (
        build_sieve(spark.range(2_000), key, max_cells) for max_cells in (4096, 2)
    )
    matches = sparse_filter.for_tasks()(keys)
    assert matches[:2_000].all() and np.mean(matches[2_000:]) < 0.005
    assert (
        spark.range(20_000).select(sparse_filter.passes(key)).toArrow()[0].to_pylist()
        == matches.tolist()
    )
    assert saturated_filter.for_tasks()(keys).all()


def test_exact_semi_join_removes_bloom_filter_false_positives(spark):
    left_df = spark.range(200_000)
    right_df = spark.range(4_000)
    assert bloom_semi_join(left_df, right_df, F.xxhash64("id")).count() > 4_000
    assert (
        sorted(exact_semi_join(left_df, right_df, "id").collect()) == right_df.collect()
    )


def test_memo_computes_each_value_once_until_full():
    computed = []

    def upper(values):
        computed.append("".join(values.to_pylist()))
        return pc.utf8_upper(values)

    memo = Memo(upper, max_entries=3)
    for letters in ("abab", "bca", "a", "dca", "ad"):
        indices = memo.locate(pa.array(list(letters)))
        assert memo.results.take(indices).to_pylist() == list(letters.upper())
    assert computed == ["ab", "c", "", "d", "ad"]
