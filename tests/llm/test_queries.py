"""Tests for the remaining query entry points, using the sample dataset with nulls and duplicate rows."""

import zlib
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from chatmart.llm import queries
from chatmart.llm.documents import read_table
from chatmart.llm.vocabularies import tokenizer_path
from tests.llm.corpus import reference_quality_counts
from tests.support import collect_rows


@pytest.fixture(scope="module")
def folder(sample_dir):
    return sample_dir("odd")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {
        row.doc_id: row.text or ""
        for row in read_table(spark, folder, "documents").collect()
    }


def reference_token_ids(
    tokenizer_name: str, texts: dict[int, str]
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_bpe_round_trip(spark, folder, texts):
    assert collect_rows(queries.bpe_round_trip(spark, folder)) == Counter(
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in reference_token_ids(
            queries.ENCODING_TOKENIZER, texts
        ).items()
    )


def test_token_counts(spark, folder, texts):
    assert collect_rows(queries.token_counts(spark, folder)) == Counter(
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in reference_token_ids(
            queries.COUNTING_TOKENIZER, texts
        ).items()
    )


def test_balanced_shards(spark, folder, texts):
    manifest_df = queries.balanced_shards(spark, folder)
    assert collect_rows(
        manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    )
    assert collect_rows(manifest_df, "slot", "shard") == Counter(
        divmod(i, 8) for i in range(len(texts))
    )
    assert len(
        {(texts[row.doc_id], row.shard) for row in manifest_df.collect()}
    ) == len(set(texts.values()))


def test_quality_verdicts(spark, folder, texts):
    verdicts = queries.quality_verdicts(spark, folder).collect()
    assert {row.doc_id: row[1:7] for row in verdicts} == {
        doc_id: reference_quality_counts(text) for doc_id, text in texts.items()
    }
    labels = dict(
        read_table(spark, folder, "labels")
        .select("doc_id", "quality")
        .dropna()
        .collect()
    )
    assert all(
        row.kept == (labels[row.doc_id] and not row.base_failed)
        for row in verdicts
        if row.doc_id in labels
    )


def test_formatted_chats(spark, folder):
    turns = set(read_table(spark, folder, "conversations").collect())
    chats_by_id = {
        row.conv_id: row for row in queries.formatted_chats(spark, folder).collect()
    }
    assert {conv_id: row.n_turns for conv_id, row in chats_by_id.items()} == Counter(
        turn.conv_id for turn in turns
    )
    for turn in turns:
        assert (
            f"<|im_start|>{turn.role or 'unknown'}\n{turn.text or ''}<|im_end|>\n"
            in chats_by_id[turn.conv_id].text
        )
