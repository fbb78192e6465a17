from collections import Counter
from functools import partial

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chatmart.llm import sieve, token_counts
from chatmart.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from chatmart.llm.token_counts import count_tokens
from chatmart.llm.vocabularies import tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, prose, tokenizer_edge_case_texts
from tests.support import data_files, collect_rows


def reference_token_counts(path: str, rows: list[tuple]) -> Counter:
    texts = [text or "" for _, text in rows]
    if path.endswith(".model"):
        encodings = SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    else:
        encodings = map(
            partial(Tokenizer.from_file(path).encode, add_special_tokens=False), texts
        )
    return Counter(
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encodings)
    )


def test_counts_match_reference_for_tokenizers_sharing_a_cache(spark, tmp_path):
    rows = [*edge_case_rows(), *enumerate(tokenizer_edge_case_texts(2_000))]
    for name in (COUNTING_TOKENIZER, ENCODING_TOKENIZER, "piece_bpe_32k.model"):
        counts = count_tokens(
            documents(spark, rows), tokenizer_path(name), str(tmp_path)
        ).collect()
        assert Counter(row[:3] for row in counts) == reference_token_counts(
            tokenizer_path(name), rows
        )
        assert not any(row.cached for row in counts)


@pytest.mark.parametrize(
    "max_cells", [sieve.MAX_CELLS, 1], ids=["roomy sieve", "full sieve"]
)
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch, max_cells
):
    monkeypatch.setattr(
        token_counts, "build_sieve", partial(sieve.build_sieve, max_cells=max_cells)
    )
    path = tokenizer_path(COUNTING_TOKENIZER)
    cache_dir = str(tmp_path)
    first = [
        (1, "two words"),
        (2, "two words"),
        (3, " two\n\twords "),
        *((n, prose(n, 9)) for n in range(10, 110)),
    ]
    count_tokens(documents(spark, first), path, cache_dir)
    assert spark.read.parquet(cache_dir).count() == 101

    second = [*first, *((n, prose(n, 9)) for n in range(200, 300))]
    counts = count_tokens(documents(spark, second), path, cache_dir).collect()
    assert Counter(row[:3] for row in counts) == reference_token_counts(path, second)
    assert all(row.cached == (row.doc_id < 200) for row in counts)
    assert spark.read.parquet(cache_dir).count() == 201


def test_cache_hit_returns_cached_count(spark, tmp_path):
    path = tokenizer_path(COUNTING_TOKENIZER)
    docs = documents(spark, [(1, "two words")])
    count_tokens(docs, path, str(tmp_path))
    (cache_dir,) = map(str, tmp_path.iterdir())
    # Append a second entry for the same digest, with a sentinel count that can only come from the cache.
    spark.read.parquet(cache_dir).selectExpr("digest", "1L AS n_tokens").write.parquet(
        cache_dir, mode="append"
    )
    files_before = data_files(tmp_path)
    assert collect_rows(count_tokens(docs, path, str(tmp_path))) == {(1, 9, 1, True): 1}
    assert data_files(tmp_path) == files_before


def test_all_null_input_has_zero_counts(spark, tmp_path):
    counts = count_tokens(
        documents(spark, [(None, None)]),
        tokenizer_path(COUNTING_TOKENIZER),
        str(tmp_path),
    )
    assert collect_rows(counts) == {(None, 0, 0, False): 1}


def test_empty_input_writes_no_cache_files(spark, tmp_path):
    assert (
        count_tokens(
            documents(spark, []), tokenizer_path(COUNTING_TOKENIZER), str(tmp_path)
        ).collect()
        == []
    )
    assert not data_files(tmp_path)
