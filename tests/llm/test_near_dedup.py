import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chatmart.llm import near_dedup, queries
from chatmart.llm.documents import read_table
from chatmart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from chatmart.llm.signatures import ShingleSets, SimilarityRules
from chatmart.llm.words import Texts
from tests.llm.corpus import documents, edited, edge_case_rows, prose, split_words
from tests.support import collect_rows


def brute_force_near_dedup(rows: list[tuple], width: int) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                hash(tuple(words[start : start + width]))
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 10 * min(len(a), len(b)) >= 8 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def test_signature_collision_rate_matches_threshold_assumptions():
    words = [f"w{n}" for n in range(100_000)]
    texts = [
        " ".join(words[start + shift : start + shift + 90])
        for start in range(0, 100_000, 100)
        for shift in (0, 10)
    ]
    signatures = ShingleSets(Texts.of(pa.array(texts)), 1).signatures(64)
    collisions = np.sum(signatures[::2] == signatures[1::2], axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.8, abs=0.4)
    assert collisions.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.15)
    assert collisions.min() >= SimilarityRules().min_collisions == 34


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    def make_numbered_text(prefix: str, start: int, stop: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(start, stop))

    rows = [
        *edge_case_rows(),
        *enumerate(
            [
                make_numbered_text("a", 0, 104),
                make_numbered_text("a", 0, 84),
                make_numbered_text("b", 0, 104),
                make_numbered_text("b", 0, 83),
            ]
        ),
        *(
            (30 - step, make_numbered_text("c", 8 * step, 8 * step + 104))
            for step in range(12)
        ),
        *enumerate(["Two  Words", "two words", "two words more", "É", "é"], start=40),
        (None, make_numbered_text("A", 0, 104)),
    ]
    actual = collect_rows(find_near_duplicates(documents(spark, rows)))
    assert actual == brute_force_near_dedup(rows, 5)
    assert {
        (1, 80, 0, False),
        (3, 79, 3, True),
        (30, 100, 19, False),
        (41, 1, 40, False),
    } <= set(actual)


def test_finds_matches_across_blocks_of_large_groups(spark):
    rng = random.Random(5)
    texts = [prose(1, 120), prose(2, 120)]
    for seed in range(300):
        texts.append(
            edited(rng.choice(texts[: 2 + seed // 4]), seed, rng.randint(1, 4))
        )
    rng.shuffle(texts)
    rows = list(enumerate([*texts, *[texts[0]] * 150]))
    expected = brute_force_near_dedup(rows, 5)
    assert 20 < len({component_id for _, _, component_id, _ in expected}) < 200
    assert (
        collect_rows(
            find_near_duplicates(
                documents(spark, rows), SimilarityRules(block_shingles=2_000)
            )
        )
        == expected
    )


def test_tile_rows_per_document_are_bounded_for_large_duplicate_group(
    spark, monkeypatch
):
    tile_row_counts = []
    original_merge = near_dedup._merge

    def merge_spy(residents, tiles, rules):
        tile_row_counts.append(tiles.count())
        return original_merge(residents, tiles, rules)

    monkeypatch.setattr(near_dedup, "_merge", merge_spy)
    rows = [(seed, edited(prose(1, 150), seed, 1)) for seed in range(1_500)]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityRules(block_shingles=4_000)
    )
    assert collect_rows(result_df, "component_id") == {(0,): len(rows)}
    assert sum(tile_row_counts) < 10 * len(rows)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text, null_id_text = prose(1, 200), prose(2, 200)
    duplicates = [
        (7, text),
        (5, edited(text, 1, 1)),
        (5, edited(text, 2, 1)),
        (None, text),
    ]
    duplicates += [(None, null_id_text), (None, f"{null_id_text} x")]
    docs_df = documents(spark, edge_case_rows() + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    edge_case_ids = [
        doc_id for doc_id, _ in set(edge_case_rows()) if doc_id != 2**63 - 1
    ]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*edge_case_ids, 5, None]
    )


def test_sample_matches_brute_force_dedup(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_rows(
        queries.near_duplicates(spark, sample_dir("sf0.01"))
    ) == brute_force_near_dedup(rows, 4)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
