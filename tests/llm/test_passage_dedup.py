import random
import re
from collections import Counter

import pytest

from chatmart.llm import queries
from chatmart.llm.documents import read_table
from chatmart.llm.passage_dedup import remove_repeated_passages
from chatmart.llm.sparse_suffixes import PassageRules
from tests.llm.corpus import documents, edited, edge_case_rows, prose, split_words
from tests.support import collect_rows

RESULT_COLUMNS = ("doc_id", "text", "n_removed_words")


def brute_force_passage_dedup(rows: list[tuple], width: int) -> Counter:
    """Scan documents in ID order, removing every `width`-word window seen in an earlier document."""
    seen, results = set(), Counter()
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    for (doc_id, text), num_copies in Counter(sorted_rows).items():
        words = split_words(text)
        windows = [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        if removed_positions:
            leading_whitespace, *words_with_whitespace = re.split(
                r"(?<![^ \t-\r])(?=[^ \t-\r])", text
            )
            text = leading_whitespace + "".join(
                word
                for position, word in enumerate(words_with_whitespace)
                if position not in removed_positions
            )
        results[doc_id, text, len(removed_positions)] += num_copies
    return results


def test_removes_fifty_word_passages_from_all_but_first_document(spark):
    passage = prose(100, 50)
    short_passage = prose(101, 49)
    rows = [
        (1, f"A {passage} B {short_passage} C {passage}"),
        (2, f"  D E\n{passage.replace(' ', '  ')}\nF {short_passage} G"),
        (3, passage),
        (4, f"{passage} H {passage}"),
        (5, passage.upper()),
    ]
    actual = sorted(remove_repeated_passages(documents(spark, rows)).collect())
    assert [row.text for row in actual] == [
        rows[0][1],
        f"  D E\nF {short_passage} G",
        "",
        "H ",
        passage.upper(),
    ]
    spans = [list(map(tuple, row.removed_spans)) for row in actual]
    assert spans == [[], [(2, 52)], [(0, 50)], [(0, 50), (51, 101)], []]


def test_edge_case_rows_match_brute_force_dedup(spark):
    passage = " ".join(split_words(prose(9009, 120_000))[-60:])
    rows = [
        *edge_case_rows(),
        (None, f"Z {passage}"),
        *[(9500, f"{passage} Y")] * 3,
        (9501, "ha " * 400),
        (9502, "ha " * 90),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows))
    expected = Counter(
        {
            (*row, "extra", "extra"): num_copies
            for row, num_copies in brute_force_passage_dedup(rows, 50).items()
        }
    )
    assert collect_rows(deduplicated_df, *RESULT_COLUMNS, "_repeats", "key") == expected


@pytest.mark.parametrize("slice_size", [4096, 25], ids=["whole runs", "split runs"])
def test_overlapping_repeats_match_brute_force_dedup(spark, slice_size):
    """With a two-word vocabulary, a suffix's best match is rarely the adjacent suffix in sort order."""
    rng = random.Random(3)
    shared_passage = prose(7, 30)
    texts = [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(80)]
    texts += [
        f"{prose(n % 9, 4)} {edited(shared_passage, n % 50, n % 3)} {prose(n % 7, 5)}"
        for n in range(150)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), PassageRules(12, 4, slice_size)
    )
    assert collect_rows(deduplicated_df, *RESULT_COLUMNS) == brute_force_passage_dedup(
        rows, 12
    )


def test_sample_matches_brute_force_dedup(spark, sample_dir):
    rows = list(
        map(
            tuple,
            read_table(spark, sample_dir("sf0.01"), "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    assert collect_rows(
        queries.deduplicated_passages(spark, sample_dir("sf0.01")), *RESULT_COLUMNS
    ) == brute_force_passage_dedup(rows, 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
