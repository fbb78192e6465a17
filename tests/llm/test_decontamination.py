"""Tests for benchmark decontamination. The questions and the people in them are fictional."""

from collections import Counter

import pytest

from chatmart.llm import queries
from chatmart.llm.decontamination import (
    LeakRules,
    find_excerpts,
    build_item_windows,
    mark_contaminated,
    match_windows,
)
from chatmart.llm.documents import read_table
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import make_df, collect_rows

ITEMS_SCHEMA = "item_id long, text string"

# Every 13-gram of this template contains at least one parameter slot.
PROBLEM_TEMPLATE = (
    "{a} walks {n} {unit} to the market every morning, and {b} walks {m} {unit} farther than {c}."
    " If {d} needs {k} minutes for the way, how long does it take the other one?"
)
ORIGINAL_PARAMS = {
    "a": "Alice",
    "b": "Bob",
    "c": "Alice",
    "d": "Alice",
    "n": "3",
    "m": "2",
    "k": "40",
    "unit": "miles",
}
SHORT_QUESTION = "Which of the rivers below flows into a lake?"


def render_problem(**changes: str) -> str:
    return PROBLEM_TEMPLATE.format(**ORIGINAL_PARAMS | changes)


def name_overrides(name: str) -> dict:
    return dict.fromkeys("acd", name)


# Case name -> (text, leaked item IDs, whether the slot values were changed).
CASES = {
    "verbatim": (render_problem(), [1], False),
    "in capitals, spaced anew": (
        render_problem().upper().replace(" ", "\n "),
        [1],
        False,
    ),
    "in lower case, with other punctuation": (
        render_problem().lower().replace(",", " —"),
        [1],
        False,
    ),
    "other numbers": (render_problem(n="1,250.5", m="seven", k="9"), [1], True),
    "other names and units": (
        render_problem(**name_overrides("Mary Ann"), b="Émile", unit="km"),
        [1],
        True,
    ),
    "everything changed": (
        render_problem(**name_overrides("Zoe"), b="Li", n="8", m="5", k="61", unit="m"),
        [1],
        True,
    ),
    "one person became two": (
        render_problem(a="Zoe", b="Li", c="Max", d="Zoe", n="8", m="5", k="61"),
        [],
        False,
    ),
    "two people became one": (
        render_problem(**name_overrides("Zoe"), b="Zoe", n="8", m="5", k="61"),
        [],
        False,
    ),
    "thirteen words": (" ".join(render_problem().split()[3:16]), [1], False),
    "two short stretches in their places": (
        " ".join(
            [*render_problem().split()[:9], "x", *render_problem().split()[10:19]]
        ),
        [1],
        False,
    ),
    "twelve words": (" ".join(render_problem().split()[3:15]), [], False),
    "a short item, whole": (SHORT_QUESTION, [2], False),
    "a short item, in part": (SHORT_QUESTION.removesuffix("lake?"), [], False),
    "two items": (f"{SHORT_QUESTION} {render_problem()}", [1, 2], False),
    "only the slots agree": ("Zoe 8 km Li 5 km Max 3 km Kim 1 km Lee 9 km", [], False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    slots_only = "Ann 1 kg Bob 2 kg Cy 3 kg Di 4 kg Ed 5 kg"
    return make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (1, render_problem()),
            (1, render_problem()),
            (2, SHORT_QUESTION),
            (3, None),
            (4, ""),
            (5, "one"),
            (6, slots_only),
        ],
    )


@pytest.fixture(scope="module")
def verdicts(spark, benchmark):
    rows = [
        (n, f"{prose(n, 40)} {case[0]} {prose(-n, 40)}")
        for n, case in enumerate(CASES.values())
    ]
    return dict(
        zip(
            CASES,
            sorted(mark_contaminated(documents(spark, rows), benchmark).collect()),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_flags_contaminated_documents(verdicts, case):
    _, item_ids, reparameterised = CASES[case]
    actual = verdicts[case]
    assert (actual.contaminated, actual.item_ids, actual.reparameterised) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_edge_case_rows_are_flagged_by_text_regardless_of_id(spark):
    leaked_rows = [
        (None, render_problem()),
        (9007, render_problem()),
        *[(1, SHORT_QUESTION)] * 2,
        (2, f"{prose(2, 150_000)} {render_problem()}"),
    ]
    marked_df = mark_contaminated(
        documents(spark, edge_case_rows() + leaked_rows),
        make_df(spark, ITEMS_SCHEMA, [(1, render_problem()), (None, SHORT_QUESTION)]),
    )
    expected = Counter(
        (*row, row in leaked_rows, "extra") for row in edge_case_rows() + leaked_rows
    )
    assert (
        collect_rows(marked_df, "doc_id", "text", "contaminated", "_leaks") == expected
    )


def test_common_phrase_does_not_cause_join_explosion(spark):
    phrase = "choose the best answer to the following question please"
    rules = LeakRules()
    benchmark = make_df(
        spark,
        ITEMS_SCHEMA,
        [(n, f"{phrase} q{'x' * n} {prose(n, 10)}") for n in range(40)],
    )
    rows = [(n, f"{prose(-n, n % 5)} {phrase} thanks") for n in range(500)]
    docs_df = documents(spark, [*rows, (500, f"{phrase} qxxx {prose(3, 10)}")])

    item_windows = build_item_windows(benchmark, rules)
    assert match_windows(
        find_excerpts(docs_df, item_windows, rules), item_windows
    ).count() < 2 * len(rows)
    leaks = mark_contaminated(docs_df, benchmark).filter("contaminated").collect()
    assert [(row.doc_id, row.item_ids) for row in leaks] == [(500, [3])]


def test_handles_empty_documents_and_empty_benchmark(spark, benchmark):
    assert mark_contaminated(documents(spark, []), benchmark).collect() == []
    unmatched_df = mark_contaminated(
        documents(spark, [(1, render_problem())]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_rows(unmatched_df, "contaminated", "leaked_tokens") == {
        (False, 0): 1
    }


def test_sample_leaks_match_substring_search(spark, sample_dir):
    docs, items = (
        read_table(spark, sample_dir("sf0.01"), name).collect()
        for name in ("documents", "benchmark")
    )
    leaks = queries.benchmark_leaks(spark, sample_dir("sf0.01")).collect()
    actual = {(row.doc_id, item_id) for row in leaks for item_id in row.item_ids}
    assert actual == {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    assert actual
